"""Storage notices: which finished files start a load, and for which feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.landing import any_feed, feed_of

FINALIZE = "object.finalize"


def route_landed_files(notices: DataFrame) -> DataFrame:
    """One row per distinct finalize notice whose object name routes to a feed.

    Redelivered notices repeat the whole row under the same ``event_id`` and
    count once; a rewrite of a name is a new notice and a new load.  The
    per-event reduction is an aggregate, so redeliveries collapse map-side.
    """
    routed = notices.where((F.col("event_type") == FINALIZE) & any_feed(F.col("name")))
    return routed.groupBy("event_id").agg(
        F.any_value("bucket").alias("bucket"), F.any_value("name").alias("name"), F.any_value("generation").alias("generation")
    ).select("event_id", "bucket", "name", "generation", feed_of(F.col("name")).alias("feed"))


def notice_counts(routed: DataFrame, per_path: DataFrame) -> DataFrame:
    """Per routed notice: the line and document counts of the object it names (0 when none)."""
    joined = routed.join(per_path, routed["name"] == per_path["path"], "left")
    return joined.select(
        "event_id",
        "name",
        "feed",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"),
    )
