"""Loading files that were announced but never committed.

A ledger of load attempts (``run_id``, ``path``, ``generation``, ``started_at``,
``committed_at``) tells which version of a file was loaded.  A notified file is
missed when no attempt has committed its newest version.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.loads import run_all_loads
from cartwheel.sources.notices import route_landed_files
from cartwheel.warehouse import Warehouse

LEDGER = "load_runs"


def missed_versions(notices: DataFrame, runs: DataFrame) -> DataFrame:
    """``name``, ``generation``, ``feed`` and ``attempts`` of each notified file whose newest version no run has committed."""
    newest = route_landed_files(notices).groupBy("name", "feed").agg(F.max("generation").alias("generation"))
    tried = runs.groupBy(F.col("path").alias("name"), "generation").agg(F.count("*").alias("attempts"), F.count("committed_at").alias("committed"))
    missed = newest.join(tried, ["name", "generation"], "left").where("committed IS NULL OR committed = 0")
    return missed.select("name", "generation", "feed", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def recover(spark: SparkSession, lines: DataFrame, notices: DataFrame, runs: DataFrame, wh: Warehouse) -> DataFrame:
    """Load all missed files in one run and enter it in the ledger; what was missed, with each file's ``lines``.

    The ledger, ``runs`` and the new entries, is published only after the load has committed.
    """
    missed = wh.stage(missed_versions(notices, runs), "missed")
    names = missed.select(F.col("name").alias("path"))
    started = dt.datetime.now(dt.timezone.utc)
    run_all_loads(spark, lines.join(names, "path", "left_semi"), wh, spread=False)
    entry = missed.select(
        (F.lit(time.time_ns()) + F.monotonically_increasing_id()).alias("run_id"), F.col("name").alias("path"), "generation",
        F.lit(started).alias("started_at"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("committed_at"),
    )
    wh.publish_current(runs.select(*entry.columns).unionByName(entry), LEDGER)
    count = wh.current_loads().groupBy(F.col("path").alias("name")).agg(F.sum("lines").alias("lines"))
    return missed.join(count, "name", "left").select("name", "generation", "feed", "attempts", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
