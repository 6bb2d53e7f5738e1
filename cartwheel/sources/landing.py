"""Landed files: reading them, and routing each file to a feed by its path.

A file belongs to the feed named by the first of ``shopify/``, ``newstore/``
and ``shiphawk/`` found in its path (case-sensitive substring, so
``archive/shopify/x`` is storefront and ``Shopify/x`` goes nowhere).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import FEEDS

# Path markers in routing order: the first one found decides the feed.
FEED_MARKERS = (("shopify", "shopify/"), ("newstore", "newstore/"), ("shiphawk", "shiphawk/"))


def feed_of(path: Column) -> Column:
    """Feed a path routes to, or NULL when none of the markers occurs."""
    out = None
    for feed, marker in FEED_MARKERS:
        out = F.when(path.contains(marker), F.lit(feed)) if out is None else out.when(path.contains(marker), F.lit(feed))
    return out


def routed_to(path: Column, feed: str) -> Column:
    """Predicate for paths that route to ``feed``; written as plain substring
    tests (not through ``feed_of``) so the scan can use it."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    test = None
    for name, marker in FEED_MARKERS:
        if name == feed:
            hit = path.contains(marker)
            return hit if test is None else test & hit
        miss = ~path.contains(marker)
        test = miss if test is None else test & miss
    raise AssertionError("unreachable")


def any_feed(path: Column) -> Column:
    """Predicate for paths that route to some feed."""
    return path.contains("shopify/") | path.contains("newstore/") | path.contains("shiphawk/")


# At most this many parse tasks per input split: a split is one parquet row
# group or file block, so its pieces stay a few megabytes or more even on a
# cluster with thousands of cores.
SPLITS_PER_INPUT_PARTITION = 64


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Lines spread over the cluster before the costly JSON work, when they arrive in few splits.

    A large input arrives in many splits and is returned as it is (no
    shuffle).  A small input stored as a few row groups would otherwise be
    parsed by a few tasks, so it is spread round-robin over up to the
    cluster's parallelism, and at most ``SPLITS_PER_INPUT_PARTITION`` pieces
    per split so that a tiny stream batch does not become thousands of tasks.
    """
    have = lines.rdd.getNumPartitions()
    target = min(lines.sparkSession.sparkContext.defaultParallelism, have * SPLITS_PER_INPUT_PARTITION)
    if have >= target:
        return lines
    return lines.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def route_by_path(lines: DataFrame) -> DataFrame:
    """One row per distinct landed path with the feed it routes to (NULL for none)."""
    return lines.select("path").distinct().select("path", feed_of(F.col("path")).alias("feed"))


def read_feed(lines: DataFrame) -> DataFrame:
    """Every line of every routed file, with its feed and load time."""
    return lines.where(any_feed(F.col("path"))).select(
        "path",
        "line_no",
        feed_of(F.col("path")).alias("feed"),
        "body",
        F.col("modified_at").alias("loaded_at"),
    )


def load_identity(path: Column, modified_at: Column) -> Column:
    """Identity of one load of one file: the file's path and modification time.

    A rerun of the same file version maps to the same identity, so writing by
    identity replaces that load's rows instead of adding copies.  A rewritten
    file (new modification time) is a new load.
    """
    return F.substring(F.sha2(F.concat_ws("|", path, F.unix_micros(modified_at).cast("string")), 256), 1, 24)
