"""Keep-latest deduplication over append-only history.

A row survives when any key column is NULL, or when its ``updated_at`` equals
the greatest ``updated_at`` among rows with equal keys.  Keys compare with
plain ``=``, so the text 'null' is an ordinary value; all rows tied at the
greatest time survive, exact duplicates included.  ``dropDuplicates`` and
``row_number() = 1`` would both lose tied rows.

Plan shape: the per-key maximum is an aggregate, combined map-side before the
shuffle, so a hot key costs one partial row per task.  A semi-join on (keys,
updated_at) then picks the rows, where adaptive execution can broadcast a small
side or split a skewed partition.  Rows with a NULL key are added back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "updated_at"


def _any_null(keys: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _all_set(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def latest_times(rows: DataFrame, keys) -> DataFrame:
    """Greatest ``updated_at`` per non-NULL key."""
    return rows.where(_all_set(keys)).groupBy(*keys).agg(F.max(TS).alias(TS))


def keep_latest(rows: DataFrame, keys) -> DataFrame:
    """Rows with a NULL key, plus rows at their key's greatest ``updated_at``."""
    keys = list(keys)
    newest = rows.where(_all_set(keys)).join(latest_times(rows, keys), [*keys, TS], "left_semi")
    return newest.select(*rows.columns).unionByName(rows.where(_any_null(keys)))


def superseded(rows: DataFrame, keys) -> DataFrame:
    """Rows with all keys set whose ``updated_at`` is below their key's greatest."""
    keys = list(keys)
    return rows.where(_all_set(keys)).join(latest_times(rows, keys), [*keys, TS], "left_anti").select(*rows.columns)


def duplicate_groups(rows: DataFrame, keys) -> DataFrame:
    """Keys (NULLs grouped together) occurring more than once, with newest time and count."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(TS).alias(TS), F.count(F.lit(1)).alias("counter"))
        .where(F.col("counter") > 1)
    )


def dedup_counts(rows: DataFrame, keys) -> DataFrame:
    """One row: rows_in, rows_kept, rows_removed and dup_keys, from aggregates only.

    Rows are first counted per (keys, updated_at), then per key the count at
    the greatest time is the number kept; no join and no per-key buffering.
    """
    keys = list(keys)
    per_time = rows.where(_all_set(keys)).groupBy(*keys, TS).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_time.groupBy(*keys).agg(
        F.max_by("n", TS).alias("kept"), F.sum("n").alias("total")
    )
    keyed = per_key.select("total", "kept", (F.col("total") > 1).cast("bigint").alias("dup"))
    # A row with a NULL key is its own group: counted in and kept.
    unkeyed = rows.where(_any_null(keys)).select(
        F.lit(1).cast("bigint").alias("total"), F.lit(1).cast("bigint").alias("kept"), F.lit(0).cast("bigint").alias("dup")
    )
    totals = keyed.unionByName(unkeyed).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce(F.sum("dup"), F.lit(0)).cast("bigint").alias("dup_keys"),
    )
    return totals.select("rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"), "dup_keys")
