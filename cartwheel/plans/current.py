"""Current tables: keep-latest deduplication of history into new snapshots.

History stays append-only; each run writes a fresh snapshot of the current
table and publishes it through the warehouse manifest only after the write
commits, so readers see either the old or the new table, never half of one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dedup
from cartwheel.operators.conform import union_all
from cartwheel.plans.loads import run_all_loads
from cartwheel.schemas import TABLES
from cartwheel.warehouse import Warehouse

# Keep-latest key of the status table when each status type is kept separately.
STATUS_BY_TYPE_KEYS = ("order_number", "source", "type")


def dedup_keys(table: str, *, by_type: bool = False) -> tuple[str, ...]:
    if by_type:
        if table != "order_status":
            raise ValueError("only order_status has a per-type key")
        return STATUS_BY_TYPE_KEYS
    return TABLES[table].dedup_keys


def deduplicate(history: DataFrame, table: str, *, by_type: bool = False) -> DataFrame:
    """Keep-latest rows of ``history`` for ``table``, columns unchanged."""
    return dedup.keep_latest(history.select(*TABLES[table].columns), dedup_keys(table, by_type=by_type))


def refresh_current(wh: Warehouse, history: DataFrame, table: str, *, by_type: bool = False) -> DataFrame:
    """Overwrite the current ``table`` with the deduplicated ``history``; return it, read back."""
    snapshot = wh.publish_current(deduplicate(history, table, by_type=by_type), table)
    return wh.read_snapshot(table, snapshot)


def rebuild_current_tables(spark: SparkSession, histories: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Rebuild every current table from its history; one row per table with the kept count.

    All snapshots are written first and switched to together, so readers see
    either every old table or every new one.
    """
    snapshots = wh.publish_currents({table: deduplicate(history, table) for table, history in histories.items()})
    counts = [
        wh.read_snapshot(table, snapshot).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        for table, snapshot in snapshots.items()
    ]
    return union_all(counts)


def merge_into_current(wh: Warehouse, history: DataFrame, load: DataFrame, table: str, loads: DataFrame | None = None) -> DataFrame:
    """Append a load's rows to history and merge them into the current table.

    Keep-latest of a union equals keep-latest of (keep-latest of one part)
    united with the other, so only the current table and the load are read.
    ``history``, the rows from before this warehouse, is read only when there is
    no current table yet, or when the load replaces an earlier copy of itself,
    whose rows the current table may hold.
    """
    run_id = wh.append_history(load, table, loads)
    columns = TABLES[table].columns
    if wh.replaces_loads(run_id):
        return refresh_current(wh, history.select(*columns).unionByName(wh.read_history(table)), table)
    before = wh.read_current(table) if wh.current_snapshot(table) else history.select(*columns)
    return refresh_current(wh, before.unionByName(wh.read_run(table, run_id)), table)


def bring_up_to_date(wh: Warehouse, tables: list[str], before: Callable[[str], DataFrame]) -> list[str]:
    """Bring current tables up to date with history, reading only what came since; returns those that changed.

    Each current table remembers the runs that it holds, in the same entry that made it
    current.  New runs are merged into it.  It is rebuilt from all history, with the rows from
    ``before`` this warehouse, if it doesn't know its runs, if a new run replaces lines of another, or
    if runs it holds were folded together since.
    """
    runs = {r.run_id for r in wh.loads().select("run_id").distinct().collect()}
    rebuilt, merged = {}, {}
    for table in tables:
        held = wh.merged_runs(table)
        new = runs - (held or set())
        if held is None or held - runs or (new and wh.replaces_loads(*new)):
            rebuilt[table] = before(table).select(*TABLES[table].columns).unionByName(wh.read_history(table))
        elif new:
            merged[table] = wh.read_current(table).unionByName(wh.read_run(table, *new))
    changed = rebuilt | merged
    if changed:
        wh.publish_currents({table: deduplicate(rows, table) for table, rows in changed.items()}, merged=tuple(sorted(runs)))
    return sorted(changed)


def refresh_warehouse(spark: SparkSession, lines: DataFrame, histories: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Load every landed file, then bring all current tables up to date and switch to them together.

    ``histories`` are the rows from before this warehouse.  Per table: rows that the landed
    files add, rows of the whole history and rows of the current table.  Running it again
    replaces the files' rows, so no table changes.
    """
    run_all_loads(spark, lines, wh)
    loaded = wh.history_counts().groupBy("table_name").agg(F.sum("rows").alias("rows_loaded"))
    whole = {t: history.select(*TABLES[t].columns).unionByName(wh.read_history(t)) for t, history in histories.items()}
    snapshots = wh.publish_currents({t: deduplicate(rows, t) for t, rows in whole.items()})
    count = lambda rows, name: rows.agg(F.count(F.lit(1)).alias(name))
    sizes = [
        count(histories[t], "before").join(count(wh.read_snapshot(t, snapshots[t]), "rows_current")).withColumn("table_name", F.lit(t)) for t in histories
    ]
    added = F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
    return union_all(sizes).join(loaded, "table_name", "left").select("table_name", added.alias("rows_loaded"), (F.col("before") + added).alias("rows_history"), "rows_current")


def dedup_summary(histories: dict[str, DataFrame]) -> DataFrame:
    """Rows in, kept, removed and duplicated keys per history table, from aggregates only."""
    return union_all(
        [
            dedup.dedup_counts(history, dedup_keys(table)).select(
                F.lit(table).alias("table_name"), "rows_in", "rows_kept", "rows_removed", "dup_keys"
            )
            for table, history in histories.items()
        ]
    )
