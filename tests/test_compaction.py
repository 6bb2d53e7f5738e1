"""Folding old runs together changes no reader's result, and leaves less to read."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from cartwheel import queries
from cartwheel.plans import compaction
from cartwheel.plans.loads import run_all_loads
from cartwheel.sources.landing import landed_lines, read_table
from cartwheel.warehouse import Warehouse


def _rows(frame):
    return Counter(map(tuple, frame.collect()))


def _history_scans(frame):
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and "line_no" in line for line in plan.splitlines())


def test_an_unfinished_fold_counts_for_nothing(spark, data_root, monkeypatch):
    lines = landed_lines(spark, os.path.join(data_root, "sf0.001")).where("path LIKE 'newstore/%'")
    wh = Warehouse.fresh(spark, "fold-crash")
    for _ in range(2):
        run_all_loads(spark, lines, wh)
    before = _rows(wh.read_history("order_items"))
    write = Warehouse._overwrite_partitions

    def crash(rows, path, by):
        if path.endswith("folded_loads"):
            raise RuntimeError("stopped")
        write(rows, path, by)

    monkeypatch.setattr(Warehouse, "_overwrite_partitions", staticmethod(crash))
    try:
        wh.fold_history(dt.datetime.now())
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert wh.loads().select("run_id").distinct().count() == 2 and _rows(wh.read_history("order_items")) == before
    wh.fold_history(dt.datetime.now())
    assert _rows(wh.read_history("order_items")) == before


def test_compacting_twice_changes_nothing(spark, data_root):
    tables = os.path.join(data_root, "odd")
    runs = read_table(spark, tables, "load_runs")
    once = queries.load_history_compaction(spark, tables)
    wh = Warehouse.fresh(spark, "compact-twice")
    assert _rows(compaction.compact(wh, once, runs)) == _rows(once)
    partitions = [p for p in os.listdir(wh.current_snapshot("load_history").removeprefix("file:")) if p.startswith("day=")]
    assert 0 < len(partitions) <= compaction.REPLAY_DAYS + 2
    assert once.count() < read_table(spark, tables, "load_history").where(F.lit(True)).count()
