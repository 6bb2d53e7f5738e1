"""Loads write history by run: replays replace, streams resume without loss or copies."""

import os
import tempfile
from collections import Counter

import pytest

from cartwheel.plans.current import merge_into_current
from cartwheel.plans.loads import load_index, load_rows, run_all_loads, run_feed_load
from cartwheel.sources.landing import landed_lines
from cartwheel.warehouse import Warehouse


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_a_load_reads_its_lines_once(spark, data_root):
    lines = landed_lines(spark, os.path.join(data_root, "sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    wh = Warehouse.fresh(spark, "once")
    run_all_loads(spark, lines.mapInArrow(counted, lines.schema), wh, spread=False)
    assert read.value == lines.count()
    columns = ("load_id", "path", "lines")
    assert Counter(map(tuple, wh.loads().select(*columns).collect())) == Counter(map(tuple, load_index(lines).select(*columns).collect()))
