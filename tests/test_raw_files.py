"""Raw files: line numbers however files are divided, and loads in batches and streams."""

import os
from collections import Counter

import pytest

from cartwheel.plans.loads import run_all_loads
from cartwheel.sources.raw_files import raw_lines
from cartwheel.warehouse import Warehouse

# Made-up documents for the test, among blank and broken lines.
LINES = ['{"order":{"name":"#%d","created_at":"2026-09-01T10:00:00Z","customer":{"id":%d}}}' % (k, k) for k in range(900)] + ["", "{bad", "é" * 300, ""]


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "100", "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def _write(root, name, lines, end="\n"):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def _rows(frame):
    return Counter((r.path, r.line_no, r.body) for r in frame.collect())


def test_lines_keep_their_numbers_in_many_splits(spark, tmp_path, small_splits):
    files = {"shopify/a b+c%20é#1.jsonl": "\n", "shopify/windows.jsonl": "\r\n", "old.csv": "\r", "deep/er/shopify/x.jsonl": "\n"}
    for name, end in files.items():
        _write(tmp_path, name, LINES, end)
    _write(tmp_path, "empty.jsonl", [])
    (tmp_path / "open.jsonl").write_text("one\n\nno line end")
    expected = Counter((name, k, line) for name in files for k, line in enumerate(LINES, 1))
    expected.update([("open.jsonl", 1, "one"), ("open.jsonl", 2, ""), ("open.jsonl", 3, "no line end")])
    lines = raw_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 1
    assert _rows(lines) == expected
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert _rows(raw_lines(spark, f"file://{tmp_path}")) == expected


def test_folders_by_date_are_listed_in_one_job(spark, tmp_path):
    for day in range(13):
        for hour in range(33):
            _write(tmp_path, f"shopify/{day}/{hour}/x.jsonl", ["one", "two"])
    spark.sparkContext.setJobGroup("listing", "listing")
    lines = raw_lines(spark, str(tmp_path))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 1
    assert Counter(r.line_no for r in lines.collect()) == {1: 429, 2: 429}
