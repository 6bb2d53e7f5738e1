from collections import Counter

import pytest

from cartwheel.llm import sharding

NAMES = [f"s{k}" for k in range(7)]


def test_table_is_even_and_stable():
    table = sharding.fill_table(NAMES, 1009)
    counts = Counter(table)
    assert len(table) == 1009 and set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_table(NAMES[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 6)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.fill_table(["a", "a"])


def test_every_row_gets_the_shard_of_its_slot(spark):
    rows = spark.range(5000).selectExpr("IF(id % 50 = 0, NULL, id % 2500) AS doc_id", "'x' AS shard", "1 AS slot", "NULL AS text")
    placed = sharding.assign_shards(rows, "doc_id", NAMES, 1009)
    found = placed.collect()
    table = sharding.fill_table(NAMES, 1009)
    assert len(found) == 5000 and all(r.shard == NAMES[table[r.slot]] for r in found)
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})
    assert sharding.assign_shards(rows.limit(0), "doc_id", NAMES, 1009).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    sharding.write_shards(spark.range(1000).withColumnRenamed("id", "doc_id"), "doc_id", NAMES, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 7
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1000
