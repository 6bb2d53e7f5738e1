"""Keep-latest deduplication: worked cases, a brute-force check and its laws."""

import datetime as dt
import random
from collections import Counter

import pytest

from cartwheel.operators import dedup

SCHEMA = "id STRING, order_number STRING, status STRING, updated_at TIMESTAMP_NTZ"
KEYS = ("id", "status")


def t(n):
    return dt.datetime(2026, 9, 1) + dt.timedelta(seconds=n)


# Shipment rows made up for the test, keyed by (id, status): ties, NULL keys and a
# placeholder id shared by orders.
CASES = [
    ("a", "#1", "delivered", t(1), False),
    ("a", "#1", "delivered", t(2), True),
    ("a", "#1", "delivered", t(2), True),
    ("a", "#1", "in_transit", t(1), True),
    ("b", "#2", None, t(1), True),
    ("b", "#2", None, t(2), True),
    ("id value ?", "#3", "delivered", t(1), False),
    ("id value ?", "#4", "delivered", t(2), True),
]


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_worked_cases(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], SCHEMA)
    kept = bag(dedup.keep_latest(df, KEYS).collect())
    assert kept == bag([c[:4] for c in CASES if c[4]])
    gone = bag(dedup.superseded(df, KEYS).collect())
    assert gone == bag([c[:4] for c in CASES if not c[4]])


def brute_force(rows):
    newest = {}
    for r in rows:
        if r[0] is not None and r[2] is not None:
            key = (r[0], r[2])
            newest[key] = max(newest.get(key, r[3]), r[3])
    return [r for r in rows if r[0] is None or r[2] is None or r[3] == newest[(r[0], r[2])]]


def random_rows(seed, n=400):
    rng = random.Random(seed)
    ids = ["a", "b", "null", "", None, "id value ?"]
    statuses = ["delivered", "Delivered", "delivered ", None, "failure"]
    return [(rng.choice(ids), f"#{rng.randint(1, 5)}", rng.choice(statuses), t(rng.randint(0, 4))) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    assert bag(dedup.keep_latest(df, KEYS).collect()) == bag(brute_force(rows))


@pytest.mark.parametrize("seed", [4, 5])
def test_laws(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    once = dedup.keep_latest(df, KEYS)
    # Idempotent.
    assert bag(dedup.keep_latest(once, KEYS).collect()) == bag(once.collect())
    # Kept rows plus superseded rows are the input.
    assert bag(once.collect()) + bag(dedup.superseded(df, KEYS).collect()) == bag(rows)
    # Deduplicating a part first and merging the rest gives the same rows.
    a, b = rows[:200], rows[200:]
    first = dedup.keep_latest(spark.createDataFrame(a, SCHEMA), KEYS)
    merged = dedup.keep_latest(first.unionByName(spark.createDataFrame(b, SCHEMA)), KEYS)
    assert bag(merged.collect()) == bag(once.collect())


def test_counts_agree_with_rows(spark):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    counts = dedup.dedup_counts(df, KEYS).first()
    kept = len(brute_force(rows))
    keyed = Counter((r[0], r[2]) for r in rows if r[0] is not None and r[2] is not None)
    assert (counts.rows_in, counts.rows_kept, counts.rows_removed) == (len(rows), kept, len(rows) - kept)
    assert counts.dup_keys == sum(1 for n in keyed.values() if n > 1)


def test_duplicate_groups_group_null_keys(spark):
    rows = [("#1", None, t(1)), ("#1", None, t(2)), ("#2", 5, t(1)), ("#2", 5, t(1)), ("#3", 6, t(1))]
    df = spark.createDataFrame(rows, "number STRING, customer_id BIGINT, updated_at TIMESTAMP_NTZ")
    got = {tuple(r) for r in dedup.duplicate_groups(df, ("number", "customer_id")).collect()}
    assert got == {("#1", None, t(2), 2), ("#2", 5, t(1), 2)}
