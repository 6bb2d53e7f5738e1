"""Conforming arbitrary rows to a table: lossless casts and required columns."""

import datetime as dt
from collections import Counter

from cartwheel.operators.conform import conform_split
from cartwheel.plans.loads import row_outcomes
from cartwheel.schemas import LANDED_LINES_SCHEMA


def test_casts_and_required_values(spark):
    # Item rows made up for the test, one with a price that is not a number.
    rows = spark.createDataFrame(
        [
            ("A", "#1.1", "shopify", "Tent", "99.90", "2", dt.datetime(2026, 9, 1)),
            ("B", "#1.1", "shopify", "Peg", "abc", "2", dt.datetime(2026, 9, 1)),
            ("C", None, "shopify", "Lamp", "1", "1", dt.datetime(2026, 9, 1)),
            ("D", "#1.2", "shopify", None, None, None, dt.datetime(2026, 9, 1)),
        ],
        "id STRING, shipment_id STRING, source STRING, name STRING, price STRING, quantity STRING, updated_at TIMESTAMP_NTZ",
    )
    valid, rejected = conform_split(rows, "order_items")
    assert [f.dataType.simpleString() for f in valid.schema.fields if f.name in ("price", "quantity")] == ["decimal(38,9)", "bigint"]
    assert sorted(r.id for r in valid.collect()) == ["A", "D"]
    reasons = {r.id: r.reason for r in rejected.collect()}
    assert reasons == {"B": "price: not a decimal(38,9)", "C": "shipment_id: required"}


def test_conform_outcomes_agree_with_load_counts(spark, data_root):
    import os

    from cartwheel import queries

    tables = os.path.join(data_root, "odd")
    outcomes = queries.conform_rows(spark, tables).collect()
    conforming = {(r.table_name, r.feed): r.rows for r in outcomes if r.outcome == "conforms"}
    loaded = {(r.table_name, r.feed): r.rows for r in queries.load_row_counts(spark, tables).collect()}
    assert conforming == loaded
    assert all(r.outcome.endswith((" missing", " invalid")) for r in outcomes if r.outcome != "conforms")
    listed = Counter((r.table_name, r.feed, r.reason) for r in queries.rejected_rows(spark, tables).collect())
    assert listed == {(r.table_name, r.feed, r.outcome): r.rows for r in outcomes if r.outcome != "conforms"}


def test_reasons_of_rejected_rows(spark):
    # Storefront documents made up for the test.
    bodies = [
        '{"order": {"name": "A", "created_at": "soon", "customer": {"id": "x1"}}}',
        '{"order": {"customer": {"id": 7}}}',
        '{"order": {"name": "C", "created_at": "2026-09-01T10:00:00Z", "customer": {"id": 8}}}',
    ]
    rows = [("shopify/a.json", k, dt.datetime(2026, 9, 1), body) for k, body in enumerate(bodies)]
    lines = spark.createDataFrame(rows, LANDED_LINES_SCHEMA)
    found = row_outcomes(lines).where("reason IS NOT NULL AND table_name IN ('orders', 'customers')").collect()
    assert {(r.line_no, r.table_name, r.reason) for r in found} == {
        (0, "orders", "created_at invalid"),
        (0, "customers", "id invalid"),
        (1, "orders", "number missing, created_at missing"),
    }
