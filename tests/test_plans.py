"""Plan checks: projections and rules stay in the JVM and never shuffle by key."""

import os
import re

import pytest

from cartwheel import queries

PROJECTIONS = [
    "shopify_orders", "shopify_customers", "shopify_order_items", "shopify_order_status", "shopify_order_shipments",
    "shopify_shipment_trackings", "shopify_customer_errors", "shopify_payment_errors", "shopify_delivery_errors",
    "newstore_order_status", "newstore_order_items", "newstore_delivery_errors", "shiphawk_order_items",
    "shiphawk_shipment_trackings", "shiphawk_tracking_errors", "load_order_errors", "corrected_order_errors",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PROJECTIONS)
def test_projection_plan(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    # The only exchange allowed spreads a small input before parsing; nothing shuffles by key.
    assert "hashpartitioning" not in plan.lower()
    assert plan.count("Exchange") == plan.count("RoundRobinPartitioning")
    assert "Python" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(queries.route_by_path(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<path:string>" in plan


def test_dedup_aggregates_before_joining(spark, data_root):
    from cartwheel.operators.dedup import keep_latest
    from cartwheel.sources.landing import read_table

    history = read_table(spark, os.path.join(data_root, "sf0.001"), "hist_order_shipments")
    plan = _plan(keep_latest(history, ("id", "status")))
    assert "Python" not in plan
    # The per-key maximum is combined map-side before any shuffle.
    assert "partial_max" in plan
    # One scan each for the maxima, the rows they pick and the rows with a NULL key; no row is capped.
    assert len(re.findall(r"FileScan parquet", plan)) == 3
    assert "Limit" not in plan and "TakeOrdered" not in plan
