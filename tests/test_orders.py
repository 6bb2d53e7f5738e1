"""Orders across feeds: errors that later documents resolve, items with their shipments, recovered files."""

import datetime as dt
import json
import os
from collections import Counter

from cartwheel import queries
from cartwheel.plans import orders, recovery
from cartwheel.sources.landing import landed_lines, read_table
from cartwheel.warehouse import Warehouse


def _lines(spark, rows):
    """Made-up landed lines: feed, day and document."""
    made = [(f"{feed}/{k}.jsonl", 1, dt.datetime(2026, 9, day), json.dumps(doc)) for k, (feed, day, doc) in enumerate(rows)]
    return spark.createDataFrame(made, "path STRING, line_no BIGINT, modified_at TIMESTAMP, body STRING")


def _order(name, paid, **more):
    return {"order": {"name": name, "financial_status": paid, "customer": {"id": 1, "first_name": "A", "last_name": "B"}, "fulfillments": [], **more}}


def test_later_documents_resolve_errors(spark):
    rows = [
        ("shopify", 3, _order("#1", "paid")), ("shopify", 2, _order("#1", "voided")),
        ("shopify", 2, _order("#2", "paid")), ("shopify", 3, _order("#2", "voided")), ("shopify", 3, _order("#2", "voided")),
        ("shiphawk", 2, {"order_number": "#3-1", "packages": [{"tracking_number": "x"}]}), ("shiphawk", 4, {"order_number": "#3-2", "status": "new", "packages": [{"tracking_number": "x"}]}),
        ("shiphawk", 2, {"status": None, "packages": []}),
    ]
    found = {(r.order_number, r.error_type, r.updated_at.day) for r in orders.open_order_errors(_lines(spark, rows)).collect() if r.error_type != "missing_customer_info"}
    assert found == {("#2", "payment_failure", 3), ("#3", "delivery_failure", 2)}


def test_items_keep_their_rows_and_gain_two_columns(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        found = queries.corrected_order_items(spark, tables)
        plain = queries.load_order_items(spark, tables)
        assert Counter(map(tuple, found.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
        shipments = {}
        for r in queries.corrected_order_shipments(spark, tables).select("id", "source").distinct().collect():
            shipments.setdefault(r.id, set()).add(r.source)
        rows = found.collect()
        assert all(r.shipment_sources == (",".join(sorted(shipments[r.shipment_id])) if r.shipment_id in shipments else None) for r in rows)
        assert {"shiphawk,shopify", None} <= {r.shipment_sources for r in rows}


def test_items_take_their_documents_order_number(spark):
    item = [{"sku": "a", "quantity": 1}]
    rows = [
        ("shopify", 1, _order("#1", "paid", fulfillments=[{"name": "#1.1", "line_items": item * 2}])),
        ("shiphawk", 1, {"order_number": "#1-1", "shipment_line_items": item}),
        ("newstore", 1, {"external_order_id": "#7", "shipment_uuid": "u", "ordered_products": [{"id": "a", "quantity": 1}]}),
    ]
    found = orders.corrected_order_items(_lines(spark, rows), Warehouse.fresh(spark, "items-test")).collect()
    assert {(r.source, r.order_number, r.shipment_sources) for r in found} >= {("shopify", "#1", "shiphawk,shopify"), ("shiphawk", "#1", "shiphawk,shopify")}
    assert {r.order_number for r in found} <= {"#1", "#7"}


def test_recovered_files_are_missed_no_more(spark, data_root):
    tables = os.path.join(data_root, "odd")
    notices, runs = read_table(spark, tables, "file_notices"), read_table(spark, tables, "load_runs")
    wh = Warehouse.fresh(spark, "recovery-test")
    missed = recovery.recover(spark, landed_lines(spark, tables), notices, runs, wh)
    names = {r.name for r in missed.where("lines > 0").collect()}
    assert names == {r.path for r in wh.loads().collect()}
    ledger = spark.read.parquet(wh.current_snapshot("load_runs"))
    assert ledger.count() == runs.count() + missed.count() and recovery.missed_versions(notices, ledger).isEmpty()
