"""Documents with missing parts: which rows they still give and which they lose.

The documents are made up for the test.
"""

import datetime as dt

import pytest

from cartwheel.operators.documents import feed_documents
from cartwheel.plans.loads import feed_rows, feed_table

LOADED = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)

DOCS = [
    ("shopify/a.jsonl", '{"order":{"name":"#7","created_at":"2021-02-15T14:10:16Z","customer":null,"shipping_address":null,"fulfillments":null,"financial_status":null}}'),
    ("newstore/a.jsonl", '{"order_id":"n7","external_order_id":"#7","status_label":"Open","shipment_uuid":"s7","payments":[],"shipments":[],"ordered_products":[]}'),
    ("shiphawk/a.jsonl", '{"order_number":"#8-1","status":"delivered","packages":[],"shipment_line_items":[]}'),
    ("shiphawk/a.jsonl", '{"order_number":null,"status":null,"packages":[{"tracking_number":"T9"}],"shipment_line_items":[{"sku":"Z","quantity":1}]}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(path, i + 1, LOADED, body) for i, (path, body) in enumerate(DOCS)]
    return spark.createDataFrame(rows, "path STRING, line_no BIGINT, modified_at TIMESTAMP, body STRING")


def _rows(lines, feed, table):
    return [tuple(r) for r in feed_table(feed_documents(lines, feed), feed, table).drop("path", "line_no", "load_id", "updated_at").collect()]


def test_storefront_order_without_customer_address_or_fulfillments(lines):
    assert _rows(lines, "shopify", "orders") == [("#7", None, None, "null", None, None, None, dt.datetime(2021, 2, 15, 14, 10, 16))]
    assert _rows(lines, "shopify", "customers") == []
    assert _rows(lines, "shopify", "order_items") == []
    assert _rows(lines, "shopify", "order_shipments") == []
    # No payment row without a financial status; the customer rule still fires.
    assert sorted(r[2] for r in _rows(lines, "shopify", "order_status")) == ["fulfillment", "order"]
    assert _rows(lines, "shopify", "order_errors") == [("#7", "missing_customer_info", "shopify")]


def test_pos_order_with_empty_payments_and_shipments(lines):
    assert _rows(lines, "newstore", "order_status") == [("n7", "newstore", "order", "Open")]
    assert _rows(lines, "newstore", "order_shipments") == []
    assert _rows(lines, "newstore", "order_errors") == []


def test_shipping_documents_without_packages_or_order_number(lines):
    assert _rows(lines, "shiphawk", "shipment_trackings") == []
    assert _rows(lines, "shiphawk", "order_shipments") == [("#8-1", "shiphawk", "#8", "delivered")]
    # The document without an order number gives no row in any table.
    assert _rows(lines, "shiphawk", "order_items") == []
    assert _rows(lines, "shiphawk", "order_sources") == [("#8", "shiphawk")]
    assert _rows(lines, "shiphawk", "order_errors") == []


def test_feed_rows_are_never_null(spark, lines):
    from pyspark.sql import functions as F

    docs = feed_documents(lines, "shopify")
    sizes = docs.select(*[F.size(rows).alias(t) for t, rows in feed_rows("shopify", F.col("doc")).items()]).first()
    assert all(v is not None and v >= 0 for v in sizes)
