"""Hand-made documents of the three feeds and the rows each load produces.

The documents are made up for the test: two storefront orders with failures,
one cancelled, voided order without a surname, POS orders with pending and
captured payments, and shipping documents with missing statuses and empty
tracking numbers.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import corrected, newstore, shiphawk, shopify
from cartwheel.operators.conform import table_columns
from cartwheel.operators.documents import feed_documents
from cartwheel.plans.loads import feed_table, load_rows

SHOPIFY = [
    '{"order":{"name":"#1","created_at":"2021-02-15T14:10:16-05:00","closed_at":"2021-02-17T09:00:00-05:00","financial_status":"paid","fulfillment_status":"fulfilled","customer":{"id":5000000001,"first_name":"Ana","last_name":"Diaz"},"shipping_address":{"address1":"1 Elm St","address2":"Apt 2","zip":"02110","city":"Boston","country":"US"},"fulfillments":[{"name":"#1.1","shipment_status":"failure","tracking_numbers":["T1"],"tracking_urls":["u1"],"line_items":[{"sku":"A","name":"Tent","price":"99.90","quantity":1},{"sku":"B","name":"Peg","price":"0.50","quantity":8}]},{"name":"#1.2","shipment_status":"delivered","tracking_numbers":["T2","T3"],"tracking_urls":["u2","u3"],"line_items":[{"sku":"C","name":"Lamp","price":"12.00","quantity":2}]}]}}',
    '{"order":{"name":"#2","created_at":"2021-02-16T23:30:00+01:00","cancelled_at":"2021-02-17T08:00:00+01:00","closed_at":"2021-02-17T08:00:00+01:00","financial_status":"voided","fulfillment_status":null,"customer":{"id":2,"first_name":"Bo","last_name":null},"shipping_address":{"address1":"2 Oak St","address2":null,"zip":"75001","city":"Paris","country":"FR"},"fulfillments":[]}}',
    '{"order":{"name":"#3","created_at":"2021-02-17T00:00:00-08:00","financial_status":"pending","fulfillment_status":"partial","customer":{"id":3,"first_name":"","last_name":"Kim"},"shipping_address":{"address1":"3 Ash St","address2":"","zip":"89501","city":"Reno","country":"US"},"fulfillments":[{"name":"#3.1","shipment_status":null,"tracking_numbers":[],"tracking_urls":[null],"line_items":[]}]}}',
]
NEWSTORE = [
    '{"order_id":"n1","external_order_id":"#1","status_label":"Open","shipment_uuid":"s1","payments":[{"status_label":"Captured"},{"status_label":"Pending"}],"shipments":[{"id":"s0","details":{"delivery_status_id":"delivered"}},{"id":"s1","details":{"delivery_status_id":"rejected"}}],"ordered_products":[{"sku":"A","name":"Tent","price":99.9,"quantity":1}]}',
    '{"order_id":"n2","external_order_id":"#4","status_label":"Complete","shipment_uuid":"s2","payments":[{"status_label":"Pending"},{"status_label":"Captured"}],"shipments":[{"id":"s2","details":{"delivery_status_id":"delivered"}}],"ordered_products":[]}',
]
SHIPHAWK = [
    '{"order_number":"#1-2","status":"failure","packages":[{"tracking_number":"T2","tracking_url":"u2"},{"tracking_number":null,"tracking_url":null}],"shipment_line_items":[{"sku":"C","name":"Lamp","value":12.0,"quantity":2}]}',
    '{"order_number":"#5-1-2","status":null,"packages":[{"tracking_number":null},{"tracking_number":"","tracking_url":"u5"}],"shipment_line_items":[{"sku":"D","name":"Rope","value":7.25,"quantity":"3"}]}',
]
LOADED = dt.datetime(2021, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
NAIVE = LOADED.replace(tzinfo=None)


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for folder, docs in (("shopify", SHOPIFY), ("newstore", NEWSTORE), ("shiphawk", SHIPHAWK)):
        rows += [(f"{folder}/2021/a.jsonl", i + 1, LOADED, body) for i, body in enumerate(docs)]
    rows += [("shopify/2021/a.jsonl", 9, LOADED, "{bad"), ("Shopify/b.jsonl", 1, LOADED, SHOPIFY[0])]
    return spark.createDataFrame(rows, "path STRING, line_no BIGINT, modified_at TIMESTAMP, body STRING")


def _rows(df, table, drop_time=True):
    out = [tuple(r) for r in table_columns(df, table).collect()]
    if drop_time:
        out = [tuple(v for v in r if v != NAIVE) for r in out]
    return sorted(out, key=repr)


def _same(got, want):
    assert sorted(got, key=repr) == sorted([tuple(r) for r in want], key=repr)


def test_orders(lines):
    got = _rows(shopify.orders(feed_documents(lines, "shopify")), "orders", drop_time=False)
    _same(
        got,
        [
            ("#1", 5000000001, "1 Elm St", "Apt 2", "02110", "Boston", "US", dt.datetime(2021, 2, 15, 14, 10, 16), NAIVE),
            ("#2", 2, "2 Oak St", "null", "75001", "Paris", "FR", dt.datetime(2021, 2, 16, 23, 30), NAIVE),
            ("#3", 3, "3 Ash St", "", "89501", "Reno", "US", dt.datetime(2021, 2, 17, 0, 0), NAIVE),
        ],
    )


def test_customers(lines):
    got = _rows(shopify.customers(feed_documents(lines, "shopify")), "customers")
    _same(got, [(5000000001, "Diaz", "Ana"), (2, "null", "Bo"), (3, "Kim", "")])


def test_order_items(lines):
    got = _rows(load_rows(lines, "order_items"), "order_items")
    _same(
        got,
        [
            ("A", "#1.1", "shopify", "Tent", Decimal("99.900000000"), 1),
            ("B", "#1.1", "shopify", "Peg", Decimal("0.500000000"), 8),
            ("C", "#1.2", "shopify", "Lamp", Decimal("12.000000000"), 2),
            ("A", "s1", "newstore", "Tent", Decimal("99.900000000"), 1),
            ("C", "#1.2", "shiphawk", "Lamp", Decimal("12.000000000"), 2),
            ("D", "#5.1.2", "shiphawk", "Rope", Decimal("7.250000000"), 3),
        ],
    )


def test_order_sources(lines):
    got = _rows(load_rows(lines, "order_sources"), "order_sources")
    _same(got, [("#1", "shopify"), ("#2", "shopify"), ("#3", "shopify"), ("n1", "newstore"), ("n2", "newstore"), ("#1", "shiphawk"), ("#5", "shiphawk")])


def test_order_status(lines):
    got = _rows(load_rows(lines, "order_status"), "order_status")
    want = [
        ("#1", "shopify", "order", "closed"), ("#1", "shopify", "fulfillment", "fulfilled"), ("#1", "shopify", "payment", "paid"),
        ("#2", "shopify", "order", "cancelled"), ("#2", "shopify", "fulfillment", "unfulfilled"), ("#2", "shopify", "payment", "voided"),
        ("#3", "shopify", "order", "opened"), ("#3", "shopify", "fulfillment", "partial"), ("#3", "shopify", "payment", "pending"),
        ("n1", "newstore", "order", "Open"), ("n1", "newstore", "payment", "pending"),
        ("n2", "newstore", "order", "Complete"), ("n2", "newstore", "payment", "captured"),
    ]
    _same(got, want)


def test_order_shipments(lines):
    got = _rows(load_rows(lines, "order_shipments"), "order_shipments")
    want = [
        ("#1.2", "shopify", "#1", "delivered"), ("#3.1", "shopify", "#3", None),
        ("id value ?", "newstore", "#1", "rejected"), ("id value ?", "newstore", "#4", "delivered"),
        ("#1-2", "shiphawk", "#1", "failure"), ("#5-1-2", "shiphawk", "#5", None),
    ]
    _same(got, want)


def test_shipment_trackings(lines):
    got = _rows(load_rows(lines, "shipment_trackings"), "shipment_trackings")
    want = [("#1.2", "shopify", "T2", "u2"), ("#3.1", "shopify", "null", None), ("#1-2", "shiphawk", None, None), ("#5-1-2", "shiphawk", "", "u5")]
    _same(got, want)


def test_order_errors_as_loaded(lines):
    got = [tuple(v for v in r if v != NAIVE) for r in table_columns(load_rows(lines, "order_errors"), "order_errors").collect()]
    want = [
        ("#2", "missing_customer_info", "shopify"), ("#2", "payment_failure", "shopify"),
        ("n1", "payment_failure", "newstore"), ("#3", "delivery_failure", "shopify"),
        ("#1", "delivery_failure", "shopify"), ("#5", "delivery_failure", "shiphawk"),
    ]
    _same(got, want)


def test_tracking_rules(lines):
    store = [tuple(r)[:2] for r in shopify.tracking_errors(feed_documents(lines, "shopify")).select("order_number", "error_type").collect()]
    ship = [tuple(r)[:2] for r in shiphawk.tracking_errors(feed_documents(lines, "shiphawk")).select("order_number", "error_type").collect()]
    assert store == [("#3", "tracking_number_error")]
    assert ship == [("#5", "tracking_number_error")]


def test_corrected_shipments_keep_every_shipment(lines):
    docs = [feed_documents(lines, f) for f in ("shopify", "newstore", "shiphawk")]
    got = _rows(corrected.order_shipments(*docs), "order_shipments")
    want = [
        ("#1.1", "shopify", "#1", "failure"), ("#1.2", "shopify", "#1", "delivered"), ("#3.1", "shopify", "#3", None),
        ("s0", "newstore", "#1", "delivered"), ("s1", "newstore", "#1", "rejected"), ("s2", "newstore", "#4", "delivered"),
        ("#1.2", "shiphawk", "#1", "failure"), ("#5.1.2", "shiphawk", "#5", None),
    ]
    _same(got, want)


def test_newstore_delivery_label(lines):
    docs = feed_documents(lines, "newstore")
    assert [r.source for r in newstore.delivery_errors(docs).collect()] == ["shopify"]
    assert [r.source for r in newstore.delivery_errors(docs, source_label="newstore").collect()] == ["newstore"]


def test_unrouted_and_bad_lines_give_nothing(lines):
    orders = feed_table(feed_documents(lines, "shopify"), "shopify", "orders")
    assert orders.where("path = 'Shopify/b.jsonl'").count() == 0
    assert orders.count() == 3
