"""Storefront feed: projections of order documents and the storefront rules.

Every field lives under the top-level ``order`` object.  Each ``*_rows``
function maps a parsed document to candidate rows of one table; the
DataFrame functions below take ``feed_documents(lines, "shopify")`` and
return accepted rows with their lineage (``path``, ``line_no``, ``load_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import as_bigint, first_or_null_text, last_element, local_date_time, size_of
from cartwheel.operators.rows import accepted, each, errors, flat_each, only_if, project

SOURCE = "shopify"


def _o(doc: Column) -> Column:
    return doc["order"]


def orders_rows(doc: Column) -> Column:
    """One orders row; a missing ``address2`` becomes the text 'null'."""
    o = _o(doc)
    address = o["shipping_address"]
    return F.array(
        F.struct(
            o["name"].alias("number"),
            as_bigint(o["customer"]["id"]).alias("customer_id"),
            address["address1"].alias("street1"),
            F.coalesce(address["address2"], F.lit("null")).alias("street2"),
            address["zip"].alias("zip_code"),
            address["city"].alias("city"),
            address["country"].alias("country"),
            local_date_time(o["created_at"]).alias("created_at"),
        )
    )


def customers_rows(doc: Column) -> Column:
    """One customers row for an integer customer id; missing names become 'null'."""
    customer = _o(doc)["customer"]
    return F.array(
        F.struct(
            as_bigint(customer["id"]).alias("id"),
            F.coalesce(customer["last_name"], F.lit("null")).alias("lastname"),
            F.coalesce(customer["first_name"], F.lit("null")).alias("firstname"),
        )
    )


def order_items_rows(doc: Column) -> Column:
    """One row per line item of every fulfillment; the shipment is the fulfillment's name."""
    return flat_each(
        _o(doc)["fulfillments"],
        lambda f: each(
            f["line_items"],
            lambda li: F.struct(
                li["sku"].alias("id"),
                f["name"].alias("shipment_id"),
                F.lit(SOURCE).alias("source"),
                li["name"].alias("name"),
                li["price"].alias("price"),
                as_bigint(li["quantity"]).alias("quantity"),
            ),
        ),
    )


def order_sources_rows(doc: Column) -> Column:
    return F.array(F.struct(_o(doc)["name"].alias("order_number"), F.lit(SOURCE).alias("source")))


def order_status_rows(doc: Column) -> Column:
    """Order, fulfillment and payment status rows.

    Order status: cancelled if ``cancelled_at`` is set, else closed if
    ``closed_at`` is set, else opened.  Fulfillment status defaults to
    'unfulfilled'.  No payment row when ``financial_status`` is NULL.
    """
    o = _o(doc)
    order_state = (
        F.when(o["cancelled_at"].isNotNull(), F.lit("cancelled"))
        .when(o["closed_at"].isNotNull(), F.lit("closed"))
        .otherwise(F.lit("opened"))
    )

    def row(kind: str, status: Column) -> Column:
        return F.struct(
            o["name"].alias("order_number"), F.lit(SOURCE).alias("source"), F.lit(kind).alias("type"), status.alias("status")
        )

    return F.array(
        row("order", order_state),
        row("fulfillment", F.coalesce(o["fulfillment_status"], F.lit("unfulfilled"))),
        row("payment", o["financial_status"]),
    )


def _last_fulfillment(doc: Column) -> Column:
    return last_element(_o(doc)["fulfillments"])


def order_shipments_rows(doc: Column) -> Column:
    """The last fulfillment of the order as its shipment."""
    f = _last_fulfillment(doc)
    return only_if(
        F.size(_o(doc)["fulfillments"]) > 0,
        F.array(
            F.struct(
                f["name"].alias("id"),
                F.lit(SOURCE).alias("source"),
                _o(doc)["name"].alias("order_number"),
                f["shipment_status"].alias("status"),
            )
        ),
    )


def shipment_trackings_rows(doc: Column) -> Column:
    """First tracking number and link of the last fulfillment ('null' text for none)."""
    f = _last_fulfillment(doc)
    return only_if(
        F.size(_o(doc)["fulfillments"]) > 0,
        F.array(
            F.struct(
                f["name"].alias("shipment_id"),
                F.lit(SOURCE).alias("source"),
                first_or_null_text(f["tracking_numbers"]).alias("tracking_id"),
                first_or_null_text(f["tracking_urls"]).alias("tracking_link"),
            )
        ),
    )


def _flag(doc: Column, condition: Column, error_type: str) -> Column:
    o = _o(doc)
    return only_if(o["name"].isNotNull() & condition, errors(F.array(F.struct(o["name"].alias("order_number"))), error_type, SOURCE))


def customer_errors_rows(doc: Column) -> Column:
    """'missing_customer_info' when the customer, its id or either name is NULL (empty text passes)."""
    c = _o(doc)["customer"]
    return _flag(doc, c.isNull() | c["id"].isNull() | c["first_name"].isNull() | c["last_name"].isNull(), "missing_customer_info")


def payment_errors_rows(doc: Column) -> Column:
    """'payment_failure' when the payment status is exactly 'voided'."""
    return _flag(doc, _o(doc)["financial_status"] == "voided", "payment_failure")


def delivery_errors_rows(doc: Column) -> Column:
    """'delivery_failure' when the last shipment's status is NULL or exactly 'failure'."""
    shipments = accepted(order_shipments_rows(doc), "order_shipments")
    failed = F.filter(shipments, lambda r: r["status"].isNull() | (r["status"] == "failure"))
    return errors(failed, "delivery_failure", SOURCE)


def tracking_errors_rows(doc: Column) -> Column:
    """'tracking_number_error' for each fulfillment (any position) with no tracking numbers."""
    o = _o(doc)
    bare = F.filter(
        F.coalesce(o["fulfillments"], F.array()), lambda f: size_of(f["tracking_numbers"]) == 0
    )
    return only_if(o["name"].isNotNull(), errors(F.transform(bare, lambda f: F.struct(o["name"].alias("order_number"))), "tracking_number_error", SOURCE))


def written_values(doc: Column) -> dict[str, dict[str, Column]]:
    """By table, the texts behind required columns that may not convert to the column's type."""
    o = _o(doc)
    return {"orders": {"created_at": o["created_at"]}, "customers": {"id": o["customer"]["id"]}}


# Candidate rows by target table, in load order, and the rules the load writes
# (tracking errors are not wired into the load).
ROWS = {
    "orders": orders_rows,
    "customers": customers_rows,
    "order_items": order_items_rows,
    "order_sources": order_sources_rows,
    "order_status": order_status_rows,
    "order_shipments": order_shipments_rows,
    "shipment_trackings": shipment_trackings_rows,
}
LOAD_RULE_ROWS = (customer_errors_rows, payment_errors_rows, delivery_errors_rows)


def _doc() -> Column:
    return F.col("doc")


def orders(docs: DataFrame) -> DataFrame:
    return project(docs, "orders", orders_rows(_doc()))


def customers(docs: DataFrame) -> DataFrame:
    return project(docs, "customers", customers_rows(_doc()))


def order_items(docs: DataFrame) -> DataFrame:
    return project(docs, "order_items", order_items_rows(_doc()))


def order_sources(docs: DataFrame) -> DataFrame:
    return project(docs, "order_sources", order_sources_rows(_doc()))


def order_status(docs: DataFrame) -> DataFrame:
    return project(docs, "order_status", order_status_rows(_doc()))


def order_shipments(docs: DataFrame) -> DataFrame:
    return project(docs, "order_shipments", order_shipments_rows(_doc()))


def shipment_trackings(docs: DataFrame) -> DataFrame:
    return project(docs, "shipment_trackings", shipment_trackings_rows(_doc()))


def customer_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", customer_errors_rows(_doc()))


def payment_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", payment_errors_rows(_doc()))


def delivery_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", delivery_errors_rows(_doc()))


def tracking_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", tracking_errors_rows(_doc()))


PROJECTIONS = {
    "orders": orders,
    "customers": customers,
    "order_items": order_items,
    "order_sources": order_sources,
    "order_status": order_status,
    "order_shipments": order_shipments,
    "shipment_trackings": shipment_trackings,
}
LOAD_RULES = (customer_errors, payment_errors, delivery_errors)
