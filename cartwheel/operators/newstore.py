"""Point-of-sale feed: projections and rules.

Fields sit at the document root.  The feed uses ``order_id`` for status and
sources, ``external_order_id`` for shipments and ``shipment_uuid`` for items,
and every shipment row carries the placeholder id 'id value ?'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import as_bigint, last_element
from cartwheel.operators.rows import accepted, each, errors, only_if, project

SOURCE = "newstore"
PLACEHOLDER_SHIPMENT_ID = "id value ?"
FAILED_DELIVERY = ("failed", "rejected", "partially_rejected")


def order_status_rows(doc: Column) -> Column:
    """Order status as written, and the last payment's status lower-cased."""

    def row(kind: str, status: Column) -> Column:
        return F.struct(
            doc["order_id"].alias("order_number"), F.lit(SOURCE).alias("source"), F.lit(kind).alias("type"), status.alias("status")
        )

    return F.array(row("order", doc["status_label"]), row("payment", F.lower(last_element(doc["payments"])["status_label"])))


def order_shipments_rows(doc: Column) -> Column:
    """The last shipment of the order, under the placeholder id."""
    return only_if(
        F.size(doc["shipments"]) > 0,
        F.array(
            F.struct(
                F.lit(PLACEHOLDER_SHIPMENT_ID).alias("id"),
                F.lit(SOURCE).alias("source"),
                doc["external_order_id"].alias("order_number"),
                last_element(doc["shipments"])["details"]["delivery_status_id"].alias("status"),
            )
        ),
    )


def order_sources_rows(doc: Column) -> Column:
    return F.array(F.struct(doc["order_id"].alias("order_number"), F.lit(SOURCE).alias("source")))


def order_items_rows(doc: Column) -> Column:
    """One row per ordered product, under the document's ``shipment_uuid``."""
    return each(
        doc["ordered_products"],
        lambda p: F.struct(
            p["sku"].alias("id"),
            doc["shipment_uuid"].alias("shipment_id"),
            F.lit(SOURCE).alias("source"),
            p["name"].alias("name"),
            p["price"].alias("price"),
            as_bigint(p["quantity"]).alias("quantity"),
        ),
    )


def payment_errors_rows(doc: Column) -> Column:
    """'payment_failure' when the last payment's lower-cased status is 'pending'."""
    statuses = accepted(order_status_rows(doc), "order_status")
    pending = F.filter(statuses, lambda r: (r["type"] == "payment") & (r["status"] == "pending"))
    return errors(pending, "payment_failure", SOURCE)


def delivery_errors_rows(doc: Column, source_label: str = "shopify") -> Column:
    """'delivery_failure' when the last shipment failed, was rejected or has no status.

    These rows are labelled 'shopify' by default, as the existing warehouse
    rows are; pass ``source_label="newstore"`` for the true feed name.
    """
    shipments = accepted(order_shipments_rows(doc), "order_shipments")
    failed = F.filter(shipments, lambda r: r["status"].isNull() | r["status"].isin(*FAILED_DELIVERY))
    return errors(failed, "delivery_failure", source_label)


ROWS = {
    "order_status": order_status_rows,
    "order_shipments": order_shipments_rows,
    "order_sources": order_sources_rows,
    "order_items": order_items_rows,
}
LOAD_RULE_ROWS = (payment_errors_rows, delivery_errors_rows)


def _doc() -> Column:
    return F.col("doc")


def order_status(docs: DataFrame) -> DataFrame:
    return project(docs, "order_status", order_status_rows(_doc()))


def order_shipments(docs: DataFrame) -> DataFrame:
    return project(docs, "order_shipments", order_shipments_rows(_doc()))


def order_sources(docs: DataFrame) -> DataFrame:
    return project(docs, "order_sources", order_sources_rows(_doc()))


def order_items(docs: DataFrame) -> DataFrame:
    return project(docs, "order_items", order_items_rows(_doc()))


def payment_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", payment_errors_rows(_doc()))


def delivery_errors(docs: DataFrame, *, source_label: str = "shopify") -> DataFrame:
    return project(docs, "order_errors", delivery_errors_rows(_doc(), source_label))


PROJECTIONS = {
    "order_status": order_status,
    "order_shipments": order_shipments,
    "order_sources": order_sources,
    "order_items": order_items,
}
LOAD_RULES = (payment_errors, delivery_errors)
