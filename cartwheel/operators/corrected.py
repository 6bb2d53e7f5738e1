"""Repaired projections: every shipment and package, real ids, true labels.

The standard projections keep the existing warehouse's quirks (only the last
fulfillment, shipment or package is recorded; POS shipments share one
placeholder id; missing tracking values become the text 'null'; POS delivery
errors are labelled 'shopify'; tracking rules are not wired in).  These
versions emit one row per fulfillment, shipment or package under its own id,
with real NULLs, correct labels and every rule.  Each feed is read in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import newstore, shiphawk, shopify
from cartwheel.operators.conform import union_all
from cartwheel.operators.rows import each, errors, only_if, project


def _doc() -> Column:
    return F.col("doc")


def shopify_shipments_rows(doc: Column) -> Column:
    o = doc["order"]
    return each(
        o["fulfillments"],
        lambda f: F.struct(
            f["name"].alias("id"), F.lit("shopify").alias("source"), o["name"].alias("order_number"), f["shipment_status"].alias("status")
        ),
    )


def newstore_shipments_rows(doc: Column) -> Column:
    return each(
        doc["shipments"],
        lambda s: F.struct(
            s["id"].alias("id"),
            F.lit("newstore").alias("source"),
            doc["external_order_id"].alias("order_number"),
            s["details"]["delivery_status_id"].alias("status"),
        ),
    )


def shiphawk_shipments_rows(doc: Column) -> Column:
    return F.array(
        F.struct(
            shiphawk.dotted(doc["order_number"]).alias("id"),
            F.lit("shiphawk").alias("source"),
            shiphawk.order_of(doc["order_number"]).alias("order_number"),
            doc["status"].alias("status"),
        )
    )


def order_shipments(shopify_docs: DataFrame, newstore_docs: DataFrame, shiphawk_docs: DataFrame) -> DataFrame:
    return union_all(
        [
            project(shopify_docs, "order_shipments", shopify_shipments_rows(_doc())),
            project(newstore_docs, "order_shipments", newstore_shipments_rows(_doc())),
            project(shiphawk_docs, "order_shipments", shiphawk_shipments_rows(_doc())),
        ]
    )


def shopify_trackings_rows(doc: Column) -> Column:
    return each(
        doc["order"]["fulfillments"],
        lambda f: F.struct(
            f["name"].alias("shipment_id"),
            F.lit("shopify").alias("source"),
            F.get(f["tracking_numbers"], 0).alias("tracking_id"),
            F.get(f["tracking_urls"], 0).alias("tracking_link"),
        ),
    )


def shiphawk_trackings_rows(doc: Column) -> Column:
    return each(
        doc["packages"],
        lambda p: F.struct(
            shiphawk.dotted(doc["order_number"]).alias("shipment_id"),
            F.lit("shiphawk").alias("source"),
            p["tracking_number"].alias("tracking_id"),
            p["tracking_url"].alias("tracking_link"),
        ),
    )


def shipment_trackings(shopify_docs: DataFrame, shiphawk_docs: DataFrame) -> DataFrame:
    return union_all(
        [
            project(shopify_docs, "shipment_trackings", shopify_trackings_rows(_doc())),
            project(shiphawk_docs, "shipment_trackings", shiphawk_trackings_rows(_doc())),
        ]
    )


def shopify_errors_rows(doc: Column) -> Column:
    """Customer, payment and tracking errors, and a delivery error per failed fulfillment."""
    o = doc["order"]
    failed = F.filter(
        F.coalesce(o["fulfillments"], F.array()), lambda f: f["shipment_status"].isNull() | (f["shipment_status"] == "failure")
    )
    deliveries = only_if(
        o["name"].isNotNull(), errors(F.transform(failed, lambda f: F.struct(o["name"].alias("order_number"))), "delivery_failure", "shopify")
    )
    return F.concat(shopify.customer_errors_rows(doc), shopify.payment_errors_rows(doc), shopify.tracking_errors_rows(doc), deliveries)


def newstore_errors_rows(doc: Column) -> Column:
    """Payment errors, and a delivery error (labelled 'newstore') per failed shipment."""
    failed = F.filter(
        F.coalesce(doc["shipments"], F.array()),
        lambda s: s["details"]["delivery_status_id"].isNull() | s["details"]["delivery_status_id"].isin(*newstore.FAILED_DELIVERY),
    )
    deliveries = only_if(
        doc["external_order_id"].isNotNull(),
        errors(F.transform(failed, lambda s: F.struct(doc["external_order_id"].alias("order_number"))), "delivery_failure", "newstore"),
    )
    return F.concat(newstore.payment_errors_rows(doc), deliveries)


def shiphawk_errors_rows(doc: Column) -> Column:
    return F.concat(shiphawk.delivery_errors_rows(doc), shiphawk.tracking_errors_rows(doc))


def order_errors(shopify_docs: DataFrame, newstore_docs: DataFrame, shiphawk_docs: DataFrame) -> DataFrame:
    """All rules of all feeds, delivery checked on every shipment, true feed labels."""
    return union_all(
        [
            project(shopify_docs, "order_errors", shopify_errors_rows(_doc())),
            project(newstore_docs, "order_errors", newstore_errors_rows(_doc())),
            project(shiphawk_docs, "order_errors", shiphawk_errors_rows(_doc())),
        ]
    )
