"""Shipping-service feed: projections and rules.

A document is one shipment whose ``order_number`` reads ``<order>-<suffix>``.
Shipments and trackings keep the whole dashed id; items use it with every '-'
turned into '.', the storefront's fulfillment style.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import as_bigint, last_element
from cartwheel.operators.rows import accepted, each, errors, only_if, project

SOURCE = "shiphawk"


def order_of(shipment: Column) -> Column:
    """The order a shipment id belongs to: the text before its first '-'."""
    return F.substring_index(shipment, "-", 1)


def dotted(shipment: Column) -> Column:
    return F.replace(shipment, F.lit("-"), F.lit("."))


def order_shipments_rows(doc: Column) -> Column:
    return F.array(
        F.struct(
            doc["order_number"].alias("id"),
            F.lit(SOURCE).alias("source"),
            order_of(doc["order_number"]).alias("order_number"),
            doc["status"].alias("status"),
        )
    )


def order_items_rows(doc: Column) -> Column:
    return each(
        doc["shipment_line_items"],
        lambda li: F.struct(
            li["sku"].alias("id"),
            dotted(doc["order_number"]).alias("shipment_id"),
            F.lit(SOURCE).alias("source"),
            li["name"].alias("name"),
            li["value"].alias("price"),
            as_bigint(li["quantity"]).alias("quantity"),
        ),
    )


def order_sources_rows(doc: Column) -> Column:
    return F.array(F.struct(order_of(doc["order_number"]).alias("order_number"), F.lit(SOURCE).alias("source")))


def shipment_trackings_rows(doc: Column) -> Column:
    """The last package's tracking number and link; NULLs and empty text kept."""
    package = last_element(doc["packages"])
    return only_if(
        F.size(doc["packages"]) > 0,
        F.array(
            F.struct(
                doc["order_number"].alias("shipment_id"),
                F.lit(SOURCE).alias("source"),
                package["tracking_number"].alias("tracking_id"),
                package["tracking_url"].alias("tracking_link"),
            )
        ),
    )


def delivery_errors_rows(doc: Column) -> Column:
    """'delivery_failure' for shipments with no status ('failure' is not flagged)."""
    shipments = accepted(order_shipments_rows(doc), "order_shipments")
    return errors(F.filter(shipments, lambda r: r["status"].isNull()), "delivery_failure", SOURCE)


def tracking_errors_rows(doc: Column) -> Column:
    """'tracking_number_error' when no package has a non-empty tracking number."""
    has_number = F.exists(doc["packages"], lambda p: p["tracking_number"].isNotNull() & (p["tracking_number"] != ""))
    flagged = doc["order_number"].isNotNull() & ~F.coalesce(has_number, F.lit(False))
    return only_if(flagged, errors(F.array(F.struct(order_of(doc["order_number"]).alias("order_number"))), "tracking_number_error", SOURCE))


ROWS = {
    "order_shipments": order_shipments_rows,
    "order_items": order_items_rows,
    "order_sources": order_sources_rows,
    "shipment_trackings": shipment_trackings_rows,
}
LOAD_RULE_ROWS = (delivery_errors_rows,)


def _doc() -> Column:
    return F.col("doc")


def order_shipments(docs: DataFrame) -> DataFrame:
    return project(docs, "order_shipments", order_shipments_rows(_doc()))


def order_items(docs: DataFrame) -> DataFrame:
    return project(docs, "order_items", order_items_rows(_doc()))


def order_sources(docs: DataFrame) -> DataFrame:
    return project(docs, "order_sources", order_sources_rows(_doc()))


def shipment_trackings(docs: DataFrame) -> DataFrame:
    return project(docs, "shipment_trackings", shipment_trackings_rows(_doc()))


def delivery_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", delivery_errors_rows(_doc()))


def tracking_errors(docs: DataFrame) -> DataFrame:
    return project(docs, "order_errors", tracking_errors_rows(_doc()))


PROJECTIONS = {
    "order_shipments": order_shipments,
    "order_items": order_items,
    "order_sources": order_sources,
    "shipment_trackings": shipment_trackings,
}
LOAD_RULES = (delivery_errors,)
