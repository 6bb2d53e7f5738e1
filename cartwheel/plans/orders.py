"""Views of whole orders, drawn together from several feeds or tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import corrected, shiphawk
from cartwheel.operators.conform import union_all
from cartwheel.operators.documents import parsed_lines
from cartwheel.operators.rows import accepted, only_if
from cartwheel.plans.loads import feed_rows
from cartwheel.schemas import FEEDS, TABLES
from cartwheel.warehouse import Warehouse

# What a feed's documents describe: versions of one record share this value.
_RECORD_OF = {"shopify": lambda doc: doc["order"]["name"], "newstore": lambda doc: doc["order_id"], "shiphawk": lambda doc: doc["order_number"]}
_ORDER_OF = {
    "shopify": lambda doc: doc["order"]["name"],
    "newstore": lambda doc: doc["external_order_id"],
    "shiphawk": lambda doc: shiphawk.order_of(doc["order_number"]),
}
_ERROR_ROWS = {"shopify": corrected.shopify_errors_rows, "newstore": corrected.newstore_errors_rows, "shiphawk": corrected.shiphawk_errors_rows}
_SHIPMENT_ROWS = {"shopify": corrected.shopify_shipments_rows, "newstore": corrected.newstore_shipments_rows, "shiphawk": corrected.shiphawk_shipments_rows}


def _by_feed(value) -> Column:
    """``value(feed, document)`` of each line's own feed."""
    return F.coalesce(*[F.when(F.col("feed") == feed, value(feed, F.col(f"doc_{feed}"))) for feed in FEEDS])


def open_order_errors(lines: DataFrame) -> DataFrame:
    """Errors that the newest documents of each record still show, one row per order, error and source.

    A newer document without an error takes it back, so documents without errors count
    too.  Both aggregations combine map-side, and hold only the few errors that differ.
    """
    docs = parsed_lines(lines, FEEDS).where(F.col("is_document"))
    errors = F.concat(*[only_if(F.col("feed") == f, _ERROR_ROWS[f](F.col(f"doc_{f}"))) for f in FEEDS])
    record = _by_feed(lambda feed, doc: _RECORD_OF[feed](doc)).alias("record")
    rows = docs.select("feed", "updated_at", record, "path", "line_no", F.explode_outer(accepted(errors, "order_errors")).alias("error"))
    # A document that names no record is one of its own.
    own = F.when(F.col("record").isNull(), F.struct("path", "line_no")).alias("own")
    versions = rows.groupBy("feed", "record", own, "updated_at").agg(F.collect_set("error").alias("errors"))
    newest = versions.groupBy("feed", "record", "own").agg(F.max("updated_at").alias("updated_at"), F.max_by("errors", "updated_at").alias("errors"))
    found = newest.select("updated_at", F.inline("errors")).where(F.col("order_number").isNotNull())
    return found.groupBy("order_number", "error_type", "source").agg(F.max("updated_at").alias("updated_at"))


def corrected_order_items(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Every loaded item with its order number and the feeds that report its shipment (``shipment_sources``).

    Documents are parsed once, for items and shipments.  Shipment ids are unique on the
    right side of the join, so no item is multiplied, however many share a placeholder id.
    """
    columns = [c for c in TABLES["order_items"].columns if c != "updated_at"]

    def items(feed: str, doc: Column) -> Column:
        order = _ORDER_OF[feed](doc).alias("order_number")
        return F.transform(feed_rows(feed, doc)["order_items"], lambda r: F.struct(*[r[c].alias(c) for c in columns], order))

    docs = parsed_lines(lines, FEEDS).where(F.col("is_document"))
    shipments = accepted(_by_feed(lambda feed, doc: _SHIPMENT_ROWS[feed](doc)), "order_shipments")
    reported = F.transform(shipments, lambda s: F.struct(s["id"].alias("id"), s["source"].alias("reported_by")))
    staged = wh.stage(docs.select("updated_at", _by_feed(items).alias("items"), reported.alias("shipments")), "items")
    sources = staged.select(F.inline("shipments")).groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("reported_by")), ",").alias("shipment_sources"))
    rows = staged.select("updated_at", F.inline("items"))
    joined = rows.join(sources.withColumnRenamed("id", "_shipment"), F.col("shipment_id") == F.col("_shipment"), "left")
    return joined.select(*TABLES["order_items"].columns, "order_number", "shipment_sources")


def _entries(history: DataFrame, number: str, kind: Column, text: Column, customer_id: str | None = None, created_at: str | None = None) -> DataFrame:
    absent = lambda name, type_name: (F.col(name) if name else F.lit(None)).cast(type_name)
    return history.select(
        F.col(number).alias("order_number"), kind.alias("kind"), text.cast("string").alias("text"), "updated_at",
        absent(customer_id, "bigint").alias("customer_id"), absent(created_at, "timestamp_ntz").alias("created_at"),
    )


def order_overview(histories: dict[str, DataFrame]) -> DataFrame:
    """One row per order of five histories, with its newest values and how much there is of each kind.

    All five tables go through one aggregation: repeated entries collapse map-side, and what
    is left of an order is a row per distinct source, shipment, error and status.  Among the
    newest rows of an order that tie, the greatest value counts.
    """
    nothing = F.lit(None)
    entries = union_all(
        [
            _entries(histories["orders"], "number", F.lit("order_row"), nothing, "customer_id", "created_at"),
            _entries(histories["order_status"], "order_number", F.concat(F.lit("status:"), "type"), F.col("status")),
            _entries(histories["order_sources"], "order_number", F.lit("source"), F.col("source")),
            _entries(histories["order_shipments"], "order_number", F.lit("shipment"), F.replace(F.col("id"), F.lit("-"), F.lit("."))),
            _entries(histories["order_errors"], "order_number", F.lit("error"), F.col("error_type")),
        ]
    )
    of_kind = lambda kind, value: F.when(F.col("kind") == kind, value)
    # Structs compare by time first; a NULL value comes before all others.
    newest = lambda c: F.max(of_kind("order_row", F.struct("updated_at", c))).alias(c)
    distinct = entries.groupBy("order_number", "kind", "text").agg(F.max("updated_at").alias("updated_at"), newest("customer_id"), newest("created_at"))
    status = lambda kind: F.max(of_kind(f"status:{kind}", F.struct("updated_at", "text")))["text"].alias(f"{kind}_status")
    number_of = lambda kind, name: F.count(of_kind(kind, F.col("text"))).alias(name)
    return distinct.groupBy("order_number").agg(
        F.max("customer_id")["customer_id"].alias("customer_id"),
        F.max("created_at")["created_at"].alias("created_at"),
        *[status(kind) for kind in ("order", "fulfillment", "payment")],
        number_of("source", "sources"),
        number_of("shipment", "shipments"),
        number_of("error", "error_types"),
        F.max("updated_at").alias("last_updated"),
    )
