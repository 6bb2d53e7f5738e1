"""Named jobs over a folder of input tables.

Every function takes a Spark session and the folder holding the input tables
(``landed_lines.parquet``, ``hist_orders.parquet`` ...) and returns a
DataFrame.  Jobs that write (loads, deduplication, streams) do so into a fresh
warehouse inside the shared folder named by ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import corrected, newstore, shiphawk, shopify
from cartwheel.operators import dedup as dedup_ops
from cartwheel.operators import documents as docs_ops
from cartwheel.operators import events as events_ops
from cartwheel.operators.conform import table_columns
from cartwheel.plans import compaction
from cartwheel.plans import current as current_plans
from cartwheel.plans import loads as load_plans
from cartwheel.plans import orders as order_plans
from cartwheel.plans import recovery
from cartwheel.schemas import LANDED_LINES_SCHEMA, TABLES
from cartwheel.sources import landing, messages, notices
from cartwheel.sources.landing import landed_lines, read_table
from cartwheel.streaming import triggers, windows
from cartwheel.warehouse import LOAD_ID, Warehouse, new_run_id

MESSAGES_SCHEMA = "message_id BIGINT, topic STRING, payload STRING, attributes MAP<STRING, STRING>, publish_time TIMESTAMP, received_at TIMESTAMP"


def _docs(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return docs_ops.feed_documents(landed_lines(spark, tables_dir), feed)


def _project(spark, tables_dir, feed, fn, table) -> DataFrame:
    return table_columns(fn(_docs(spark, tables_dir, feed)), table)


# ----------------------------------------------------------------- reading and routing


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every routed landed file, with its feed and load time."""
    return landing.read_feed(landed_lines(spark, tables_dir))


def route_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed path with the feed it routes to (NULL for none)."""
    return landing.route_by_path(landed_lines(spark, tables_dir))


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every routed line, whether it is exactly one strict JSON object."""
    return docs_ops.parse_feed(landed_lines(spark, tables_dir))


# ----------------------------------------------------------------- storefront


def shopify_orders(spark, tables_dir):
    """One orders row per storefront order document."""
    return _project(spark, tables_dir, "shopify", shopify.orders, "orders")


def shopify_customers(spark, tables_dir):
    """One customers row per storefront document with an integer customer id."""
    return _project(spark, tables_dir, "shopify", shopify.customers, "customers")


def shopify_order_items(spark, tables_dir):
    """The line items of every fulfillment of storefront documents."""
    return _project(spark, tables_dir, "shopify", shopify.order_items, "order_items")


def shopify_order_sources(spark, tables_dir):
    """One storefront source row per order document."""
    return _project(spark, tables_dir, "shopify", shopify.order_sources, "order_sources")


def shopify_order_status(spark, tables_dir):
    """Order, fulfillment and payment status rows of storefront documents."""
    return _project(spark, tables_dir, "shopify", shopify.order_status, "order_status")


def shopify_order_shipments(spark, tables_dir):
    """The last fulfillment of each storefront order, as its shipment."""
    return _project(spark, tables_dir, "shopify", shopify.order_shipments, "order_shipments")


def shopify_shipment_trackings(spark, tables_dir):
    """First tracking number and link of each storefront order's last fulfillment."""
    return _project(spark, tables_dir, "shopify", shopify.shipment_trackings, "shipment_trackings")


def shopify_customer_errors(spark, tables_dir):
    """Storefront orders with a missing customer, customer id or name."""
    return _project(spark, tables_dir, "shopify", shopify.customer_errors, "order_errors")


def shopify_payment_errors(spark, tables_dir):
    """Storefront orders whose payment was voided."""
    return _project(spark, tables_dir, "shopify", shopify.payment_errors, "order_errors")


def shopify_delivery_errors(spark, tables_dir):
    """Storefront orders whose last shipment failed or has no status."""
    return _project(spark, tables_dir, "shopify", shopify.delivery_errors, "order_errors")


def shopify_tracking_errors(spark, tables_dir):
    """Storefront fulfillments that carry no tracking number."""
    return _project(spark, tables_dir, "shopify", shopify.tracking_errors, "order_errors")


# ----------------------------------------------------------------- point of sale


def newstore_order_status(spark, tables_dir):
    """Order and last-payment status rows of POS documents."""
    return _project(spark, tables_dir, "newstore", newstore.order_status, "order_status")


def newstore_order_shipments(spark, tables_dir):
    """The last shipment of each POS order, under the placeholder shipment id."""
    return _project(spark, tables_dir, "newstore", newstore.order_shipments, "order_shipments")


def newstore_order_sources(spark, tables_dir):
    """One POS source row per order document."""
    return _project(spark, tables_dir, "newstore", newstore.order_sources, "order_sources")


def newstore_order_items(spark, tables_dir):
    """The ordered products of each POS document."""
    return _project(spark, tables_dir, "newstore", newstore.order_items, "order_items")


def newstore_payment_errors(spark, tables_dir):
    """POS orders whose last payment is still pending."""
    return _project(spark, tables_dir, "newstore", newstore.payment_errors, "order_errors")


def newstore_delivery_errors(spark, tables_dir):
    """POS orders whose last shipment failed, was rejected or has no status."""
    return _project(spark, tables_dir, "newstore", newstore.delivery_errors, "order_errors")


# ----------------------------------------------------------------- shipping service


def shiphawk_order_shipments(spark, tables_dir):
    """One shipment row per shipping-service document."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.order_shipments, "order_shipments")


def shiphawk_order_items(spark, tables_dir):
    """The line items of each shipping-service document."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.order_items, "order_items")


def shiphawk_order_sources(spark, tables_dir):
    """One shipping source row per shipping-service document."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.order_sources, "order_sources")


def shiphawk_shipment_trackings(spark, tables_dir):
    """The last package's tracking number and link of each shipping-service document."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.shipment_trackings, "shipment_trackings")


def shiphawk_delivery_errors(spark, tables_dir):
    """Shipping-service shipments with no status."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.delivery_errors, "order_errors")


def shiphawk_tracking_errors(spark, tables_dir):
    """Shipping-service documents where no package has a tracking number."""
    return _project(spark, tables_dir, "shiphawk", shiphawk.tracking_errors, "order_errors")


# ----------------------------------------------------------------- repaired projections


def corrected_order_shipments(spark, tables_dir):
    """Every shipment of every feed under its own id."""
    rows = {"shopify": corrected.shopify_shipments_rows, "newstore": corrected.newstore_shipments_rows, "shiphawk": corrected.shiphawk_shipments_rows}
    return table_columns(load_plans.rows_of_feeds(landed_lines(spark, tables_dir), rows, "order_shipments"), "order_shipments")


def corrected_shipment_trackings(spark, tables_dir):
    """Tracking details of every storefront fulfillment and shipping package, with real NULLs."""
    rows = {"shopify": corrected.shopify_trackings_rows, "shiphawk": corrected.shiphawk_trackings_rows}
    return table_columns(load_plans.rows_of_feeds(landed_lines(spark, tables_dir), rows, "shipment_trackings"), "shipment_trackings")


def corrected_order_errors(spark, tables_dir):
    """All order errors of all feeds, every rule wired in, true feed labels."""
    rows = {"shopify": corrected.shopify_errors_rows, "newstore": corrected.newstore_errors_rows, "shiphawk": corrected.shiphawk_errors_rows}
    return table_columns(load_plans.rows_of_feeds(landed_lines(spark, tables_dir), rows, "order_errors"), "order_errors")


def corrected_order_items(spark, tables_dir):
    """Every loaded item with its order number and the feeds that report its shipment."""
    return order_plans.corrected_order_items(landed_lines(spark, tables_dir), Warehouse.fresh(spark, "items"))


def open_order_errors(spark, tables_dir):
    """Errors that the newest data of each order still shows."""
    return order_plans.open_order_errors(landed_lines(spark, tables_dir))


# ----------------------------------------------------------------- one pass over all files


def _load(table):
    def run(spark, tables_dir):
        return table_columns(load_plans.load_rows(landed_lines(spark, tables_dir), table), table)

    run.__name__ = f"load_{table}"
    run.__doc__ = f"The {table} rows one pass over all landed files appends, all feeds."
    return run


load_order_items = _load("order_items")
load_order_status = _load("order_status")
load_order_shipments = _load("order_shipments")
load_order_sources = _load("order_sources")
load_shipment_trackings = _load("shipment_trackings")
load_order_errors = _load("order_errors")


def load_row_counts(spark, tables_dir):
    """Rows one pass over all landed files appends, per table and feed."""
    return load_plans.load_row_counts(landed_lines(spark, tables_dir))


def error_counts_by_load(spark, tables_dir):
    """Errors each landed file raises, per error type and label."""
    return load_plans.error_counts_by_load(landed_lines(spark, tables_dir))




# ----------------------------------------------------------------- conforming and appending


def conform_rows(spark, tables_dir):
    """Per (table_name, feed): how many projected rows conform, and how many are rejected, by reason."""
    outcome = F.coalesce("reason", F.lit("conforms")).alias("outcome")
    return load_plans.row_outcomes(landed_lines(spark, tables_dir)).groupBy("table_name", "feed", outcome).agg(F.count("*").alias("rows"))


def rejected_rows(spark, tables_dir):
    """Load all feeds, and list the rows that were left out: table, feed, path, line and reason."""
    wh = Warehouse.fresh(spark, "rejected_rows")
    lines = landed_lines(spark, tables_dir)
    run_id = new_run_id("load")
    load_plans.run_all_loads(spark, lines, wh, run_id)
    rejected = load_plans.row_outcomes(lines).where(F.col("reason").isNotNull())
    wh.write_run(rejected.select("table_name", "feed", "path", "line_no", "reason", LOAD_ID), "rejected_rows", run_id)
    return wh.read_runs("rejected_rows", load_plans.REJECTED_ROWS_SCHEMA).drop(LOAD_ID, "run_id")


def append_table(spark, tables_dir):
    """History of order_sources after appending every file's load twice (the second a replay)."""
    wh = Warehouse.fresh(spark, "append_table")
    seed = read_table(spark, tables_dir, "hist_order_sources").withColumn(LOAD_ID, F.lit("history"))
    wh.append_history(seed, "order_sources")
    lines = landed_lines(spark, tables_dir)
    rows = load_plans.load_rows(lines, "order_sources")
    loads = load_plans.load_index(lines)
    for _attempt in ("first", "replay"):
        wh.append_history(rows, "order_sources", loads)
    return wh.read_history("order_sources")


# ----------------------------------------------------------------- loads and their events


def _feed_load(feed):
    def run(spark, tables_dir):
        wh = Warehouse.fresh(spark, f"{feed}_load")
        return load_plans.run_feed_load(spark, landed_lines(spark, tables_dir), feed, wh)

    run.__name__ = f"{feed}_load"
    run.__doc__ = f"Load every {feed} file into a fresh warehouse; rows appended per target table."
    return run


shopify_load = _feed_load("shopify")
newstore_load = _feed_load("newstore")
shiphawk_load = _feed_load("shiphawk")


def quarantine_bad_lines(spark, tables_dir):
    """Load all feeds and return the lines set aside as not one JSON document."""
    wh = Warehouse.fresh(spark, "quarantine")
    return load_plans.quarantine_bad_lines(spark, landed_lines(spark, tables_dir), wh)


def row_events(spark, tables_dir):
    """Load all feeds, then emit one message per appended row, from the committed history."""
    wh = Warehouse.fresh(spark, "row_events")
    run_id = new_run_id("load")
    load_plans.run_all_loads(spark, landed_lines(spark, tables_dir), wh, run_id)
    wh.write_run(events_ops.row_messages(wh), events_ops.ROW_EVENTS, run_id)
    return wh.read_runs(events_ops.ROW_EVENTS, events_ops.ROW_MESSAGE_SCHEMA).drop(LOAD_ID, "run_id")


def document_events(spark, tables_dir):
    """One load message per parsed document for the tables announced per document."""
    return events_ops.document_messages(landed_lines(spark, tables_dir))


def dedup_request_events(spark, tables_dir):
    """Per appended shipping row, a message naming its table and two dedup key columns."""
    return events_ops.dedup_requests(landed_lines(spark, tables_dir))


# ----------------------------------------------------------------- keep-latest deduplication


def _history(spark, tables_dir, table):
    return read_table(spark, tables_dir, f"hist_{table}")


def _dedup(table, *, by_type=False, name=None):
    def run(spark, tables_dir):
        wh = Warehouse.fresh(spark, name or f"dedup_{table}")
        return current_plans.refresh_current(wh, _history(spark, tables_dir, table), table, by_type=by_type)

    run.__name__ = name or f"dedup_{table}"
    run.__doc__ = f"Overwrite the current {table} table with the newest rows of its history; return it."
    return run


dedup_orders = _dedup("orders")
dedup_customers = _dedup("customers")
dedup_order_items = _dedup("order_items")
dedup_order_shipments = _dedup("order_shipments")
dedup_order_sources = _dedup("order_sources")
dedup_order_status = _dedup("order_status")
dedup_order_status_by_type = _dedup("order_status", by_type=True, name="dedup_order_status_by_type")
dedup_shipment_trackings = _dedup("shipment_trackings")
dedup_order_errors = _dedup("order_errors")


def superseded_rows(spark, tables_dir):
    """Order history rows that a newer row of the same order and customer replaces."""
    return dedup_ops.superseded(_history(spark, tables_dir, "orders"), TABLES["orders"].dedup_keys)


def duplicate_groups(spark, tables_dir):
    """Order keys occurring more than once in history, with newest time and count."""
    grouped = dedup_ops.duplicate_groups(_history(spark, tables_dir, "orders"), TABLES["orders"].dedup_keys)
    return grouped.select("number", "customer_id", "updated_at", "counter")


def _histories(spark, tables_dir):
    return {t: _history(spark, tables_dir, t) for t in TABLES}


def dedup_summary(spark, tables_dir):
    """Rows in, kept and removed, and duplicated keys, per history table."""
    return current_plans.dedup_summary(_histories(spark, tables_dir))


def rebuild_current_tables(spark, tables_dir):
    """Rebuild all eight current tables from history; kept rows per table."""
    wh = Warehouse.fresh(spark, "rebuild")
    return current_plans.rebuild_current_tables(spark, _histories(spark, tables_dir), wh)


def refresh_warehouse(spark, tables_dir):
    """Load every landed file into history and bring all eight current tables up to date; rows per table."""
    wh = Warehouse.fresh(spark, "refresh")
    return current_plans.refresh_warehouse(spark, landed_lines(spark, tables_dir), _histories(spark, tables_dir), wh)


def merge_load_into_current(spark, tables_dir):
    """Append the landed files' status rows to history and merge them into the current status table."""
    wh = Warehouse.fresh(spark, "merge_status")
    lines = landed_lines(spark, tables_dir)
    load = load_plans.load_rows(lines, "order_status")
    loads = load_plans.load_index(lines, ("shopify", "newstore"))
    return current_plans.merge_into_current(wh, _history(spark, tables_dir, "order_status"), load, "order_status", loads)


def refresh_order_errors(spark, tables_dir):
    """Append the landed files' error rows to history and merge them into the current errors table."""
    wh = Warehouse.fresh(spark, "refresh_errors")
    lines = landed_lines(spark, tables_dir)
    load = load_plans.load_rows(lines, "order_errors")
    loads = load_plans.load_index(lines)
    return current_plans.merge_into_current(wh, _history(spark, tables_dir, "order_errors"), load, "order_errors", loads)


def failed_payment_orders(spark, tables_dir):
    """Storefront orders whose newest voided-payment flag is kept (ties survive)."""
    flags = table_columns(shopify.payment_errors(_docs(spark, tables_dir, "shopify")), "order_errors")
    # Keep-latest reads its input three times; staging the flags parses the documents once.
    staged = Warehouse.fresh(spark, "failed_payments").stage(flags, "payment_flags")
    return table_columns(dedup_ops.keep_latest(staged, ("order_number",)), "order_errors")


def order_overview(spark, tables_dir):
    """Each order once, with its newest statuses and its numbers of sources, shipments and errors."""
    return order_plans.order_overview(_histories(spark, tables_dir))


def load_history_compaction(spark, tables_dir):
    """The history of load runs without superseded copies of files whose replay window has closed."""
    wh = Warehouse.fresh(spark, "compaction")
    return compaction.compact(wh, read_table(spark, tables_dir, "load_history"), read_table(spark, tables_dir, "load_runs"))


# ----------------------------------------------------------------- notices


def route_landed_files(spark, tables_dir):
    """Distinct finalize notices whose object routes to a feed, with that feed."""
    return notices.route_landed_files(read_table(spark, tables_dir, "file_notices"))


def load_notified_files(spark, tables_dir):
    """Load the objects of routed finalize notices; per notice, its lines and documents."""
    routed = notices.route_landed_files(read_table(spark, tables_dir, "file_notices"))
    # Dealt out before the join, whose partitions only running it would tell.
    lines = landing.spread_for_parsing(landed_lines(spark, tables_dir))
    wh = Warehouse.fresh(spark, "notified")
    objects = routed.select(F.col("name").alias("path")).distinct()
    load_plans.run_all_loads(spark, lines.join(objects, "path", "left_semi"), wh, spread=False)
    # The loads already counted each file's lines and set its bad lines aside.
    return notices.notice_counts(routed, load_plans.loaded_files(wh))


def recover_missed_loads(spark, tables_dir):
    """Load the notified files whose newest version no run ever committed; returns them."""
    inputs = [read_table(spark, tables_dir, name) for name in ("file_notices", "load_runs")]
    return recovery.recover(spark, landed_lines(spark, tables_dir), *inputs, Warehouse.fresh(spark, "recovery"))


# ----------------------------------------------------------------- load messages


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "load_messages")


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distinct_messages(spark, tables_dir):
    """One row per load message id, at its first receipt."""
    return messages.distinct_messages(_messages(spark, tables_dir))


def late_events(spark, tables_dir):
    """Load messages more than five minutes behind the newest publish time already received."""
    return windows.late_events(_messages(spark, tables_dir), _partitions(spark))


def timely_event_windows(spark, tables_dir):
    """Five-minute window counts of load messages, late messages left out."""
    return windows.timely_window_counts(_messages(spark, tables_dir), _partitions(spark))


__all__ = [name for name in dir() if not name.startswith("_")]
