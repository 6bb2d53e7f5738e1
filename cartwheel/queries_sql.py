"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each constant is one SELECT over the input tables registered as views under
their own names (``landed_lines``, ``hist_orders`` ...).  They are written from
the job descriptions, directly against the flat JSON text, and share no code
with the Spark implementation; tests compare the two.  Jobs whose output is
not a fixed function of the input (stream firings, notification timing) have
no entry here.
"""

from __future__ import annotations

# -- shared fragments ---------------------------------------------------------

# Landed lines with their feed (first of the three path markers), JSON-trimmed
# text and UTC wall-clock load time; documents are lines holding one JSON object.
_DOCS = """
lines AS (
  SELECT path, line_no, timezone('UTC', modified_at) AS updated_at, body,
         trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t,
         CASE WHEN contains(path, 'shopify/') THEN 'shopify'
              WHEN contains(path, 'newstore/') THEN 'newstore'
              WHEN contains(path, 'shiphawk/') THEN 'shiphawk' END AS feed
  FROM landed_lines
),
docs AS (
  SELECT path, line_no, updated_at, feed, CAST(t AS JSON) AS j
  FROM lines WHERE feed IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
sdocs AS (SELECT path, line_no, updated_at, j -> '$.order' AS o FROM docs WHERE feed = 'shopify'),
ndocs AS (SELECT path, line_no, updated_at, j FROM docs WHERE feed = 'newstore'),
hdocs AS (SELECT path, line_no, updated_at, j FROM docs WHERE feed = 'shiphawk')"""


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _local_dt(x: str) -> str:
    pat = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$'"
    return (
        f"(CASE WHEN regexp_matches({x}, {pat}) THEN TRY_CAST(regexp_extract({x}, {pat}, 1) || ' ' || "
        f"regexp_extract({x}, {pat}, 2) AS TIMESTAMP) END)"
    )


def _dec(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(38,9))"


# Per-table row sets of each feed, with path for lineage.  Each is a CTE body.
_S_ORDERS = f"""
  SELECT path, o->>'$.name' AS number, {_int("o->>'$.customer.id'")} AS customer_id,
         o->>'$.shipping_address.address1' AS street1,
         coalesce(o->>'$.shipping_address.address2', 'null') AS street2,
         o->>'$.shipping_address.zip' AS zip_code, o->>'$.shipping_address.city' AS city,
         o->>'$.shipping_address.country' AS country, {_local_dt("o->>'$.created_at'")} AS created_at, updated_at
  FROM sdocs WHERE o->>'$.name' IS NOT NULL AND {_local_dt("o->>'$.created_at'")} IS NOT NULL"""

_S_CUSTOMERS = f"""
  SELECT path, {_int("o->>'$.customer.id'")} AS id, coalesce(o->>'$.customer.last_name', 'null') AS lastname,
         coalesce(o->>'$.customer.first_name', 'null') AS firstname, updated_at
  FROM sdocs WHERE {_int("o->>'$.customer.id'")} IS NOT NULL"""

_S_FULFILLMENTS = """
  SELECT path, updated_at, o->>'$.name' AS order_name, unnest(json_extract(o, '$.fulfillments[*]')) AS f FROM sdocs"""

_S_ITEMS = f"""
  SELECT path, li->>'$.sku' AS id, shipment_id, 'shopify' AS source, li->>'$.name' AS name,
         {_dec("li->>'$.price'")} AS price, {_int("li->>'$.quantity'")} AS quantity, updated_at
  FROM (SELECT path, updated_at, f->>'$.name' AS shipment_id, unnest(json_extract(f, '$.line_items[*]')) AS li FROM s_fulfillments)
  WHERE li->>'$.sku' IS NOT NULL AND shipment_id IS NOT NULL"""

_S_SOURCES = """
  SELECT path, o->>'$.name' AS order_number, 'shopify' AS source, updated_at FROM sdocs WHERE o->>'$.name' IS NOT NULL"""

_S_STATUS = """
  SELECT * FROM (
    SELECT path, o->>'$.name' AS order_number, 'shopify' AS source, 'order' AS type,
           CASE WHEN o->>'$.cancelled_at' IS NOT NULL THEN 'cancelled'
                WHEN o->>'$.closed_at' IS NOT NULL THEN 'closed' ELSE 'opened' END AS status, updated_at FROM sdocs
    UNION ALL
    SELECT path, o->>'$.name', 'shopify', 'fulfillment', coalesce(o->>'$.fulfillment_status', 'unfulfilled'), updated_at FROM sdocs
    UNION ALL
    SELECT path, o->>'$.name', 'shopify', 'payment', o->>'$.financial_status', updated_at FROM sdocs
  ) WHERE order_number IS NOT NULL AND status IS NOT NULL"""

_S_LAST = """
  SELECT path, updated_at, o->>'$.name' AS order_name, o->'$.fulfillments[#-1]' AS f
  FROM sdocs WHERE json_array_length(o->'$.fulfillments') > 0"""

_S_SHIPMENTS = """
  SELECT path, f->>'$.name' AS id, 'shopify' AS source, order_name AS order_number,
         f->>'$.shipment_status' AS status, updated_at
  FROM s_last WHERE f->>'$.name' IS NOT NULL AND order_name IS NOT NULL"""

_S_TRACKINGS = """
  SELECT path, f->>'$.name' AS shipment_id, 'shopify' AS source,
         CASE WHEN coalesce(json_array_length(f->'$.tracking_numbers'), 0) > 0 THEN f->>'$.tracking_numbers[0]' ELSE 'null' END AS tracking_id,
         CASE WHEN coalesce(json_array_length(f->'$.tracking_urls'), 0) > 0 THEN f->>'$.tracking_urls[0]' ELSE 'null' END AS tracking_link,
         updated_at
  FROM s_last WHERE f->>'$.name' IS NOT NULL"""

_S_CUSTOMER_ERRORS = """
  SELECT path, o->>'$.name' AS order_number, 'missing_customer_info' AS error_type, updated_at, 'shopify' AS source
  FROM sdocs WHERE o->>'$.name' IS NOT NULL AND (o->>'$.customer.id' IS NULL OR o->>'$.customer.first_name' IS NULL
                                                   OR o->>'$.customer.last_name' IS NULL)"""

_S_PAYMENT_ERRORS = """
  SELECT path, o->>'$.name' AS order_number, 'payment_failure' AS error_type, updated_at, 'shopify' AS source
  FROM sdocs WHERE o->>'$.name' IS NOT NULL AND o->>'$.financial_status' = 'voided'"""

_S_DELIVERY_ERRORS = """
  SELECT path, order_number, 'delivery_failure' AS error_type, updated_at, 'shopify' AS source
  FROM s_shipments WHERE status IS NULL OR status = 'failure'"""

_S_TRACKING_ERRORS = """
  SELECT path, order_name AS order_number, 'tracking_number_error' AS error_type, updated_at, 'shopify' AS source
  FROM s_fulfillments WHERE order_name IS NOT NULL AND coalesce(json_array_length(f->'$.tracking_numbers'), 0) = 0"""

_N_STATUS = """
  SELECT * FROM (
    SELECT path, j->>'$.order_id' AS order_number, 'newstore' AS source, 'order' AS type, j->>'$.status_label' AS status, updated_at FROM ndocs
    UNION ALL
    SELECT path, j->>'$.order_id', 'newstore', 'payment', lower(j->>'$.payments[#-1].status_label'), updated_at FROM ndocs
  ) WHERE order_number IS NOT NULL AND status IS NOT NULL"""

_N_SHIPMENTS = """
  SELECT path, 'id value ?' AS id, 'newstore' AS source, j->>'$.external_order_id' AS order_number,
         j->>'$.shipments[#-1].details.delivery_status_id' AS status, updated_at
  FROM ndocs WHERE json_array_length(j->'$.shipments') > 0 AND j->>'$.external_order_id' IS NOT NULL"""

_N_SOURCES = """
  SELECT path, j->>'$.order_id' AS order_number, 'newstore' AS source, updated_at FROM ndocs WHERE j->>'$.order_id' IS NOT NULL"""

_N_ITEMS = f"""
  SELECT path, p->>'$.sku' AS id, shipment_id, 'newstore' AS source, p->>'$.name' AS name,
         {_dec("p->>'$.price'")} AS price, {_int("p->>'$.quantity'")} AS quantity, updated_at
  FROM (SELECT path, updated_at, j->>'$.shipment_uuid' AS shipment_id, unnest(json_extract(j, '$.ordered_products[*]')) AS p FROM ndocs)
  WHERE p->>'$.sku' IS NOT NULL AND shipment_id IS NOT NULL"""

_N_PAYMENT_ERRORS = """
  SELECT path, order_number, 'payment_failure' AS error_type, updated_at, 'newstore' AS source
  FROM n_status WHERE type = 'payment' AND status = 'pending'"""

_N_DELIVERY_ERRORS = """
  SELECT path, order_number, 'delivery_failure' AS error_type, updated_at, 'shopify' AS source
  FROM n_shipments WHERE status IS NULL OR status IN ('failed', 'rejected', 'partially_rejected')"""

_H_SHIPMENTS = """
  SELECT path, j->>'$.order_number' AS id, 'shiphawk' AS source, split_part(j->>'$.order_number', '-', 1) AS order_number,
         j->>'$.status' AS status, updated_at
  FROM hdocs WHERE j->>'$.order_number' IS NOT NULL"""

_H_ITEMS = f"""
  SELECT path, li->>'$.sku' AS id, shipment_id, 'shiphawk' AS source, li->>'$.name' AS name,
         {_dec("li->>'$.value'")} AS price, {_int("li->>'$.quantity'")} AS quantity, updated_at
  FROM (SELECT path, updated_at, replace(j->>'$.order_number', '-', '.') AS shipment_id,
               unnest(json_extract(j, '$.shipment_line_items[*]')) AS li FROM hdocs)
  WHERE li->>'$.sku' IS NOT NULL AND shipment_id IS NOT NULL"""

_H_SOURCES = """
  SELECT path, split_part(j->>'$.order_number', '-', 1) AS order_number, 'shiphawk' AS source, updated_at
  FROM hdocs WHERE j->>'$.order_number' IS NOT NULL"""

_H_TRACKINGS = """
  SELECT path, j->>'$.order_number' AS shipment_id, 'shiphawk' AS source,
         j->>'$.packages[#-1].tracking_number' AS tracking_id, j->>'$.packages[#-1].tracking_url' AS tracking_link, updated_at
  FROM hdocs WHERE json_array_length(j->'$.packages') > 0 AND j->>'$.order_number' IS NOT NULL"""

_H_DELIVERY_ERRORS = """
  SELECT path, order_number, 'delivery_failure' AS error_type, updated_at, 'shiphawk' AS source
  FROM h_shipments WHERE status IS NULL"""

_H_TRACKING_ERRORS = """
  SELECT path, split_part(j->>'$.order_number', '-', 1) AS order_number, 'tracking_number_error' AS error_type,
         updated_at, 'shiphawk' AS source
  FROM hdocs
  WHERE j->>'$.order_number' IS NOT NULL
    AND coalesce(len(list_filter(json_extract_string(j, '$.packages[*].tracking_number'), lambda x: x IS NOT NULL AND x <> '')), 0) = 0"""

_ROWSETS = f"""{_DOCS},
s_orders AS ({_S_ORDERS}),
s_customers AS ({_S_CUSTOMERS}),
s_fulfillments AS ({_S_FULFILLMENTS}),
s_items AS ({_S_ITEMS}),
s_sources AS ({_S_SOURCES}),
s_status AS ({_S_STATUS}),
s_last AS ({_S_LAST}),
s_shipments AS ({_S_SHIPMENTS}),
s_trackings AS ({_S_TRACKINGS}),
s_customer_errors AS ({_S_CUSTOMER_ERRORS}),
s_payment_errors AS ({_S_PAYMENT_ERRORS}),
s_delivery_errors AS ({_S_DELIVERY_ERRORS}),
s_tracking_errors AS ({_S_TRACKING_ERRORS}),
n_status AS ({_N_STATUS}),
n_shipments AS ({_N_SHIPMENTS}),
n_sources AS ({_N_SOURCES}),
n_items AS ({_N_ITEMS}),
n_payment_errors AS ({_N_PAYMENT_ERRORS}),
n_delivery_errors AS ({_N_DELIVERY_ERRORS}),
h_shipments AS ({_H_SHIPMENTS}),
h_items AS ({_H_ITEMS}),
h_sources AS ({_H_SOURCES}),
h_trackings AS ({_H_TRACKINGS}),
h_delivery_errors AS ({_H_DELIVERY_ERRORS}),
h_tracking_errors AS ({_H_TRACKING_ERRORS}),
all_items AS (SELECT * FROM s_items UNION ALL SELECT * FROM n_items UNION ALL SELECT * FROM h_items),
all_status AS (SELECT * FROM s_status UNION ALL SELECT * FROM n_status),
all_shipments AS (SELECT * FROM s_shipments UNION ALL SELECT * FROM n_shipments UNION ALL SELECT * FROM h_shipments),
all_sources AS (SELECT * FROM s_sources UNION ALL SELECT * FROM n_sources UNION ALL SELECT * FROM h_sources),
all_trackings AS (SELECT * FROM s_trackings UNION ALL SELECT * FROM h_trackings),
all_errors AS (
  SELECT * FROM s_customer_errors UNION ALL SELECT * FROM s_payment_errors UNION ALL SELECT * FROM s_delivery_errors
  UNION ALL SELECT * FROM n_payment_errors UNION ALL SELECT * FROM n_delivery_errors UNION ALL SELECT * FROM h_delivery_errors),
-- every appended row, with its file, feed and target table
appended AS (
  SELECT path, 'shopify' AS feed, 'orders' AS table_name FROM s_orders
  UNION ALL SELECT path, 'shopify', 'customers' FROM s_customers
  UNION ALL SELECT path, 'shopify', 'order_items' FROM s_items
  UNION ALL SELECT path, 'shopify', 'order_sources' FROM s_sources
  UNION ALL SELECT path, 'shopify', 'order_status' FROM s_status
  UNION ALL SELECT path, 'shopify', 'order_shipments' FROM s_shipments
  UNION ALL SELECT path, 'shopify', 'shipment_trackings' FROM s_trackings
  UNION ALL SELECT path, 'shopify', 'order_errors' FROM s_customer_errors
  UNION ALL SELECT path, 'shopify', 'order_errors' FROM s_payment_errors
  UNION ALL SELECT path, 'shopify', 'order_errors' FROM s_delivery_errors
  UNION ALL SELECT path, 'newstore', 'order_status' FROM n_status
  UNION ALL SELECT path, 'newstore', 'order_shipments' FROM n_shipments
  UNION ALL SELECT path, 'newstore', 'order_sources' FROM n_sources
  UNION ALL SELECT path, 'newstore', 'order_items' FROM n_items
  UNION ALL SELECT path, 'newstore', 'order_errors' FROM n_payment_errors
  UNION ALL SELECT path, 'newstore', 'order_errors' FROM n_delivery_errors
  UNION ALL SELECT path, 'shiphawk', 'order_shipments' FROM h_shipments
  UNION ALL SELECT path, 'shiphawk', 'order_items' FROM h_items
  UNION ALL SELECT path, 'shiphawk', 'order_sources' FROM h_sources
  UNION ALL SELECT path, 'shiphawk', 'shipment_trackings' FROM h_trackings
  UNION ALL SELECT path, 'shiphawk', 'order_errors' FROM h_delivery_errors),
bad AS (SELECT path, line_no, feed, body FROM lines
        WHERE feed IS NOT NULL AND NOT CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)"""


def _with(body: str) -> str:
    return f"WITH {_ROWSETS}\n{body}"


_ORDERS_COLS = "number, customer_id, street1, street2, zip_code, city, country, created_at, updated_at"
_CUSTOMERS_COLS = "id, lastname, firstname, updated_at"
_ITEMS_COLS = "id, shipment_id, source, name, price, quantity, updated_at"
_SOURCES_COLS = "order_number, source, updated_at"
_STATUS_COLS = "order_number, source, type, status, updated_at"
_SHIPMENTS_COLS = "id, source, order_number, status, updated_at"
_TRACKINGS_COLS = "shipment_id, source, tracking_id, tracking_link, updated_at"
_ERRORS_COLS = "order_number, error_type, updated_at, source"

# -- reading and routing ----------------------------------------------------------

READ_FEED_SQL = _with(
    "SELECT l.path, l.line_no, l.feed, l.body, r.modified_at AS loaded_at FROM lines l "
    "JOIN landed_lines r ON r.path = l.path AND r.line_no = l.line_no WHERE l.feed IS NOT NULL"
)
ROUTE_BY_PATH_SQL = _with("SELECT DISTINCT path, feed FROM lines")
PARSE_FEED_SQL = _with(
    "SELECT path, line_no, feed, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_document "
    "FROM lines WHERE feed IS NOT NULL"
)
QUARANTINE_BAD_LINES_SQL = _with("SELECT path, line_no, feed, body FROM bad")

# -- per-feed projections and rules ---------------------------------------------

SHOPIFY_ORDERS_SQL = _with(f"SELECT {_ORDERS_COLS} FROM s_orders")
SHOPIFY_CUSTOMERS_SQL = _with(f"SELECT {_CUSTOMERS_COLS} FROM s_customers")
SHOPIFY_ORDER_ITEMS_SQL = _with(f"SELECT {_ITEMS_COLS} FROM s_items")
SHOPIFY_ORDER_SOURCES_SQL = _with(f"SELECT {_SOURCES_COLS} FROM s_sources")
SHOPIFY_ORDER_STATUS_SQL = _with(f"SELECT {_STATUS_COLS} FROM s_status")
SHOPIFY_ORDER_SHIPMENTS_SQL = _with(f"SELECT {_SHIPMENTS_COLS} FROM s_shipments")
SHOPIFY_SHIPMENT_TRACKINGS_SQL = _with(f"SELECT {_TRACKINGS_COLS} FROM s_trackings")
SHOPIFY_CUSTOMER_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM s_customer_errors")
SHOPIFY_PAYMENT_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM s_payment_errors")
SHOPIFY_DELIVERY_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM s_delivery_errors")
SHOPIFY_TRACKING_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM s_tracking_errors")

NEWSTORE_ORDER_STATUS_SQL = _with(f"SELECT {_STATUS_COLS} FROM n_status")
NEWSTORE_ORDER_SHIPMENTS_SQL = _with(f"SELECT {_SHIPMENTS_COLS} FROM n_shipments")
NEWSTORE_ORDER_SOURCES_SQL = _with(f"SELECT {_SOURCES_COLS} FROM n_sources")
NEWSTORE_ORDER_ITEMS_SQL = _with(f"SELECT {_ITEMS_COLS} FROM n_items")
NEWSTORE_PAYMENT_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM n_payment_errors")
NEWSTORE_DELIVERY_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM n_delivery_errors")

SHIPHAWK_ORDER_SHIPMENTS_SQL = _with(f"SELECT {_SHIPMENTS_COLS} FROM h_shipments")
SHIPHAWK_ORDER_ITEMS_SQL = _with(f"SELECT {_ITEMS_COLS} FROM h_items")
SHIPHAWK_ORDER_SOURCES_SQL = _with(f"SELECT {_SOURCES_COLS} FROM h_sources")
SHIPHAWK_SHIPMENT_TRACKINGS_SQL = _with(f"SELECT {_TRACKINGS_COLS} FROM h_trackings")
SHIPHAWK_DELIVERY_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM h_delivery_errors")
SHIPHAWK_TRACKING_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM h_tracking_errors")

# -- repaired projections -------------------------------------------------------

CORRECTED_ORDER_SHIPMENTS_SQL = _with(
    f"""SELECT {_SHIPMENTS_COLS} FROM (
  SELECT f->>'$.name' AS id, 'shopify' AS source, order_name AS order_number, f->>'$.shipment_status' AS status, updated_at
  FROM s_fulfillments
  UNION ALL
  SELECT s->>'$.id', 'newstore', order_number, s->>'$.details.delivery_status_id', updated_at
  FROM (SELECT updated_at, j->>'$.external_order_id' AS order_number, unnest(json_extract(j, '$.shipments[*]')) AS s FROM ndocs)
  UNION ALL
  SELECT replace(j->>'$.order_number', '-', '.'), 'shiphawk', split_part(j->>'$.order_number', '-', 1), j->>'$.status', updated_at
  FROM hdocs
) WHERE id IS NOT NULL AND order_number IS NOT NULL"""
)

CORRECTED_SHIPMENT_TRACKINGS_SQL = _with(
    f"""SELECT {_TRACKINGS_COLS} FROM (
  SELECT f->>'$.name' AS shipment_id, 'shopify' AS source, f->>'$.tracking_numbers[0]' AS tracking_id,
         f->>'$.tracking_urls[0]' AS tracking_link, updated_at
  FROM s_fulfillments
  UNION ALL
  SELECT shipment_id, 'shiphawk', p->>'$.tracking_number', p->>'$.tracking_url', updated_at
  FROM (SELECT updated_at, replace(j->>'$.order_number', '-', '.') AS shipment_id, unnest(json_extract(j, '$.packages[*]')) AS p FROM hdocs)
) WHERE shipment_id IS NOT NULL"""
)

CORRECTED_ORDER_ERRORS_SQL = _with(
    f"""SELECT {_ERRORS_COLS} FROM (
  SELECT * FROM s_customer_errors UNION ALL SELECT * FROM s_payment_errors UNION ALL SELECT * FROM n_payment_errors
  UNION ALL SELECT * FROM h_delivery_errors UNION ALL SELECT * FROM s_tracking_errors UNION ALL SELECT * FROM h_tracking_errors
  UNION ALL
  SELECT path, order_name, 'delivery_failure', updated_at, 'shopify' FROM s_fulfillments
  WHERE order_name IS NOT NULL AND (f->>'$.shipment_status' IS NULL OR f->>'$.shipment_status' = 'failure')
  UNION ALL
  SELECT path, order_number, 'delivery_failure', updated_at, 'newstore'
  FROM (SELECT path, updated_at, j->>'$.external_order_id' AS order_number, unnest(json_extract(j, '$.shipments[*]')) AS s FROM ndocs)
  WHERE order_number IS NOT NULL
    AND (s->>'$.details.delivery_status_id' IS NULL OR s->>'$.details.delivery_status_id' IN ('failed', 'rejected', 'partially_rejected'))
)"""
)

# -- one pass over all landed files ----------------------------------------------

LOAD_ORDER_ITEMS_SQL = _with(f"SELECT {_ITEMS_COLS} FROM all_items")
LOAD_ORDER_STATUS_SQL = _with(f"SELECT {_STATUS_COLS} FROM all_status")
LOAD_ORDER_SHIPMENTS_SQL = _with(f"SELECT {_SHIPMENTS_COLS} FROM all_shipments")
LOAD_ORDER_SOURCES_SQL = _with(f"SELECT {_SOURCES_COLS} FROM all_sources")
LOAD_SHIPMENT_TRACKINGS_SQL = _with(f"SELECT {_TRACKINGS_COLS} FROM all_trackings")
LOAD_ORDER_ERRORS_SQL = _with(f"SELECT {_ERRORS_COLS} FROM all_errors")
LOAD_ROW_COUNTS_SQL = _with("SELECT table_name, feed, count(*) AS rows FROM appended GROUP BY table_name, feed")
ERROR_COUNTS_BY_LOAD_SQL = _with(
    "SELECT path, error_type, source, count(*) AS count FROM all_errors GROUP BY path, error_type, source"
)

_TOPIC = "replace(table_name, '_', '-')"

PUBLISH_EVENTS_SQL = _with(
    f"SELECT path, table_name, {_TOPIC} AS topic, count(*) AS rows FROM appended GROUP BY path, table_name"
)

ROW_EVENTS_SQL = _with(
    f"""SELECT path, table_name, {_TOPIC} AS topic,
  CASE table_name WHEN 'orders' THEN 'Orders' WHEN 'customers' THEN 'Customers' WHEN 'order_items' THEN 'Order_items'
       WHEN 'order_sources' THEN 'Order_sources' WHEN 'order_status' THEN 'Order_status'
       WHEN 'order_shipments' THEN 'Order_shipments' WHEN 'shipment_trackings' THEN 'Shipment_trackings'
       WHEN 'order_errors' THEN 'Order_errors' END || '_pipeline_completed' AS payload
FROM appended"""
)

DOCUMENT_EVENTS_SQL = _with(
    f"""SELECT path, line_no, table_name, {_TOPIC} AS topic FROM (
  SELECT path, line_no, unnest(['order_status', 'order_shipments', 'shipment_trackings']) AS table_name FROM docs WHERE feed = 'shopify'
  UNION ALL SELECT path, line_no, 'order_shipments' FROM docs WHERE feed = 'shiphawk')"""
)

DEDUP_REQUEST_EVENTS_SQL = _with(
    """SELECT path, 'order_shipments' AS table_name, 'id' AS first_key, 'status' AS second_key FROM h_shipments
UNION ALL SELECT path, 'order_items', 'id', 'shipment_id' FROM h_items
UNION ALL SELECT path, 'order_sources', 'order_number', 'source' FROM h_sources
UNION ALL SELECT path, 'shipment_trackings', 'shipment_id', 'tracking_id' FROM h_trackings"""
)


def _feed_load(feed: str, tables: tuple[str, ...]) -> str:
    targets = " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in (*tables, "bad_lines"))
    return _with(
        f"""SELECT t.table_name, coalesce(c.rows, 0) AS rows FROM ({targets}) t LEFT JOIN (
  SELECT table_name, count(*) AS rows FROM appended WHERE feed = '{feed}' GROUP BY table_name
  UNION ALL SELECT 'bad_lines', count(*) FROM bad WHERE feed = '{feed}'
) c USING (table_name)"""
    )


SHOPIFY_LOAD_SQL = _feed_load(
    "shopify",
    ("orders", "customers", "order_items", "order_sources", "order_status", "order_shipments", "shipment_trackings", "order_errors"),
)
NEWSTORE_LOAD_SQL = _feed_load("newstore", ("order_status", "order_shipments", "order_sources", "order_items", "order_errors"))
SHIPHAWK_LOAD_SQL = _feed_load("shiphawk", ("order_shipments", "order_items", "order_sources", "shipment_trackings", "order_errors"))

INGEST_ON_ARRIVAL_SQL = _with(
    """SELECT table_name, count(*) AS rows FROM appended GROUP BY table_name
UNION ALL SELECT 'bad_lines', count(*) FROM bad"""
)

APPEND_TABLE_SQL = _with(
    "SELECT order_number, source, updated_at FROM hist_order_sources UNION ALL SELECT order_number, source, updated_at FROM all_sources"
)

# -- keep-latest deduplication -------------------------------------------------------


def _keep_latest(source: str, cols: str, keys: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT {cols} FROM (SELECT *, max(updated_at) OVER (PARTITION BY {', '.join(keys)}) AS newest FROM {source}) "
        f"WHERE {any_null} OR updated_at = newest"
    )


DEDUP_ORDERS_SQL = _keep_latest("hist_orders", _ORDERS_COLS, ("number", "customer_id"))
DEDUP_CUSTOMERS_SQL = _keep_latest("hist_customers", _CUSTOMERS_COLS, ("id", "lastname"))
DEDUP_ORDER_ITEMS_SQL = _keep_latest("hist_order_items", _ITEMS_COLS, ("id", "shipment_id"))
DEDUP_ORDER_SHIPMENTS_SQL = _keep_latest("hist_order_shipments", _SHIPMENTS_COLS, ("id", "status"))
DEDUP_ORDER_SOURCES_SQL = _keep_latest("hist_order_sources", _SOURCES_COLS, ("order_number", "source"))
DEDUP_ORDER_STATUS_SQL = _keep_latest("hist_order_status", _STATUS_COLS, ("order_number", "source"))
DEDUP_ORDER_STATUS_BY_TYPE_SQL = _keep_latest("hist_order_status", _STATUS_COLS, ("order_number", "source", "type"))
DEDUP_SHIPMENT_TRACKINGS_SQL = _keep_latest("hist_shipment_trackings", _TRACKINGS_COLS, ("shipment_id", "tracking_id"))
DEDUP_ORDER_ERRORS_SQL = _keep_latest("hist_order_errors", _ERRORS_COLS, ("order_number", "error_type", "source"))

SUPERSEDED_ROWS_SQL = (
    f"SELECT {_ORDERS_COLS} FROM (SELECT *, max(updated_at) OVER (PARTITION BY number, customer_id) AS newest FROM hist_orders) "
    "WHERE number IS NOT NULL AND customer_id IS NOT NULL AND updated_at <> newest"
)

DUPLICATE_GROUPS_SQL = (
    "SELECT number, customer_id, max(updated_at) AS updated_at, count(*) AS counter "
    "FROM hist_orders GROUP BY number, customer_id HAVING count(*) > 1"
)

_DEDUP_TABLES = (
    ("orders", _ORDERS_COLS, ("number", "customer_id")),
    ("customers", _CUSTOMERS_COLS, ("id", "lastname")),
    ("order_items", _ITEMS_COLS, ("id", "shipment_id")),
    ("order_sources", _SOURCES_COLS, ("order_number", "source")),
    ("order_status", _STATUS_COLS, ("order_number", "source")),
    ("order_shipments", _SHIPMENTS_COLS, ("id", "status")),
    ("shipment_trackings", _TRACKINGS_COLS, ("shipment_id", "tracking_id")),
    ("order_errors", _ERRORS_COLS, ("order_number", "error_type", "source")),
)


def _summary_row(table: str, cols: str, keys: tuple[str, ...]) -> str:
    all_set = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM hist_{table}) AS rows_in, "
        f"(SELECT count(*) FROM ({_keep_latest('hist_' + table, cols, keys)})) AS rows_kept, "
        f"(SELECT count(*) FROM (SELECT 1 FROM hist_{table} WHERE {all_set} GROUP BY {', '.join(keys)} HAVING count(*) > 1)) AS dup_keys"
    )


DEDUP_SUMMARY_SQL = (
    "SELECT table_name, rows_in, rows_kept, rows_in - rows_kept AS rows_removed, dup_keys FROM ("
    + " UNION ALL ".join(_summary_row(*t) for t in _DEDUP_TABLES)
    + ")"
)

REBUILD_CURRENT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({_keep_latest('hist_' + t, c, k)})) AS rows" for t, c, k in _DEDUP_TABLES
)

FAILED_PAYMENT_ORDERS_SQL = _with(
    f"SELECT {_ERRORS_COLS} FROM (SELECT *, max(updated_at) OVER (PARTITION BY order_number) AS newest FROM s_payment_errors) "
    "WHERE updated_at = newest"
)

MERGE_LOAD_INTO_CURRENT_SQL = _with(
    _keep_latest(
        f"(SELECT {_STATUS_COLS} FROM hist_order_status UNION ALL SELECT {_STATUS_COLS} FROM all_status)",
        _STATUS_COLS,
        ("order_number", "source"),
    )
)

REFRESH_ORDER_ERRORS_SQL = _with(
    _keep_latest(
        f"(SELECT {_ERRORS_COLS} FROM hist_order_errors UNION ALL SELECT {_ERRORS_COLS} FROM all_errors)",
        _ERRORS_COLS,
        ("order_number", "error_type", "source"),
    )
)

# -- notices and load messages ------------------------------------------------------

_ROUTED_NOTICES = """
routed AS (
  SELECT DISTINCT ON (event_id) event_id, bucket, name, generation,
         CASE WHEN contains(name, 'shopify/') THEN 'shopify' WHEN contains(name, 'newstore/') THEN 'newstore'
              WHEN contains(name, 'shiphawk/') THEN 'shiphawk' END AS feed
  FROM file_notices WHERE event_type = 'object.finalize'
    AND (contains(name, 'shopify/') OR contains(name, 'newstore/') OR contains(name, 'shiphawk/'))
  ORDER BY event_id)"""

ROUTE_LANDED_FILES_SQL = f"WITH {_ROUTED_NOTICES} SELECT event_id, bucket, name, generation, feed FROM routed"

LOAD_NOTIFIED_FILES_SQL = f"""WITH {_ROUTED_NOTICES},
per_path AS (
  SELECT path, count(*) AS lines,
         count(*) FILTER (WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) AS documents
  FROM (SELECT path, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM landed_lines) GROUP BY path)
SELECT event_id, name, feed, coalesce(lines, 0) AS lines, coalesce(documents, 0) AS documents
FROM routed LEFT JOIN per_path ON per_path.path = routed.name"""

DISTINCT_MESSAGES_SQL = """
SELECT message_id, any_value(topic) AS topic, any_value(payload) AS payload, any_value(attributes['table']) AS table_name,
       any_value(publish_time) AS publish_time, min(received_at) AS received_at
FROM load_messages GROUP BY message_id"""

_PRIOR_MAX = """
per_receipt AS (SELECT received_at, max(publish_time) AS newest FROM load_messages GROUP BY received_at),
prior AS (SELECT received_at, max(newest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
          FROM per_receipt),
judged AS (SELECT m.*, p.seen, (p.seen IS NOT NULL AND m.publish_time < p.seen - INTERVAL 5 MINUTE) AS late
           FROM load_messages m JOIN prior p USING (received_at))"""

LATE_EVENTS_SQL = f"""WITH {_PRIOR_MAX}
SELECT message_id, publish_time, received_at, (epoch_us(seen) - epoch_us(publish_time)) // 1000000 AS lag_seconds
FROM judged WHERE late"""

_WINDOWS = """
SELECT to_timestamp(floor(epoch(publish_time) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(publish_time) / 300) * 300 + 300) AS window_end,
       attributes['table'] AS table_name, count(*) AS messages
FROM {source} GROUP BY ALL"""

EVENT_WINDOWS_SQL = _WINDOWS.format(source="load_messages")
TIMELY_EVENT_WINDOWS_SQL = f"WITH {_PRIOR_MAX}" + _WINDOWS.format(source="(SELECT * FROM judged WHERE NOT late)")

_TRIGGERS = """
SELECT * FROM (VALUES ('customers', 'customers'), ('order-items', 'order_items'), ('order-shipments', 'order_shipments'),
                      ('order-sources', 'order_sources'), ('order-status', 'order_status'),
                      ('shipment-trackings', 'shipment_trackings'), ('end', 'orders')) AS t(topic_name, table_name)"""

DEDUP_ON_EVENT_SQL = f"""WITH triggers AS ({_TRIGGERS}),
fired AS (
  SELECT t.table_name, count(DISTINCT m.message_id) AS messages
  FROM load_messages m JOIN triggers t ON t.topic_name = regexp_extract(m.topic, '[^/]*$')
  GROUP BY t.table_name),
kept AS ({REBUILD_CURRENT_TABLES_SQL})
SELECT fired.table_name, messages, kept.rows AS rows_kept FROM fired JOIN kept USING (table_name)"""


LOAD_HISTORY_COMPACTION_SQL = """
WITH closed AS (
  SELECT path, (SELECT r.run_id FROM load_runs r WHERE r.path = p.path AND r.committed_at IS NOT NULL
                ORDER BY r.committed_at DESC, r.run_id DESC LIMIT 1) AS last
  FROM load_runs p GROUP BY path
  HAVING max(started_at) < (SELECT max(started_at) FROM load_runs) - INTERVAL 7 DAY
)
SELECT h.* FROM load_history h
WHERE NOT EXISTS (SELECT 1 FROM load_runs r JOIN closed c USING (path) WHERE r.run_id = h.run_id AND r.run_id IS DISTINCT FROM c.last)"""

# The newest documents of each record, as if nothing else had landed.
OPEN_ORDER_ERRORS_SQL = f"""
WITH versions AS (
  SELECT l.*, CASE WHEN contains(path, 'shopify/') THEN 's' || (j->>'$.order.name')
                   WHEN contains(path, 'newstore/') THEN 'n' || (j->>'$.order_id') ELSE 'h' || (j->>'$.order_number') END AS record
  FROM (SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END END AS j
        FROM (SELECT *, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM main.landed_lines)) l
  WHERE j IS NOT NULL AND (contains(path, 'shopify/') OR contains(path, 'newstore/') OR contains(path, 'shiphawk/'))
),
landed_lines AS MATERIALIZED (
  SELECT path, line_no, modified_at, body
  FROM (SELECT *, max(modified_at) OVER (PARTITION BY record) AS newest FROM versions) WHERE record IS NULL OR modified_at = newest
)
SELECT order_number, error_type, source, max(updated_at) AS updated_at FROM ({CORRECTED_ORDER_ERRORS_SQL})
WHERE order_number IS NOT NULL GROUP BY ALL"""

_RANKED = "SELECT *, max(updated_at) OVER (PARTITION BY {keys}) AS newest FROM {table}"
ORDER_OVERVIEW_SQL = f"""
WITH numbers AS (
  SELECT number AS order_number, updated_at FROM hist_orders UNION ALL SELECT order_number, updated_at FROM hist_order_sources
  UNION ALL SELECT order_number, updated_at FROM hist_order_status UNION ALL SELECT order_number, updated_at FROM hist_order_shipments
  UNION ALL SELECT order_number, updated_at FROM hist_order_errors),
o AS (SELECT number AS order_number, max(customer_id) AS customer_id, max(created_at) AS created_at
      FROM ({_RANKED.format(keys="number", table="hist_orders")}) WHERE updated_at = newest GROUP BY ALL),
s AS (SELECT order_number, max(status) FILTER (type = 'order') AS order_status, max(status) FILTER (type = 'fulfillment') AS fulfillment_status,
             max(status) FILTER (type = 'payment') AS payment_status
      FROM ({_RANKED.format(keys="order_number, type", table="hist_order_status")}) WHERE updated_at = newest GROUP BY ALL),
c AS (SELECT order_number, count(DISTINCT source) AS sources FROM hist_order_sources GROUP BY ALL),
h AS (SELECT order_number, count(DISTINCT replace(id, '-', '.')) AS shipments FROM hist_order_shipments GROUP BY ALL),
e AS (SELECT order_number, count(DISTINCT error_type) AS error_types FROM hist_order_errors GROUP BY ALL)
SELECT order_number, customer_id, created_at, order_status, fulfillment_status, payment_status, coalesce(sources, 0) AS sources,
       coalesce(shipments, 0) AS shipments, coalesce(error_types, 0) AS error_types, last_updated
FROM (SELECT order_number, max(updated_at) AS last_updated FROM numbers GROUP BY ALL)
LEFT JOIN o USING (order_number) LEFT JOIN s USING (order_number) LEFT JOIN c USING (order_number)
LEFT JOIN h USING (order_number) LEFT JOIN e USING (order_number)"""

RECOVER_MISSED_LOADS_SQL = f"""
WITH {_ROUTED_NOTICES},
newest AS (SELECT name, feed, max(generation) AS generation FROM routed GROUP BY ALL)
SELECT name, generation, feed, (SELECT count(*) FROM load_runs r WHERE r.path = n.name AND r.generation = n.generation) AS attempts,
       (SELECT count(*) FROM landed_lines l WHERE l.path = n.name) AS lines
FROM newest n
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.path = n.name AND r.generation = n.generation AND r.committed_at IS NOT NULL)"""

_LOADED = {
    "orders": "s_orders", "customers": "s_customers", "order_items": "all_items", "order_sources": "all_sources", "order_status": "all_status",
    "order_shipments": "all_shipments", "shipment_trackings": "all_trackings", "order_errors": "all_errors",
}


def _refreshed(table: str, cols: str, keys: tuple[str, ...]) -> str:
    whole = f"(SELECT {cols} FROM hist_{table} UNION ALL SELECT {cols} FROM {_LOADED[table]})"
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {_LOADED[table]}) AS rows_loaded, (SELECT count(*) FROM {whole}) AS rows_history, "
        f"(SELECT count(*) FROM ({_keep_latest(whole, cols, keys)})) AS rows_current"
    )


REFRESH_WAREHOUSE_SQL = _with(" UNION ALL ".join(_refreshed(*t) for t in _DEDUP_TABLES))


def all_sql() -> dict[str, str]:
    """Expected-result SQL by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
    }
