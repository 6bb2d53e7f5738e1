"""Table and feed schemas.

The eight warehouse tables share one shape: flat columns, a few of them
required, and an ``updated_at`` load time.  Each table also carries the key
that keep-latest deduplication uses and the payload its load event sends.
Feed schemas describe only the JSON fields the projections read; unknown keys
in a document are skipped by the parser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    dedup_keys: tuple[str, ...]
    payload: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def topic(self) -> str:
        return self.name.replace("_", "-")


# Column types used by the tables, by their SQL names.
_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(38,9)": T.DecimalType(38, 9),
}


def flat_schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` (types as in ``_TYPES``).

    Built without a Spark session, so modules can declare schemas at import.
    """
    fields = []
    for column in columns.split(", "):
        name, kind = column.strip().split(" ", 1)
        fields.append(T.StructField(name.strip("`"), _TYPES[kind.strip()]))
    return T.StructType(fields)


_schema = flat_schema


ORDERS = Table(
    "orders",
    _schema(
        "number STRING, customer_id BIGINT, street1 STRING, street2 STRING, zip_code STRING, "
        "city STRING, country STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    ("number", "created_at", "updated_at"),
    ("number", "customer_id"),
    "Orders_pipeline_completed",
)
CUSTOMERS = Table(
    "customers",
    _schema("id BIGINT, lastname STRING, firstname STRING, updated_at TIMESTAMP_NTZ"),
    ("id", "lastname", "firstname", "updated_at"),
    ("id", "lastname"),
    "Customers_pipeline_completed",
)
ORDER_ITEMS = Table(
    "order_items",
    _schema(
        "id STRING, shipment_id STRING, source STRING, name STRING, price DECIMAL(38,9), "
        "quantity BIGINT, updated_at TIMESTAMP_NTZ"
    ),
    ("id", "shipment_id", "source", "updated_at"),
    ("id", "shipment_id"),
    "Order_items_pipeline_completed",
)
ORDER_SOURCES = Table(
    "order_sources",
    _schema("order_number STRING, source STRING, updated_at TIMESTAMP_NTZ"),
    ("order_number", "source", "updated_at"),
    ("order_number", "source"),
    "Order_sources_pipeline_completed",
)
ORDER_STATUS = Table(
    "order_status",
    _schema("order_number STRING, source STRING, type STRING, status STRING, updated_at TIMESTAMP_NTZ"),
    ("order_number", "source", "type", "status", "updated_at"),
    ("order_number", "source"),
    "Order_status_pipeline_completed",
)
ORDER_SHIPMENTS = Table(
    "order_shipments",
    _schema("id STRING, source STRING, order_number STRING, status STRING, updated_at TIMESTAMP_NTZ"),
    ("id", "source", "order_number", "updated_at"),
    ("id", "status"),
    "Order_shipments_pipeline_completed",
)
SHIPMENT_TRACKINGS = Table(
    "shipment_trackings",
    _schema(
        "shipment_id STRING, source STRING, tracking_id STRING, tracking_link STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    ("shipment_id", "source", "updated_at"),
    ("shipment_id", "tracking_id"),
    "Shipment_trackings_pipeline_completed",
)
ORDER_ERRORS = Table(
    "order_errors",
    _schema("order_number STRING, error_type STRING, updated_at TIMESTAMP_NTZ, source STRING"),
    ("order_number", "error_type", "updated_at"),
    ("order_number", "error_type", "source"),
    "Order_errors_pipeline_completed",
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        ORDERS,
        CUSTOMERS,
        ORDER_ITEMS,
        ORDER_SOURCES,
        ORDER_STATUS,
        ORDER_SHIPMENTS,
        SHIPMENT_TRACKINGS,
        ORDER_ERRORS,
    )
}

# Tables each feed's load appends to, in the order the load writes them.
FEED_TABLES: dict[str, tuple[str, ...]] = {
    "shopify": (
        "orders",
        "customers",
        "order_items",
        "order_sources",
        "order_status",
        "order_shipments",
        "shipment_trackings",
        "order_errors",
    ),
    "newstore": ("order_status", "order_shipments", "order_sources", "order_items", "order_errors"),
    "shiphawk": ("order_shipments", "order_items", "order_sources", "shipment_trackings", "order_errors"),
}

FEEDS = ("shopify", "newstore", "shiphawk")

# Line-level table where unparsable lines are set aside; it gets no load event.
BAD_LINES = "bad_lines"
BAD_LINES_SCHEMA = _schema("path STRING, line_no BIGINT, feed STRING, body STRING")

# Storefront order documents: one top-level ``order`` object.  Ids and
# quantities are read as text and cast later, so a quoted number is accepted;
# prices are read as decimals, which accepts both JSON numbers and numeric text.
SHOPIFY_DOCUMENT = (
    "`order` STRUCT<"
    "name: STRING, created_at: STRING, cancelled_at: STRING, closed_at: STRING, "
    "financial_status: STRING, fulfillment_status: STRING, "
    "customer: STRUCT<id: STRING, first_name: STRING, last_name: STRING>, "
    "shipping_address: STRUCT<address1: STRING, address2: STRING, zip: STRING, city: STRING, country: STRING>, "
    "fulfillments: ARRAY<STRUCT<name: STRING, shipment_status: STRING, "
    "tracking_numbers: ARRAY<STRING>, tracking_urls: ARRAY<STRING>, "
    "line_items: ARRAY<STRUCT<sku: STRING, name: STRING, price: DECIMAL(38,9), quantity: STRING>>>>>"
)

# Point-of-sale order documents.
NEWSTORE_DOCUMENT = (
    "order_id STRING, external_order_id STRING, status_label STRING, shipment_uuid STRING, "
    "payments ARRAY<STRUCT<status_label: STRING>>, "
    "shipments ARRAY<STRUCT<id: STRING, details: STRUCT<delivery_status_id: STRING>>>, "
    "ordered_products ARRAY<STRUCT<sku: STRING, name: STRING, price: DECIMAL(38,9), quantity: STRING>>"
)

# Shipping-service documents: one shipment each.
SHIPHAWK_DOCUMENT = (
    "order_number STRING, status STRING, "
    "packages ARRAY<STRUCT<tracking_number: STRING, tracking_url: STRING>>, "
    "shipment_line_items ARRAY<STRUCT<sku: STRING, name: STRING, value: DECIMAL(38,9), quantity: STRING>>"
)

# Document schemas are DDL text: ``from_json`` takes them as they are.
FEED_DOCUMENTS: dict[str, str] = {
    "shopify": SHOPIFY_DOCUMENT,
    "newstore": NEWSTORE_DOCUMENT,
    "shiphawk": SHIPHAWK_DOCUMENT,
}

LANDED_LINES_SCHEMA = _schema("path STRING, line_no BIGINT, modified_at TIMESTAMP, body STRING")
