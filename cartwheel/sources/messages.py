"""Load messages ("table loaded" notifications) as received from the bus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Topic (text after the last '/') -> the table whose deduplication it starts.
# The 'orders' and 'order-errors' topics start nothing; 'end' starts orders.
TOPIC_TRIGGERS = {
    "customers": "customers",
    "order-items": "order_items",
    "order-shipments": "order_shipments",
    "order-sources": "order_sources",
    "order-status": "order_status",
    "shipment-trackings": "shipment_trackings",
    "end": "orders",
}


def topic_name(topic: Column) -> Column:
    return F.regexp_extract(topic, r"([^/]*)$", 1)


def triggered_table(topic: Column) -> Column:
    """Table whose deduplication a message's topic starts, or NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in TOPIC_TRIGGERS.items() for x in kv])
    return F.try_element_at(mapping, topic_name(topic))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id, at its first receipt.

    Redeliveries repeat topic, payload, attributes and publish time, so any
    copy supplies them; the reduction is an aggregate (combined map-side).
    """
    return messages.groupBy("message_id").agg(
        F.any_value("topic").alias("topic"),
        F.any_value("payload").alias("payload"),
        F.any_value(F.col("attributes")["table"]).alias("table_name"),
        F.any_value("publish_time").alias("publish_time"),
        F.min("received_at").alias("received_at"),
    )
