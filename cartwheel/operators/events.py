"""Load messages: per appended row, per parsed document, and dedup requests.

Every message names the table it announces by its true name, with the topic
being that name with '_' turned into '-'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import shiphawk
from cartwheel.operators.conform import union_all
from cartwheel.operators.documents import parsed_lines
from cartwheel.operators.rows import accepted, only_if
from cartwheel.schemas import TABLES, flat_schema
from cartwheel.warehouse import LOAD_ID, Warehouse

# Messages per row have a load_events table of their own, beside that of events per file.
ROW_EVENTS = "by_row/load_events"
ROW_MESSAGE_SCHEMA = flat_schema("path STRING, table_name STRING, topic STRING, payload STRING")

# Tables announced once per parsed document, whatever rows the document gave.
DOCUMENT_TABLES = {"shopify": ("order_status", "order_shipments", "shipment_trackings"), "shiphawk": ("order_shipments",)}


def _announce(table: str):
    return [F.lit(table).alias("table_name"), F.lit(TABLES[table].topic).alias("topic")]


def row_messages(wh: Warehouse) -> DataFrame:
    """One message per row now in history, with the path of the landed file it came from.

    Each history row carries its file's path, so no join to the load index is
    needed (a hot file would otherwise put its rows into one join task).
    """
    frames = [
        wh.read_history(t, with_load_id=True, with_source_path=True).select(
            F.col("source_path").alias("path"), *_announce(t), F.lit(TABLES[t].payload).alias("payload"), LOAD_ID
        )
        for t in TABLES
    ]
    return union_all(frames)


def document_messages(lines: DataFrame) -> DataFrame:
    """One message per (document, announced table) for storefront and shipping documents, in one scan."""
    feeds = tuple(DOCUMENT_TABLES)
    docs = parsed_lines(lines, feeds).where(F.col("is_document"))
    announced = F.concat(
        *[only_if(F.col("feed") == feed, F.array(*[F.struct(*_announce(t)) for t in tables])) for feed, tables in DOCUMENT_TABLES.items()]
    )
    return docs.select("path", "line_no", F.inline(announced))


def _constant(value):
    return lambda _row: value


def dedup_requests(lines: DataFrame) -> DataFrame:
    """Per shipping row appended to a table, a message naming that table's two dedup keys (one scan)."""
    doc = F.col("doc_shiphawk")
    requests = []
    for table, rows in shiphawk.ROWS.items():
        first, second = TABLES[table].dedup_keys
        request = F.struct(F.lit(table).alias("table_name"), F.lit(first).alias("first_key"), F.lit(second).alias("second_key"))
        requests.append(F.transform(accepted(rows(doc), table), _constant(request)))
    docs = parsed_lines(lines, ("shiphawk",)).where(F.col("is_document"))
    return docs.select("path", F.inline(F.concat(*requests)))


__all__ = ["DOCUMENT_TABLES", "ROW_EVENTS", "ROW_MESSAGE_SCHEMA", "dedup_requests", "document_messages", "row_messages"]
