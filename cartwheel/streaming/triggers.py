"""Deduplication driven by load messages.

Each micro-batch of messages is reduced to the set of tables its topics
trigger; each such table is deduplicated once for the batch, whatever the
number of messages, and only runs loaded since its last time are read.  Bus redeliveries are dropped by the stream itself
(``dropDuplicates`` on the message id, kept in the stream's state store, one
entry per distinct message; a watermark is deliberately not used, since it
would also drop genuine messages that arrive late).  Progress lives in the stream's checkpoint and the
trigger log is written by stream and batch, so a replayed batch rewrites
its own log entries instead of adding to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.current import bring_up_to_date
from cartwheel.schemas import flat_schema
from cartwheel.sources.messages import triggered_table
from cartwheel.warehouse import Warehouse

_LOG_SCHEMA = flat_schema("message_id BIGINT, table_name STRING, batch_id STRING")


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def run_dedup_on_event(
    spark: SparkSession,
    messages: DataFrame,
    histories: Callable[[str], DataFrame],
    wh: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
):
    """Start the message-driven deduplication stream; returns the query.

    ``histories`` gives a table's rows from before this warehouse; it is asked only when a
    current table has to be built anew.
    """
    log_path = wh.path("dedup_triggers")
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def handle(batch: DataFrame, batch_id: int) -> None:
        fired = batch.select("message_id", triggered_table(F.col("topic")).alias("table_name")).where(
            F.col("table_name").isNotNull()
        )
        staged = wh.stage(fired.withColumn("batch_id", F.lit(f"{stream}-{batch_id}")), f"triggers-{batch_id}")
        # At most seven table names: the trigger map is fixed, so this is bounded.
        tables = sorted(r.table_name for r in staged.select("table_name").distinct().collect())
        if tables:
            bring_up_to_date(wh, tables, histories)
        staged.write.mode("overwrite").partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").parquet(log_path)

    first_copies = messages.dropDuplicates(["message_id"])
    writer = first_copies.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedup_on_event_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per triggered table: distinct messages that triggered it, rows in its current table."""
    log = _read_log(spark, wh.path("dedup_triggers"))
    fired = log.groupBy("table_name").agg(F.countDistinct("message_id").cast("bigint").alias("messages"))
    tables = [r.table_name for r in fired.select("table_name").collect()]  # at most seven
    kept = [
        wh.read_current(t).agg(F.count(F.lit(1)).cast("bigint").alias("rows_kept")).select(F.lit(t).alias("table_name"), "rows_kept")
        for t in tables
    ]
    if not kept:
        return spark.createDataFrame([], "table_name STRING, messages BIGINT, rows_kept BIGINT")
    from cartwheel.operators.conform import union_all

    return fired.join(union_all(kept), "table_name").select("table_name", "messages", "rows_kept")
