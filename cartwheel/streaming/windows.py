"""Load-message windows: tumbling counts, lateness and per-fire panes.

Windows are five minutes of publish time, aligned to the epoch in UTC.
Lateness is judged in order of receipt: a message is late when its publish
time is more than five minutes behind the newest publish time among messages
received strictly before it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from cartwheel.warehouse import shared_folder

WINDOW = "5 minutes"
ALLOWED_LATENESS_SECONDS = 300
PANE_SECONDS = 300


def window_counts(messages: DataFrame) -> DataFrame:
    """Messages per (five-minute window, table label); works on batch and streaming frames."""
    return (
        messages.groupBy(F.window("publish_time", WINDOW).alias("w"), F.col("attributes")["table"].alias("table_name"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "table_name", "messages")
    )


def prior_newest(messages: DataFrame, partitions: int) -> DataFrame:
    """For each distinct ``received_at``: the newest publish time among earlier receipts.

    A running maximum in receipt order, computed without a single-task window:
    receipts are range-partitioned by time, each partition takes its own
    exclusive running maximum, and the maxima of all earlier partitions (one
    row per partition, broadcast) are folded in.  Equal receipt times always
    share a partition, so "strictly earlier" holds across partition borders.

    The per-partition results are checkpointed (to the shared checkpoint
    folder) before they are used twice: range boundaries come from sampling,
    so two evaluations could number the partitions differently.
    """
    per_receipt = messages.groupBy("received_at").agg(F.max("publish_time").alias("newest"))
    ranged = per_receipt.repartitionByRange(partitions, "received_at").withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("part")
    shared_folder(messages.sparkSession)
    local = ranged.select(
        "part",
        "received_at",
        F.max("newest").over(within).alias("local_seen"),
        F.max("newest").over(whole).alias("part_newest"),
    ).checkpoint(eager=True)
    per_part = local.groupBy("part").agg(F.max("part_newest").alias("part_newest"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", F.max("part_newest").over(earlier_parts).alias("before"))
    # ``before`` has one row per partition: a proven size bound for broadcasting.
    return local.join(F.broadcast(before), "part").select(
        "received_at", F.greatest("local_seen", "before").alias("seen")
    )


def judge_lateness(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages with ``seen`` (newest earlier publish time) and a ``late`` flag."""
    seen = prior_newest(messages, partitions)
    cutoff = F.col("seen") - F.expr(f"INTERVAL {ALLOWED_LATENESS_SECONDS} SECONDS")
    return messages.join(seen, "received_at").withColumn(
        "late", F.coalesce(F.col("publish_time") < cutoff, F.lit(False))
    )


def late_events(messages: DataFrame, partitions: int) -> DataFrame:
    judged = judge_lateness(messages, partitions).where("late")
    lag = F.floor((F.unix_micros("seen") - F.unix_micros("publish_time")) / F.lit(1_000_000)).cast("bigint")
    return judged.select("message_id", "publish_time", "received_at", lag.alias("lag_seconds"))


def timely_window_counts(messages: DataFrame, partitions: int) -> DataFrame:
    return window_counts(judge_lateness(messages, partitions).where(~F.col("late")))


# ------------------------------------------------------------------ streams


def run_window_counts(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the streaming window count to the end of its input; return the final counts.

    No watermark: no message is dropped for lateness, so the state holds one
    row per (window, table) and every trigger rewrites the complete result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (
        window_counts(messages)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


_PANE_ROWS = "window_start LONG, table_name STRING, messages LONG, opened_ms LONG, fired_ms LONG"
_OPEN_PANES = "window_start ARRAY<LONG>, messages ARRAY<LONG>, opened_ms ARRAY<LONG>"


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages per window and table in each batch of a task, so that a busy window costs few rows."""
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(["window_start", "table_name"]).aggregate([([], "count_all")])
        yield from found.rename_columns(["window_start", "table_name", "messages"]).to_batches()


def _pane_timer(delay_ms: int):
    """State function of a table and day: each window's count waits from its pane's first message until the pane is due."""

    def fire(key: tuple, counts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        waiting = {start: (messages, opened) for start, messages, opened in zip(*state.get, strict=True)} if state.exists else {}
        due = [(start, key[1], *waiting.pop(start), now) for start, (_, opened) in list(waiting.items()) if now >= opened + delay_ms]
        if due:
            yield pd.DataFrame(due, columns=["window_start", "table_name", "messages", "opened_ms", "fired_ms"])
        # A timed-out key comes without new messages.
        for count in () if state.hasTimedOut else counts:
            for start, messages in zip(count["window_start"].tolist(), count["messages"].tolist(), strict=True):
                before, opened = waiting.get(start, (0, now))
                waiting[start] = (before + messages, opened)
        if waiting:
            state.update((list(waiting), *map(list, zip(*waiting.values(), strict=True))))
            state.setTimeoutDuration(max(1, min(opened for _, opened in waiting.values()) + delay_ms - now))
        elif state.exists:
            state.remove()

    return fire


def panes(messages: DataFrame, delay_seconds: float = PANE_SECONDS) -> DataFrame:
    """A streaming frame with one row per fired pane.

    A pane opens with the first message of its window and table, and fires when it
    has been open for the delay, in processing time.  The next message opens a new
    pane, so counts are deltas: they add up to the window's count, and no earlier
    pane is revised.  Open panes and their timers are kept in the stream's state, those
    of a table's day together, so that months of messages at once cost few state calls.
    """
    window = F.window("publish_time", WINDOW)
    counts = messages.select(F.unix_micros(window["start"]).alias("window_start"), F.col("attributes")["table"].alias("table_name"))
    partial = counts.mapInArrow(_batch_counts, "window_start LONG, table_name STRING, messages LONG")
    fired = partial.withColumn("day", F.expr("window_start div 86400000000")).groupBy("day", "table_name").applyInPandasWithState(
        _pane_timer(int(1000 * delay_seconds)), _PANE_ROWS, _OPEN_PANES, "append", "ProcessingTimeTimeout"
    )
    start = F.timestamp_micros("window_start")
    return fired.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "table_name",
        "messages",
        F.timestamp_millis("opened_ms").alias("opened_at"),
        F.timestamp_millis("fired_ms").alias("fired_at"),
    )


def start_panes(messages: DataFrame, sink: str, checkpoint: str, *, delay_seconds: float = PANE_SECONDS, every: str = "1 second") -> StreamingQuery:
    """Write fired panes to ``sink``; timers are looked at ``every`` so often."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fired = batch.withColumn("fire_id", F.lit(batch_id).cast("bigint"))
        fired.write.mode("overwrite").partitionBy("fire_id").option("partitionOverwriteMode", "dynamic").parquet(sink)

    writer = panes(messages, delay_seconds).writeStream.outputMode("append").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def stop_when_fired(query: StreamingQuery) -> None:
    """Wait until the stream has read its input and no pane is open, then stop it."""
    while query.isActive:
        last = query.lastProgress
        if last and not last["numInputRows"] and not any(s["numRowsTotal"] for s in last["stateOperators"]):
            query.stop()
            return  # this may interrupt the next batch, which is empty, and that is no failure
        time.sleep(0.2)
    if query.exception():
        raise query.exception()
