"""Streaming jobs whose output has no fixed form, checked against batch results."""

import os
import tempfile
import threading
import time
from collections import Counter

from pyspark.sql import functions as F

from cartwheel import queries
from cartwheel.operators.dedup import keep_latest
from cartwheel.plans.loads import run_all_loads
from cartwheel.schemas import TABLES
from cartwheel.sources.landing import landed_lines, read_table
from cartwheel.streaming import triggers, windows
from cartwheel.warehouse import Warehouse


def test_each_pane_fires_by_its_own_timer(spark, tmp_path):
    schema = "publish_time TIMESTAMP, attributes MAP<STRING, STRING>"
    rows = {"a": [("2026-09-01 10:01:00", "orders")] * 3, "b": [("2026-09-01 10:04:00", "orders"), ("2026-09-01 10:05:00", "items")], "c": [("2026-09-01 10:02:00", "orders")]}

    def arrive(name):
        made = spark.createDataFrame(rows[name], "t STRING, n STRING").selectExpr("to_timestamp(t) AS publish_time", "map('table', n) AS attributes")
        made.coalesce(1).write.parquet(str(tmp_path / "in" / name))

    arrive("a")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
    query = windows.start_panes(stream, str(tmp_path / "out"), str(tmp_path / "check"), delay_seconds=10, every="200 milliseconds")
    time.sleep(3)
    arrive("b")
    windows.stop_when_fired(query)
    arrive("c")  # after a restart, a late message opens a pane of its own
    query = windows.start_panes(stream, str(tmp_path / "out"), str(tmp_path / "check"), delay_seconds=1, every="200 milliseconds")
    time.sleep(3)
    windows.stop_when_fired(query)
    found = spark.read.parquet(str(tmp_path / "out")).orderBy("fired_at").collect()
    assert [(r.table_name, r.window_start.minute, r.messages) for r in found] == [("orders", 0, 4), ("items", 5, 1), ("orders", 0, 1)]
    first, second, _ = found
    assert first.opened_at < second.opened_at and first.fired_at < second.fired_at
    assert all((r.fired_at - r.opened_at).total_seconds() >= 1 for r in found)


def test_later_messages_merge_only_new_runs(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    lines, messages = landed_lines(spark, tables), read_table(spark, tables, "load_messages")
    wh, asked = Warehouse.fresh(spark, "incremental"), []

    def before(table):
        asked.append(table)
        return read_table(spark, tables, f"hist_{table}")

    def hear(message_id):
        row = messages.limit(1).withColumns({"message_id": F.lit(message_id), "topic": F.lit("projects/x/topics/order-status")})
        row.select(*messages.columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(messages.schema).parquet(str(tmp_path / "in"))
        triggers.run_dedup_on_event(spark, stream, before, wh, wh.path("_checkpoints/dedup")).awaitTermination()
        whole = read_table(spark, tables, "hist_order_status").unionByName(wh.read_history("order_status"))
        expected = keep_latest(whole, TABLES["order_status"].dedup_keys)
        assert Counter(map(tuple, wh.read_current("order_status").collect())) == Counter(map(tuple, expected.select(*TABLES["order_status"].columns).collect()))
        return len(asked)

    assert hear(1) == 1
    run_all_loads(spark, lines.where("path LIKE 'shopify/%'"), wh)
    assert hear(2) == 1
    snapshot = wh.current_snapshot("order_status")
    assert hear(3) == 1 and wh.current_snapshot("order_status") == snapshot
    run_all_loads(spark, lines.where("path LIKE 'shopify/%' AND line_no < 3"), wh)
    assert hear(4) == 2  # a replay replaces rows, so the table is built anew


def test_panes_of_one_day_fire_apart(spark, tmp_path):
    def arrive(name, *times):
        made = spark.createDataFrame([(t,) for t in times], "t STRING").selectExpr("to_timestamp(t) AS publish_time", "map('table', 'orders') AS attributes")
        made.coalesce(1).write.parquet(str(tmp_path / "in" / name))

    arrive("a", "2026-09-01 10:01:00", "2026-09-01 10:02:00")
    stream = spark.readStream.schema("publish_time TIMESTAMP, attributes MAP<STRING, STRING>").option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
    query = windows.start_panes(stream, str(tmp_path / "out"), str(tmp_path / "check"), delay_seconds=8, every="200 milliseconds")
    time.sleep(3)
    arrive("b", "2026-09-01 10:03:00", "2026-09-01 10:31:00")
    windows.stop_when_fired(query)
    first, second = spark.read.parquet(str(tmp_path / "out")).orderBy("fired_at").collect()
    assert [(r.window_start.minute, r.messages) for r in (first, second)] == [(0, 3), (30, 1)]
    assert first.opened_at < second.opened_at and first.fired_at < second.fired_at


def test_a_pane_stream_without_input_ends(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = spark.readStream.schema("publish_time TIMESTAMP, attributes MAP<STRING, STRING>").parquet(str(tmp_path / "in"))
    query = windows.start_panes(stream, str(tmp_path / "out"), str(tmp_path / "check"))
    waiting = threading.Thread(target=windows.stop_when_fired, args=(query,), daemon=True)
    waiting.start()
    waiting.join(30)
    ended = not query.isActive
    query.stop()
    assert ended
