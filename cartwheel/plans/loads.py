"""Feed loads: from landed lines to appended table rows and load events.

``feed_rows`` gives, for one parsed document, the rows a feed's load appends
to each table; ``load_rows`` and ``rows_of_feeds`` turn those into DataFrames
over all feeds in one scan.  ``run_loads`` is the load job: it parses the
lines of the given feeds once, appends every table's rows and the quarantined
bad lines to history in one write (by run, with each row's file load
recorded, so a rerun of a file supersedes its older copy), and only then
publishes one load event per (file, table) with the number of rows written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import size_of
from cartwheel.operators import newstore, shiphawk, shopify
from cartwheel.operators.conform import missing_reason
from cartwheel.operators.documents import bad_lines, parsed_lines
from cartwheel.operators.rows import accepted, only_if, project
from cartwheel.schemas import BAD_LINES, FEED_TABLES, FEEDS, TABLES, flat_schema
from cartwheel.sources.landing import feed_of, load_identity
from cartwheel.warehouse import LOAD_ID, Warehouse, history_columns, new_run_id

FEED_MODULES = {"shopify": shopify, "newstore": newstore, "shiphawk": shiphawk}

EVENTS_SCHEMA = flat_schema(
    "path STRING, table_name STRING, topic STRING, payload STRING, rows BIGINT, written_at TIMESTAMP, published_at TIMESTAMP"
)
REJECTED_ROWS_SCHEMA = flat_schema("table_name STRING, feed STRING, path STRING, line_no BIGINT, reason STRING")


def feed_rows(feed: str, doc: Column) -> dict[str, Column]:
    """Accepted rows ``feed``'s load appends to each of its tables, as row arrays of one document."""
    module = FEED_MODULES[feed]
    out = {table: accepted(rows(doc), table) for table, rows in module.ROWS.items()}
    out["order_errors"] = accepted(F.concat(*[rule(doc) for rule in module.LOAD_RULE_ROWS]), "order_errors")
    return {table: out[table] for table in FEED_TABLES[feed]}


def feed_table(docs: DataFrame, feed: str, table: str) -> DataFrame:
    """Rows ``feed``'s load appends to ``table``, with lineage columns."""
    return project(docs, table, feed_rows(feed, F.col("doc"))[table])


def rows_of_feeds(lines: DataFrame, rows_by_feed: dict[str, Callable[[Column], Column]], table: str) -> DataFrame:
    """Rows of ``table`` from the documents of several feeds, in one scan of ``lines``.

    ``rows_by_feed`` maps each feed to a function from its parsed document to
    candidate rows; every line is parsed once, with its own feed's schema.
    """
    feeds = tuple(f for f in FEEDS if f in rows_by_feed)
    parsed = parsed_lines(lines, feeds).where(F.col("is_document"))
    rows = F.concat(*[only_if(F.col("feed") == f, rows_by_feed[f](F.col(f"doc_{f}"))) for f in feeds])
    exploded = parsed.select("path", "line_no", LOAD_ID, "updated_at", F.inline(accepted(rows, table)))
    return exploded.select("path", "line_no", LOAD_ID, *TABLES[table].columns)


def _outcomes(feed: str, doc: Column) -> Column:
    """Table and reason for rejection (NULL: conforms) of every row projected from one document."""
    module = FEED_MODULES[feed]
    written = module.written_values(doc) if feed == "shopify" else {}
    steps = [*module.ROWS.items(), *[("order_errors", rule) for rule in module.LOAD_RULE_ROWS]]
    of_row = lambda table: lambda r: F.struct(F.lit(table).alias("table_name"), missing_reason(r, table, written.get(table)).alias("reason"))
    return F.concat(*[F.transform(rows(doc), of_row(table)) for table, rows in steps])


def row_outcomes(lines: DataFrame) -> DataFrame:
    """``feed``, ``path``, ``line_no``, load id, ``table_name`` and ``reason`` of every row that the loads
    project, with a NULL reason if it conforms; each line is parsed once."""
    parsed = parsed_lines(lines, FEEDS).where(F.col("is_document"))
    outcomes = F.concat(*[only_if(F.col("feed") == f, _outcomes(f, F.col(f"doc_{f}"))) for f in FEEDS])
    return parsed.select("feed", "path", "line_no", LOAD_ID, F.inline(outcomes))


def load_rows(lines: DataFrame, table: str) -> DataFrame:
    """Rows one pass over all landed lines appends to ``table``, all feeds, duplicates kept."""
    rows_by_feed = {f: (lambda doc, f=f: feed_rows(f, doc)[table]) for f in FEEDS if table in FEED_TABLES[f]}
    return rows_of_feeds(lines, rows_by_feed, table)


def load_row_counts(lines: DataFrame) -> DataFrame:
    """Rows appended per (table_name, feed), for pairs with at least one row.

    One scan: each document contributes the sizes of its row arrays.
    """
    parsed = parsed_lines(lines, FEEDS).where(F.col("is_document"))
    sizes = []
    for feed in FEEDS:
        for table, rows in feed_rows(feed, F.col(f"doc_{feed}")).items():
            entry = F.struct(F.lit(table).alias("table_name"), F.lit(feed).alias("feed"), size_of(rows).alias("n"))
            sizes.append(only_if(F.col("feed") == feed, F.array(entry)))
    per_doc = parsed.select(F.inline(F.concat(*sizes)))
    counts = per_doc.groupBy("table_name", "feed").agg(F.sum("n").alias("rows")).where(F.col("rows") > 0)
    return counts.select("table_name", "feed", F.col("rows").cast("bigint").alias("rows"))


def error_counts_by_load(lines: DataFrame) -> DataFrame:
    """Errors each landed file raises, per (path, error_type, source)."""
    errors = load_rows(lines, "order_errors")
    return errors.groupBy("path", "error_type", "source").agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------- jobs


def _events(wh: Warehouse, run_id: str, loads: DataFrame, tables: tuple[str, ...], written_at: dt.datetime) -> DataFrame:
    """Per (load, table) row counts of what these loads put in history, as load events.

    Counts come from this run's history partitions, so the cost follows the
    run rather than all history.
    """
    published = dt.datetime.now(dt.timezone.utc)
    topics = F.create_map(*[F.lit(x) for t in tables for x in (t, TABLES[t].topic)])
    payloads = F.create_map(*[F.lit(x) for t in tables for x in (t, TABLES[t].payload)])
    counts = wh.history_counts(run_id).where(F.col("table_name").isin(*tables))
    return counts.join(loads.select(LOAD_ID, "path"), LOAD_ID, "inner").select(
        "path",
        "table_name",
        topics[F.col("table_name")].alias("topic"),
        payloads[F.col("table_name")].alias("payload"),
        "rows",
        F.lit(written_at).cast("timestamp").alias("written_at"),
        F.lit(published).cast("timestamp").alias("published_at"),
        LOAD_ID,
    )


def load_index(lines: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """One row per file load of ``feeds``: load_id, path, feed and its line count.

    Reads only paths and modification times (no bodies), aggregated map-side,
    so the hot file costs one partial row per task.
    """
    routed = lines.where(F.col("path").isNotNull()).select("path", "modified_at", feed_of(F.col("path")).alias("feed"))
    return (
        routed.where(F.col("feed").isin(*feeds))
        .groupBy("path", "modified_at", "feed")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(load_identity(F.col("path"), F.col("modified_at")).alias(LOAD_ID), "path", "feed", "lines")
    )


def run_loads(
    spark: SparkSession, lines: DataFrame, feeds: tuple[str, ...], wh: Warehouse, run_id: str | None = None, *, spread: bool = True
) -> DataFrame:
    """Load every file of ``feeds`` found in ``lines`` into ``wh``, all feeds in one run.

    Returns one row per (feed, target table or ``bad_lines``) with the rows this
    run appended, zeros included.  Each file is one load, stamped with its
    modification time; rerunning it replaces its rows and events.  Passing the
    ``run_id`` of an earlier run (as a replayed stream batch does) overwrites
    that run's partitions.  ``spread`` lets a small scan be dealt out before
    parsing; turn it off for ``lines`` that come from a join.

    One pass does the work: every line is parsed once and becomes one history
    row holding, per table, the array of rows it produced (or itself, as a
    quarantined line), written in one job.  The load index and the events come
    from this run's history, so ``lines`` are read only once.
    """
    parsed = parsed_lines(lines, feeds, spread=spread)
    arrays: dict[str, list[Column]] = {}
    for feed in feeds:
        for table, rows in feed_rows(feed, F.col(f"doc_{feed}")).items():
            arrays.setdefault(table, []).append(only_if(F.col("feed") == feed, rows))
    columns = {table: (parts[0] if len(parts) == 1 else F.concat(*parts)) for table, parts in arrays.items()}
    bad = F.struct(F.col("path"), F.col("line_no"), F.col("feed"), F.col("body"))
    columns[BAD_LINES] = only_if(~F.col("is_document"), F.array(bad))
    history = parsed.select(LOAD_ID, "path", "line_no", "updated_at", *history_columns(columns))

    run_id = wh.append_rows(history, run_id=run_id or new_run_id("load"))
    written_at = dt.datetime.now(dt.timezone.utc)
    # The run's loads, read back from the small index just written rather than
    # recomputed from the input.
    loads = wh.loads().where(F.col("run_id") == run_id).withColumn("feed", feed_of(F.col("path")))

    # Events go out only after the table write above has committed.
    tables = tuple(t for t in TABLES if t in arrays)
    wh.write_run(_events(wh, run_id, loads, tables, written_at), "load_events", run_id)
    return run_summary(spark, wh, run_id, loads, feeds)


def run_summary(spark: SparkSession, wh: Warehouse, run_id: str, loads: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Rows one run appended per (feed, table), with bad lines and zero counts."""
    # Count per (load, table) first, so a hot file is one partial row per task
    # before anything is joined to the load index.
    per_load = wh.history_counts(run_id)
    counts = (
        per_load.join(loads.select(LOAD_ID, "feed"), LOAD_ID)
        .groupBy("feed", "table_name")
        .agg(F.sum("rows").alias("rows"))
    )
    targets = spark.createDataFrame(
        [(feed, table) for feed in feeds for table in (*FEED_TABLES[feed], BAD_LINES)], "feed STRING, table_name STRING"
    )
    return targets.join(counts, ["feed", "table_name"], "left").select(
        "feed", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def run_feed_load(spark: SparkSession, lines: DataFrame, feed: str, wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Load one feed's files; rows appended per target table and bad lines."""
    return run_loads(spark, lines, (feed,), wh, run_id).select("table_name", "rows")


def run_all_loads(spark: SparkSession, lines: DataFrame, wh: Warehouse, run_id: str | None = None, *, spread: bool = True) -> DataFrame:
    """Load the files of all three feeds in one run."""
    return run_loads(spark, lines, FEEDS, wh, run_id, spread=spread)


def loaded_files(wh: Warehouse) -> DataFrame:
    """Per loaded path: its lines and how many of them were documents (lines not quarantined)."""
    bad = wh.history_counts().where(F.col("table_name") == BAD_LINES).select(LOAD_ID, F.col("rows").alias("bad"))
    per_load = wh.current_loads().groupBy(LOAD_ID, "path").agg(F.sum("lines").alias("lines")).join(bad, LOAD_ID, "left")
    return per_load.groupBy("path").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("lines") - F.coalesce(F.col("bad"), F.lit(0))).alias("documents")
    )


def quarantine_bad_lines(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Load all feeds, setting bad lines aside; return the quarantined lines."""
    run_all_loads(spark, lines, wh)
    return wh.read_history(BAD_LINES)


__all__ = [
    "bad_lines",
    "error_counts_by_load",
    "feed_rows",
    "feed_table",
    "load_index",
    "loaded_files",
    "load_row_counts",
    "load_rows",
    "rows_of_feeds",
    "quarantine_bad_lines",
    "run_all_loads",
    "run_feed_load",
    "run_loads",
]
