"""Where loads and deduplication write: history, current tables, events, quarantine.

Layout below one root folder:

- ``history/run_id=<run>/``: append-only history of all eight tables and the
  quarantined bad lines.  A load writes one history row per input line: its
  ``load_id``, its ``updated_at`` and one array column per table holding the
  rows that line produced.  A run therefore writes every table in one job
  without reshaping rows, and a reader of one table explodes just that
  column (parquet reads no other).
- ``loads/run_id=<run>/``: which loads each run wrote, stamped at commit.
  Readers take only runs recorded here, so what an interrupted run left behind
  never counts.  A line written again by a later run (a replay) supersedes its
  earlier copy, while different lines of one load add up, whichever runs or
  streams wrote them.  Rows appended without line numbers count as one line of
  their load.  Superseded lines are few (replays only), so the anti-join against
  them is cheap.  A run that is itself replayed (same run id, as a stream batch
  is) overwrites its own partitions.
- ``folded_loads/run_id=<fold>/`` and ``folds``: a fold copies what still counts of many old
  runs into one run, and a single append to ``folds`` makes readers take that instead of
  them.  They then list few partitions, and find no replayed lines to look for.
- ``current/<table>/<snapshot>/``: immutable deduplicated snapshots.  A
  snapshot becomes current only when a row naming it is appended to
  ``_manifest`` after its write has committed, so readers never see a
  half-written current table.
- ``load_events/run_id=<run>/``: the events each run published, read like
  history (a load's newest copy only).

The root lives in the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import size_of
from cartwheel.operators.conform import union_all
from cartwheel.schemas import BAD_LINES, BAD_LINES_SCHEMA, TABLES, flat_schema

LOAD_ID = "load_id"
RUN_ID = "run_id"
LINE = "line_no"
TABLE_NAME = "table_name"

# Everything a load appends: the eight tables and the quarantine.  History
# keeps each table's rows without ``updated_at``, which is stored once per line.
HISTORY_SCHEMAS: dict[str, T.StructType] = {**{t: TABLES[t].schema for t in TABLES}, BAD_LINES: BAD_LINES_SCHEMA}


def row_type(table: str) -> T.StructType:
    """The element type of ``table``'s history column."""
    return T.StructType([f for f in HISTORY_SCHEMAS[table].fields if not (table != BAD_LINES and f.name == "updated_at")])


HISTORY_COLUMNS: dict[str, T.ArrayType] = {t: T.ArrayType(row_type(t)) for t in HISTORY_SCHEMAS}
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField(LINE, T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
    + [T.StructField(t, kind) for t, kind in HISTORY_COLUMNS.items()]
    + [T.StructField(RUN_ID, T.StringType())]
)
_LOADS_SCHEMA = T.StructType(
    [
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("committed_seq", T.LongType()),
        T.StructField(RUN_ID, T.StringType()),
    ]
)


def history_columns(arrays: dict[str, Column]) -> list[Column]:
    """The history's table columns: the given row arrays, each typed as its
    table's column, and NULL (no rows) for every other table."""
    return [
        (arrays[name].cast(kind) if name in arrays else F.lit(None).cast(kind)).alias(name)
        for name, kind in HISTORY_COLUMNS.items()
    ]


def new_run_id(label: str = "run") -> str:
    """A run id that sorts by start time."""
    return f"{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"

_FOLDS_SCHEMA = flat_schema("run_id STRING, into_run STRING")
# Readers name so many runs at most to skip the partitions of others.
_MOST_NAMED_RUNS = 1000
_MANIFEST_SCHEMA = flat_schema("table_name STRING, snapshot STRING, committed_seq BIGINT").add("merged", T.ArrayType(T.StringType()))


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a folder of its own (and
    registers it as the checkpoint folder); a cluster session must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if not context.getCheckpointDir():
            # Named in the settings but not registered: make DataFrame checkpoints use it too.
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    folder = context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cartwheel-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


class Warehouse:
    """History, current snapshots and load events under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse for one run, inside the shared folder."""
        return cls(spark, f"{shared_folder(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}")

    # paths -----------------------------------------------------------------
    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # history -----------------------------------------------------------------
    def append_tables(self, frames: dict[str, DataFrame], loads: DataFrame, run_id: str | None = None) -> str:
        """Append rows of several tables (each with its columns and ``load_id``) as one run."""
        parts = []
        for table, rows in frames.items():
            element = F.array(F.struct(*[F.col(f.name) for f in row_type(table).fields]))
            updated = F.col("updated_at") if "updated_at" in rows.columns else F.lit(None).cast("timestamp_ntz")
            path = F.col("path") if "path" in rows.columns else F.lit(None).cast("string")
            parts.append(rows.select(LOAD_ID, path.alias("path"), F.lit(None).cast("bigint").alias(LINE), updated.alias("updated_at"), *history_columns({table: element})))
        return self.append_rows(union_all(parts), loads, run_id)

    def append_rows(self, history: DataFrame, loads: DataFrame | None = None, run_id: str | None = None) -> str:
        """Append history rows (``load_id``, ``path``, ``line_no``, ``updated_at`` and ``history_columns``) as one run.

        Without ``loads``, they are counted from the rows just written, one per line, so the input is read once.
        The run's loads are recorded only after the rows have committed: a
        crash in between leaves rows no reader counts until the run is retried.
        """
        run_id = run_id or new_run_id()
        self._overwrite_partitions(history.withColumn(RUN_ID, F.lit(run_id)), self.history_path, [RUN_ID])
        if loads is None:
            written = self._read(self.history_path, HISTORY_SCHEMA).where(F.col(RUN_ID) == run_id)
            loads = written.groupBy(LOAD_ID, "path").agg(F.count("*").alias("lines"))
        line_count = F.col("lines").cast("bigint") if "lines" in loads.columns else F.lit(None).cast("bigint")
        index = loads.select(LOAD_ID, "path", line_count.alias("lines")).distinct().select(
            LOAD_ID, "path", "lines", F.lit(time.time_ns()).alias("committed_seq"), F.lit(run_id).alias(RUN_ID)
        )
        self._overwrite_partitions(index, self.path("loads"), [RUN_ID])
        return run_id

    def append_history(self, rows: DataFrame, table: str, loads: DataFrame | None = None, run_id: str | None = None) -> str:
        """Append one table's rows (with ``load_id``).

        ``loads`` (load_id, path) names the run's loads; without it they are
        taken from the rows themselves, which evaluates ``rows`` a second time.
        """
        if loads is None:
            loads = rows.select(LOAD_ID).distinct().withColumn("path", F.lit(None).cast("string"))
        return self.append_tables({table: rows}, loads, run_id)

    @staticmethod
    def _overwrite_partitions(rows: DataFrame, path: str, by: list[str]) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def write_run(self, rows: DataFrame, name: str, run_id: str) -> None:
        """Write a run's rows (with ``load_id``) to dataset ``name``, replacing that run's earlier copy."""
        self._overwrite_partitions(rows.withColumn(RUN_ID, F.lit(run_id)), self.path(name), [RUN_ID])

    def read_runs(self, name: str, schema: T.StructType) -> DataFrame:
        """A per-run dataset, without the loads that later runs replaced whole."""
        full = T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType()), T.StructField(RUN_ID, T.StringType())])
        # These datasets aren't folded, so they go by the runs as they were.
        runs = self._read(self.path("loads"), _LOADS_SCHEMA)
        return self._committed(self._read(self.path(name), full), runs).join(self._replaced_loads(runs), [LOAD_ID, RUN_ID], "left_anti")

    def _folds(self) -> DataFrame | None:
        """Which run each folded run went into; None if nothing has been folded."""
        try:
            return self.spark.read.schema(_FOLDS_SCHEMA).parquet(self.path("folds"))
        except AnalysisException:
            return None

    def loads(self) -> DataFrame:
        """(load_id, path, lines, committed_seq, run_id) for every load every run wrote; a fold stands for the runs in it."""
        folds = self._folds()
        runs = self._read(self.path("loads"), _LOADS_SCHEMA)
        if folds is None:
            return runs
        into = folds.select(F.col("into_run").alias(RUN_ID)).distinct()
        folded = self._read(self.path("folded_loads"), _LOADS_SCHEMA).join(into, RUN_ID, "left_semi")
        return runs.unionByName(folded).join(folds, RUN_ID, "left_anti")

    def current_loads(self) -> DataFrame:
        """The runs' records of every load that still has lines of theirs; parts of a load have one each."""
        runs = self.loads()
        return runs.join(self._replaced_loads(runs), [LOAD_ID, RUN_ID], "left_anti")

    def replaces_loads(self, *run_ids: str) -> bool:
        """Whether any of these runs wrote loads that another run has written too."""
        own = F.col(RUN_ID).isin(*run_ids)
        several = self.loads().groupBy(LOAD_ID).agg(F.max(own).alias("own"), (F.min(RUN_ID) < F.max(RUN_ID)).alias("several"))
        return not several.where("own AND several").isEmpty()

    @staticmethod
    def _committed(rows: DataFrame, runs: DataFrame) -> DataFrame:
        return rows.join(runs.select(RUN_ID).distinct(), RUN_ID, "left_semi")

    def _rewritten_lines(self, runs: DataFrame) -> DataFrame:
        """Every run's copy of the lines of loads that several runs wrote: load_id, line (-1: not
        numbered), run_id and whether it is the ``newest`` copy."""
        runs = runs.select(LOAD_ID, RUN_ID, "committed_seq")
        several = runs.groupBy(LOAD_ID).agg((F.min(RUN_ID) < F.max(RUN_ID)).alias("several")).where("several").select(LOAD_ID)
        if several.isEmpty():
            return F.broadcast(self.spark.createDataFrame([], f"{LOAD_ID} STRING, line BIGINT, {RUN_ID} STRING, newest BOOLEAN"))
        copies = self._read(self.history_path, HISTORY_SCHEMA).select(LOAD_ID, RUN_ID, F.coalesce(LINE, F.lit(-1)).alias("line"))
        copies = copies.join(runs.join(several, LOAD_ID, "left_semi"), [LOAD_ID, RUN_ID]).distinct()
        newest = copies.groupBy(LOAD_ID, "line").agg(F.max(F.struct("committed_seq", RUN_ID)).alias("last"))
        return copies.join(newest, [LOAD_ID, "line"]).select(LOAD_ID, "line", RUN_ID, (F.col(RUN_ID) == F.col("last")[RUN_ID]).alias("newest"))

    def _replaced_loads(self, runs: DataFrame) -> DataFrame:
        """(load_id, run_id) of loads of which a run has no newest line any more."""
        return self._rewritten_lines(runs).groupBy(LOAD_ID, RUN_ID).agg(F.max("newest").alias("any")).where("NOT any").select(LOAD_ID, RUN_ID)

    def _newest_copies(self, runs: DataFrame) -> DataFrame:
        """The history rows of these runs, without lines that a later one of them wrote again.

        ``runs`` is listed before history is, so a fold in between hides nothing.
        """
        rows = self._read(self.history_path, HISTORY_SCHEMA)
        gone = self._rewritten_lines(runs).where("NOT newest").select(F.col(LOAD_ID).alias("l"), F.col("line").alias("n"), F.col(RUN_ID).alias("r"))
        same = (F.col(LOAD_ID) == F.col("l")) & (F.coalesce(LINE, F.lit(-1)) == F.col("n")) & (F.col(RUN_ID) == F.col("r"))
        return self._committed(rows, runs).join(gone, same, "left_anti")

    def _history(self) -> DataFrame:
        """All history rows that are their load's newest copy."""
        runs = self.loads()
        rows = self._newest_copies(runs)
        if self._folds() is None:
            return rows
        named = runs.select(RUN_ID).distinct().limit(_MOST_NAMED_RUNS + 1).collect()
        return rows.where(F.col(RUN_ID).isin([r[0] for r in named])) if len(named) <= _MOST_NAMED_RUNS else rows

    def fold_history(self, before: dt.datetime) -> str | None:
        """Fold all runs committed before a time into one, without replaced lines; returns its id, or None if that
        would change nothing.

        ``before`` should lie so far back that no load of that time is still running.  Later replays of a
        folded load replace its lines as ever.  Readers switch with one append, after everything is
        written, so they see the old runs or the new one.  Only one fold may run at a time.
        """
        old = self.loads().groupBy(RUN_ID).agg(F.max("committed_seq").alias("seq")).where(F.col("seq") < int(before.timestamp() * 1e9)).select(RUN_ID)
        if len(old.head(2)) < 2:
            return None
        # Which runs go in is written first, as runs may be added while this works.
        folded = self.stage(self.loads().join(old, RUN_ID, "left_semi"), "fold")
        fold = new_run_id("fold")
        rows = self._newest_copies(folded).withColumn(RUN_ID, F.lit(fold)).select(*HISTORY_SCHEMA.fieldNames())
        # Many small files of old runs become few.
        self._overwrite_partitions(rows.hint("rebalance"), self.history_path, [RUN_ID])
        lines = self._read(self.history_path, HISTORY_SCHEMA).where(F.col(RUN_ID) == fold).groupBy(LOAD_ID).agg(F.count(LINE).alias("n"))
        index = folded.groupBy(LOAD_ID).agg(F.any_value("path", True).alias("path"), F.max("lines").alias("some"), F.max("committed_seq").alias("committed_seq"))
        index = index.join(lines, LOAD_ID, "left").select(LOAD_ID, "path", F.when(F.col("some").isNotNull(), F.coalesce("n", F.lit(0))).alias("lines"), "committed_seq", F.lit(fold).alias(RUN_ID))
        self._overwrite_partitions(index, self.path("folded_loads"), [RUN_ID])
        folded.select(RUN_ID).distinct().withColumn("into_run", F.lit(fold)).coalesce(1).write.mode("append").parquet(self.path("folds"))
        return fold

    def history_counts(self, run_id: str | None = None) -> DataFrame:
        """Rows per (load_id, table_name), for one run or for the current history.

        Sizes are taken from one nested field per table, so counting reads
        little more than the array lengths.
        """
        rows = self._history() if run_id is None else self._read(self.history_path, HISTORY_SCHEMA).where(F.col(RUN_ID) == run_id)
        sizes = F.array(
            *[
                F.struct(F.lit(t).alias(TABLE_NAME), size_of(F.col(t)[row_type(t).fields[0].name]).alias("n"))
                for t in HISTORY_COLUMNS
            ]
        )
        per_row = rows.select(LOAD_ID, F.inline(sizes))
        return per_row.groupBy(LOAD_ID, TABLE_NAME).agg(F.sum("n").alias("rows")).where(F.col("rows") > 0)

    def read_history(self, table: str, *, with_load_id: bool = False, with_source_path: bool = False) -> DataFrame:
        """Rows appended to ``table`` (or the quarantine), with its own columns.

        ``with_load_id`` adds the load each row came from; ``with_source_path``
        adds the path of the landed file, as ``source_path``.
        """
        return self._table_rows(self._history(), table, with_load_id, with_source_path)

    def read_run(self, table: str, *run_ids: str) -> DataFrame:
        """The rows that some runs appended to ``table``; reads their partitions only."""
        return self._table_rows(self._read(self.history_path, HISTORY_SCHEMA).where(F.col(RUN_ID).isin(*run_ids)), table)

    @staticmethod
    def _table_rows(history: DataFrame, table: str, with_load_id: bool = False, with_source_path: bool = False) -> DataFrame:
        exploded = history.select(
            LOAD_ID, F.col("path").alias("source_path"), "updated_at", F.explode(F.col(table)).alias("_row")
        )
        columns = [
            F.col("updated_at") if (table != BAD_LINES and c == "updated_at") else F.col(f"_row.{c}").alias(c)
            for c in HISTORY_SCHEMAS[table].fieldNames()
        ]
        extra = ([LOAD_ID] if with_load_id else []) + (["source_path"] if with_source_path else [])
        return exploded.select(*columns, *extra)

    # current snapshots ------------------------------------------------------
    def publish_current(self, rows: DataFrame, table: str) -> str:
        """Write a new snapshot of ``table`` and make it current once committed."""
        return self.publish_currents({table: rows})[table]

    def publish_currents(self, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = (), merged: tuple[str, ...] | None = None) -> dict[str, str]:
        """Write new snapshots of several tables, then make them current together.

        ``merged`` names the runs that the snapshots hold; ``merged_runs`` gives them back.

        Each snapshot is an ordinary parquet write; one append to the manifest,
        after all of them have committed, switches readers over.
        """
        snapshots = {
            table: f"{self.root}/current/{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" for table in tables
        }
        # Independent writes go to the cluster as concurrent jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for done in [pool.submit(rows.write.partitionBy(*partition_by).parquet, snapshots[table]) for table, rows in tables.items()]:
                done.result()
        seq = time.time_ns()
        marker = self.spark.createDataFrame([(t, path, seq, merged) for t, path in snapshots.items()], _MANIFEST_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self.path("_manifest"))
        return snapshots

    def read_snapshot(self, table: str, snapshot: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table].schema).parquet(snapshot)

    def _newest_entry(self, table: str, column: str):
        try:
            manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.path("_manifest"))
        except AnalysisException:
            return None
        return manifest.where(F.col("table_name") == table).agg(F.max_by(column, "committed_seq")).first()[0]

    def current_snapshot(self, table: str) -> str | None:
        return self._newest_entry(table, "snapshot")

    def merged_runs(self, table: str) -> set[str] | None:
        """The runs whose rows the current ``table`` holds; None if that isn't known, or there is no such table yet."""
        found = self._newest_entry(table, "merged")
        return None if found is None else set(found)

    def read_current(self, table: str) -> DataFrame:
        snapshot = self.current_snapshot(table)
        if snapshot is None:
            return self.spark.createDataFrame([], TABLES[table].schema)
        return self.spark.read.schema(TABLES[table].schema).parquet(snapshot)

    # staging ------------------------------------------------------------------
    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` once to a staging table and read it back, cutting lineage.

        Later jobs read the staged columns they need instead of recomputing
        (and re-parsing) the input; losing an executor loses no staged data.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)
