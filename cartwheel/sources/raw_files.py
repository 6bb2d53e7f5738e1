"""Raw line-delimited files of any size, as landed lines.

Spark divides large files into splits, so no task reads a whole file.  A line's
number is its place within its split plus the lines of all earlier splits of the
file.  Places are counted as lines are read.  Only files large enough to be divided
are read once more, for the lines of their splits.  However a file is divided, its
lines keep their numbers, so loading it again replaces its rows instead of adding copies.

Lines end at a line feed, a carriage return or both together.  Blank lines count.
A byte-order mark at the start of a file isn't part of its first line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PLACE = {"_file": "file_path", "_split": "file_block_start", "_length": "file_block_length", "_size": "file_size", "modified_at": "file_modification_time"}
# Tasks list the subfolders of a folder with more than this many, each with all below it.  In folders
# by date these are days; Spark's default of 32 would start a job in every day for its hours or minutes.
_LISTED_BY_DRIVER = 12
_LISTING = "spark.sql.sources.parallelPartitionDiscovery"


def session_for_many_files(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that lists folders of many small files in few jobs and tasks.

    A stream lists files by the settings of its own session as long as it runs.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(f"{_LISTING}.threshold", _LISTED_BY_DRIVER)
    session.conf.set(f"{_LISTING}.parallelism", 4 * spark.sparkContext.defaultParallelism)
    return session


def _with_places(files: DataFrame) -> DataFrame:
    return files.select(F.col("value").alias("body"), *[F.col(f"_metadata.{field}").alias(name) for name, field in _PLACE.items()])


def _object_name(file: Column, root: str) -> Column:
    """The path below the landing folder; file paths come as URIs, where only ``+`` isn't escaped."""
    folder = "/" + root.split("://")[-1].removeprefix("file:").strip("/") + "/"
    plain = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.locate(folder, plain) + len(folder))


def _never_divided(spark: SparkSession) -> int:
    """Spark divides no file of up to so many bytes."""
    sizes = [re.match(r"(\d+)([bkmgtp]?)", spark.conf.get(f"spark.sql.files.{name}").lower()) for name in ("maxPartitionBytes", "openCostInBytes")]
    return min(int(m[1]) * 1024 ** "bkmgtp".index(m[2] or "b") for m in sizes)


def _count_places(batches):
    """Add each line's place in its split; the lines of a split follow each other."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    last, lines = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, split = batch["_file"], batch["_split"]
        same = pc.and_(pc.equal(file[1:], file[:-1]), pc.equal(split[1:], split[:-1])).to_numpy(zero_copy_only=False)
        start = np.append(0, np.flatnonzero(~same) + 1)
        size = np.diff(np.append(start, batch.num_rows))
        place = np.arange(1, batch.num_rows + 1) - np.repeat(start, size)
        if (file[0], split[0]) == last:
            place[: size[0]] += lines
        last, lines = (file[-1], split[-1]), int(place[-1])
        yield pa.record_batch([*batch.columns, pa.array(place)], [*batch.schema.names, "_place"])


def place_lines(rows: DataFrame, root: str) -> DataFrame:
    """Lines just read from the files below ``root``, with their ``path`` and their place in their split."""
    kinds = "body STRING, _file STRING, _split BIGINT, _length BIGINT, _size BIGINT, modified_at TIMESTAMP, _place BIGINT"
    return rows.mapInArrow(_count_places, kinds).withColumn("path", _object_name(F.col("_file"), root))


def number_lines(placed: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``path``, ``line_no``, ``modified_at`` and ``body`` of lines from ``place_lines``.

    The lines of divided files are counted in ``rows`` if given, else in ``placed``, which is then read twice.
    """
    divided = (placed if rows is None else rows).where(F.col("_length") < F.col("_size"))
    splits = divided.groupBy("_file", "_split").agg(F.count("*").alias("lines"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_file", "_split", F.sum("lines").over(earlier).alias("_before"))
    # One row per split of a large file.
    return placed.join(F.broadcast(before), ["_file", "_split"], "left").select(
        "path", (F.col("_place") + F.coalesce("_before", F.lit(0))).alias("line_no"), "modified_at", "body"
    )


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below the folder ``root``."""
    rows = _with_places(session_for_many_files(spark).read.option("recursiveFileLookup", "true").text(root))
    # Spark leaves files unopened that this test of their size rules out.
    return number_lines(place_lines(rows, root), rows.where(F.col("_size") > _never_divided(spark)))


def raw_line_stream(spark: SparkSession, root: str, *, files_per_batch: int | None = None) -> DataFrame:
    """The lines of files as they arrive below ``root``; each micro-batch holds whole files, for ``place_lines``."""
    reader = session_for_many_files(spark).readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_places(reader.text(root))
