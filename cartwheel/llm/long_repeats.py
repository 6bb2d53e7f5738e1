"""Removing every byte that lies in a long string occurring elsewhere in the corpus.

A string of ``LENGTH`` bytes is a repeat if it starts at two places, in one
document or two; all its copies go.  The result equals that of a suffix array of
the whole corpus, found by prefix doubling on a sample of its positions:

1. In every window of ``LENGTH`` bytes the ``GRAM`` bytes with the smallest hash
   are its anchor.  Equal windows have equal anchors, so it is enough to rank
   anchors, of which there is one per 185 bytes or so.
2. Spark ranks (anchor, text around it) by counting equal ones.  What is unique
   leaves.  If the text around an anchor is equal as far as all its windows
   reach, all of them are repeats; one such copy stays to witness for others.
3. For the rest, the windows are divided by where they hold the anchor, and the
   strings that the windows of each part have in common are ranked in turn.
   These grow from round to round up to ``LENGTH``, and the parts shrink to
   single windows.

Ranks are counts by hash, 128 bits wide wherever they decide that bytes go.

Results in odd cases: null, empty and short texts lose nothing; rows repeated
with the same id and text are repeats of each other; removed bytes may split a
character, so what is kept is binary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table

LENGTH = 400
GRAM = 32
# Windows hold their anchor at 0 to LENGTH - GRAM; parts of this many places are ranked in turn.
# Each width divides the one before, so that no window lies in two parts.
PLACES = LENGTH - GRAM + 1
WIDTHS = (48, 6, 1)

_OTHER_VALUES = words.mix(words.BYTE_VALUES + np.uint64(1))
_RANKED = [T.StructField("core", T.LongType()), T.StructField("around_a", T.LongType()), T.StructField("around_b", T.LongType())]
_ANCHOR = T.StructType([T.StructField("at", T.IntegerType()), *_RANKED])
_PART = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("low", T.IntegerType()), *_RANKED])


def _anchors(data: np.ndarray, offsets: np.ndarray, hasher: words.Hasher) -> np.ndarray:
    """Where the anchors of all windows begin."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    begin = np.arange(len(data) - GRAM + 1)
    least = (hasher(begin, begin + GRAM) & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)
    reach = 1
    while reach < PLACES:  # the least of ``reach`` places from each on
        step = min(reach, PLACES - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.zeros(len(least) + 1, np.int32)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= LENGTH:
            inside[start] += 1
            inside[end - LENGTH + 1] -= 1
    found = (least & np.uint64(0xFFFFFFFF))[np.cumsum(inside[:-1]) > 0].astype(np.int64)
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _ranked(hashers: list[words.Hasher], core: tuple, around: tuple, fits: np.ndarray) -> list[pa.Array]:
    """The hash of each core, and two of the text around it where that fits in its document."""
    start, end = np.where(fits, around[0], 0), np.where(fits, around[1], 0)
    return [pa.array(hashers[0](*core).view(np.int64))] + [pa.array(h(start, end).view(np.int64), mask=~fits) for h in hashers]


@F.arrow_udf(T.ArrayType(_ANCHOR))
def anchors(text: pa.Array) -> pa.Array:
    """Every anchor with hashes of itself and of the text that its windows can reach."""
    parts = []
    for piece in words.slices(text):
        data, offsets = words.as_texts(piece)
        hashers = [words.Hasher(data), words.Hasher(data, _OTHER_VALUES)]
        at = np.unique(_anchors(data, offsets, hashers[0]))
        owner = np.searchsorted(offsets, at, side="right") - 1
        around = (at - PLACES + 1, at + LENGTH)
        fits = (around[0] >= offsets[owner]) & (around[1] <= offsets[owner + 1])
        columns = [pa.array((at - offsets[owner]).astype(np.int32)), *_ranked(hashers, (at, at + GRAM), around, fits)]
        parts.append(words.lists(np.bincount(owner, minlength=len(piece)), pa.StructArray.from_arrays(columns, _ANCHOR.names)))
    return pa.concat_arrays(parts)


def _parts_of(width: int, whole: int):
    """A function from texts and their undecided parts of ``whole`` places, from ``low`` on, to parts of ``width``."""

    @F.arrow_udf(T.ArrayType(_PART))
    def parts(text: pa.Array, undecided: pa.Array) -> pa.Array:
        out, done = [], 0
        count = -(-whole // width)
        for piece in words.slices(text):
            data, offsets = words.as_texts(piece)
            hashers = [words.Hasher(data), words.Hasher(data, _OTHER_VALUES)]
            chosen = undecided.slice(done, len(piece))
            done += len(piece)
            spots = chosen.flatten()
            owner = np.repeat(np.arange(len(piece)), chosen.value_lengths().to_numpy() * count)
            place, first = (np.repeat(spots.field(c).to_numpy(), count).astype(np.int64) for c in ("at", "low"))
            begin = first + np.tile(np.arange(count) * width, len(spots))
            last = np.minimum(np.minimum(begin + width, first + whole), PLACES) - 1
            at = offsets[owner] + place
            core = (at - begin, at - last + LENGTH)
            some = (begin <= last) & (core[0] >= offsets[owner]) & (core[1] <= offsets[owner + 1])
            owner, place, begin, last, at = owner[some], place[some], begin[some], last[some], at[some]
            around = (at - last, at - begin + LENGTH)
            fits = (around[0] >= offsets[owner]) & (around[1] <= offsets[owner + 1])
            columns = [pa.array(place.astype(np.int32)), pa.array(begin.astype(np.int32)), *_ranked(hashers, (core[0][some], core[1][some]), around, fits)]
            out.append(words.lists(np.bincount(owner, minlength=len(piece)), pa.StructArray.from_arrays(columns, _PART.names)))
        return pa.concat_arrays(out)

    return parts


def _rank(rows: DataFrame, single: bool = False) -> DataFrame:
    """``rows`` whose core occurs more than once, with ``whole`` (all their windows are repeats)
    and ``open`` (some windows are undecided, or it is the witness for others).

    With ``single`` windows, the core is the window and its surroundings are the core.
    All is counted where a core's rows meet, so rows are shuffled once.
    """
    if single:
        alike = Window.partitionBy("around_a", "around_b", "low")
        often = rows.withColumn("n", F.count("*").over(alike)).where("n > 1")
        return often.select("id", "mark", "at", "low", F.lit(True).alias("whole"), F.lit(False).alias("open"))
    place, around = F.struct("id", "mark", "at"), F.struct("around_a", "around_b")
    core, alike = Window.partitionBy("core", "low"), Window.partitionBy("core", "low", "around_a", "around_b")
    common = rows.select("*", F.count("*").over(core).alias("n"), F.min(around).over(core).alias("x"), F.max(around).over(core).alias("y")).where("n > 1")
    found = common.select("*", F.count("*").over(alike).alias("copies"), F.min(place).over(alike).alias("witness"))
    whole = (F.col("copies") > 1) & F.col("around_a").isNotNull()
    mixed = ~F.col("x").eqNullSafe(F.col("y"))
    return found.select("id", "mark", "at", "low", whole.alias("whole"), (~whole | (mixed & (F.col("witness") == place))).alias("open"))


def _cover(ranked: DataFrame, width: int) -> DataFrame:
    """The bytes that the repeated windows of each part cover."""
    last = F.least(F.col("low") + width, F.lit(PLACES)) - 1
    return ranked.where("whole").select("id", "mark", (F.col("at") - last).alias("start"), (F.col("at") - F.col("low") + LENGTH).alias("end"))


def _same_text(texts: DataFrame, found: DataFrame) -> Column:
    return texts["doc_id"].eqNullSafe(found["id"]) & (texts["own"] == found["mark"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id``, ``mark`` (hash of the text) and ``spans`` (array of ``start``, ``end`` in bytes, which may overlap)."""
    identity = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark")]
    rows = docs.select(*identity, F.explode(anchors("text")).alias("a")).select("id", "mark", "a.*", F.lit(0).alias("low"))
    ranked = written_table(_rank(rows))
    covered = _cover(ranked, PLACES)

    texts = docs.select("doc_id", F.xxhash64("text").alias("own"), "text")
    # Only these documents are needed again; as a table their number is known, so that few are sent to all texts.
    concerned = written_table(ranked.where("open").select("id", "mark").distinct())
    texts = written_table(texts.join(concerned, _same_text(texts, concerned)).select("doc_id", "own", "text"))
    whole = PLACES
    for width in WIDTHS:
        undecided = ranked.where("open").groupBy("id", "mark").agg(F.collect_set(F.struct("at", "low")).alias("undecided"))
        beside = texts.join(undecided, _same_text(texts, undecided))
        divided = beside.select("id", "mark", F.explode(_parts_of(width, whole)("text", "undecided")).alias("p")).select("id", "mark", "p.*")
        ranked = written_table(_rank(divided, single=width == 1))
        covered = covered.union(_cover(ranked, width))
        whole = width
    return covered.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.ArrayType(T.IntegerType())))])


@F.arrow_udf(_KEPT)
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside the spans, and the maximal removed runs as [start, end]."""
    kept, removed = [], []
    for value, cut in zip(text, spans, strict=True):
        data, runs = (value.as_py() or "").encode(), []
        for start, end in sorted((s["start"], s["end"]) for s in cut.as_py() or []):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(end, runs[-1][1])
            else:
                runs.append([start, end])
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append(runs)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.list_(pa.int32())))], _KEPT.names)


def remove_long_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` (runs of bytes) for every row of ``docs``."""
    found = repeated_spans(docs)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("own"))
    joined = texts.join(found, _same_text(texts, found), "left")
    cut = joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), without_spans("text", "spans").alias("k"))
    return cut.select("doc_id", "n_bytes", "k.kept", "k.removed")


def documents_without_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to long repeats, and a digest of what it keeps."""
    found = remove_long_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
