"""Removing lines that are nearly the same as an earlier line of the corpus.

An exact set-similarity join over the words of each line:

- words are ordered by how rare they are in the corpus;
- if two sets overlap enough, they share one of their few rarest words
  (prefix filter), so lines are joined on these only;
- pairs whose sizes, word positions or parity bitmaps rule out the overlap are
  dropped within the join;
- for the others the overlap of the full sets is verified.

Lines with equal word sets collapse before the join, so a line that half of all
documents share joins once.  Large groups of nearly equal lines don't make all
their pairs either: each line is first compared with the earliest that shares a
sketch of its rare words, and a line that goes already isn't compared with earlier
ones again.  A line goes if any earlier line is similar, whether or not that line
itself goes; the first of a group so always stays.

Rarity comes from counts of hashed words in a table of fixed size, which is
broadcast.  Any fixed order gives the same result; rare words first give few pairs.

Results in odd cases: lines without words always stay, as do null and empty
texts; a null id ranks first; rows with the same id and text are one document
and keep the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table

SIMILAR_PERCENT = 80
SKETCHES = 3
# Words are joined in so many parts, one after the other, so that only one part's rows are on disk.
WORD_PARTS = 3
_BUCKET_BITS = 20
_LINE = T.StructType(
    [
        T.StructField("line", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("bits_a", T.LongType()),
        T.StructField("bits_b", T.LongType()),
        T.StructField("prefix", T.ArrayType(T.LongType())),
    ]
)


def _hashed_words(texts: words.Texts) -> tuple[words.Spans, np.ndarray]:
    found = words.words_of(texts)
    return found, words.Hasher(texts.data, words.LOWER_VALUES)(found.start, found.end)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for batch in batches:
        for piece in words.slices(batch.column("text")):
            _, hashes = _hashed_words(words.as_texts(piece))
            counts += np.bincount((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """For each of a million buckets of words, the magnitude of their count in all texts (one byte each)."""
    counts = docs.select("text").mapInArrow(_count_words, "bucket int, n long").groupBy("bucket").agg(F.log2(F.sum("n") + 1) * 8)
    rarity = np.zeros(1 << _BUCKET_BITS, np.uint8)
    table = written_table(counts.toDF("bucket", "rank").select("bucket", F.least("rank", F.lit(255)).cast("int").alias("rank"))).toArrow()
    rarity[table.column("bucket").to_numpy()] = table.column("rank").to_numpy()
    return rarity


def _sorted_by_line(line: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``line`` and ``key``, sorted by line and then key; two plain sorts are faster than one of pairs."""
    by_key = np.argsort(key)
    places = np.sort(line[by_key] << 32 | np.arange(len(line)))
    return places >> 32, key[by_key[places & 0xFFFFFFFF]]


def _line_rows(piece: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """How many worded lines each text has, and their columns."""
    texts = words.as_texts(piece)
    found, hashes = _hashed_words(texts)
    lines = words.lines_of(texts)
    line = np.searchsorted(lines.start, found.start, side="right") - 1
    rank = rarity[(hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
    key = (rank << np.uint64(56)) | (hashes >> np.uint64(8))
    line, key = _sorted_by_line(line, key)
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (key[1:] != key[:-1])
    line, key = line[new], key[new]
    some, start, size = np.unique(line, return_index=True, return_counts=True)
    spread = words.mix(key)
    if len(some):
        sums = [np.add.reduceat(x, start) for x in (spread, words.mix(spread))]
        bit = np.uint64(1) << (spread & np.uint64(63))
        half = (spread & np.uint64(64)) == 0
        sums += [np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), start) for side in (half, ~half)]
    else:
        sums = [np.zeros(0, np.uint64)] * 4
    # Two similar sets share one of their first size - ceil(share * size) + 1 words.
    length = size + (-size * SIMILAR_PERCENT) // 100 + 1
    within = np.arange(len(line)) - np.repeat(start, size)
    prefix = words.lists(length, pa.array(key[within < np.repeat(length, size)].view(np.int64)))
    first_line = np.searchsorted(lines.text, lines.text[some])
    columns = [pa.array((some - first_line).astype(np.int32)), pa.array(size.astype(np.int32))]
    columns += [pa.array(x.view(np.int64)) for x in sums]
    return np.bincount(lines.text[some], minlength=len(piece)), [*columns, prefix]


def _line_sets(rarity):
    """A function from a text column to its worded lines; ``rarity`` is broadcast."""

    @F.arrow_udf(T.ArrayType(_LINE))
    def line_sets(text: pa.Array) -> pa.Array:
        parts = []
        for piece in words.slices(text):
            counts, columns = _line_rows(piece, rarity.value)
            parts.append(words.lists(counts, pa.StructArray.from_arrays(columns, _LINE.names)))
        return pa.concat_arrays(parts)

    return line_sets


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the word sets of two lines overlap enough."""
    out = [np.zeros(0, bool)]
    start = 0
    for piece in words.slices(a):
        count = len(piece)
        salt = words.mix(np.arange(count, dtype=np.uint64) + np.uint64(1))
        sides = []
        for side in (piece, b.slice(start, count)):
            found, hashes = _hashed_words(words.as_texts(side))
            _, later = words.repeated(hashes ^ salt[found.text])
            sides.append((found.text[~later], hashes[~later]))
        start += count
        text = np.concatenate([t for t, _ in sides])
        _, later = words.repeated(np.concatenate([h for _, h in sides]) ^ salt[text])
        common = np.bincount(text[later], minlength=count)
        out.append((common > 0) & (100 * common >= SIMILAR_PERCENT * (np.bincount(text, minlength=count) - common)))
    return pa.array(np.concatenate(out))


def _may_be_similar(x: str, y: str) -> Column:
    """The length, position and bitmap filters for sets that share the word at ``at``."""
    size = F.col(f"{x}.size") + F.col(f"{y}.size")
    needed = size * SIMILAR_PERCENT  # common * (100 + percent) >= percent * (both sizes)
    after = F.least(F.col(f"{x}.size") - F.col(f"{x}.at"), F.col(f"{y}.size") - F.col(f"{y}.at"))
    most = after + F.least(F.col(f"{x}.at"), F.col(f"{y}.at"))
    # A bit that differs stands for a word that only one of the sets has.
    different = sum(F.bit_count(F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}"))) for bits in ("bits_a", "bits_b"))
    lengths = 100 * F.least(f"{x}.size", f"{y}.size") >= SIMILAR_PERCENT * F.greatest(f"{x}.size", f"{y}.size")
    return lengths & (most * (100 + SIMILAR_PERCENT) >= needed) & ((size - different) * (100 + SIMILAR_PERCENT) >= 2 * needed)


def _texts_of_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_a`` and ``text`` of the wanted lines (``set_a``, ``first``: place of a line)."""
    by_doc = wanted.select("set_a", "first.*").groupBy("id", "mark").agg(F.collect_list(F.struct("line", "set_a")).alias("lines"))
    rows = docs.select(F.col("doc_id"), F.xxhash64("text").alias("own"), "text").join(by_doc, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("mark")))
    # The one-element array makes Spark split each text once, not once per line.
    cut = F.transform(F.array(F.split("text", "\n")), lambda all_lines: F.transform("lines", lambda l: F.struct(l["set_a"].alias("set_a"), all_lines[l["line"]].alias("text"))))
    return rows.select(F.explode(cut[0]).alias("l")).select("l.*").dropDuplicates(["set_a"])


def _lowest_hash(prefix: str, seed: int) -> Column:
    """One word of the prefix, chosen at random by the seed but alike for all lines."""
    return F.array_min(F.transform(prefix, lambda w: F.xxhash64(w, F.lit(seed))))


def _sketch_keys(prefix: str) -> Column:
    """Keys of which two very similar lines most likely share one, each made of two random words of the prefix."""
    lowest = [_lowest_hash(prefix, seed) for seed in range(2 * SKETCHES)]
    return F.array(*[F.xxhash64(F.lit(k), lowest[2 * k], lowest[2 * k + 1]) for k in range(SKETCHES)])


def _later_of_similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set_a`` and ``first`` of the later one of each pair (``a``, ``b``) of similar classes."""
    ends = pairs.select(F.col("a").alias("set_a")).union(pairs.select("b")).distinct()
    wanted = written_table(classes.select("set_a", "first").join(ends, "set_a"))
    texts = written_table(_texts_of_lines(docs, wanted).join(wanted, "set_a"))
    side = lambda c: texts.select(F.col("set_a").alias(c), F.col("text").alias(f"text_{c}"), F.col("first").alias(f"first_{c}"))
    alike = pairs.join(side("a"), "a").join(side("b"), "b").where(similar("text_a", "text_b"))
    later = F.greatest(*[F.struct(F.col(f"first_{c}").alias("first"), F.col(c).alias("set_a")) for c in "ab"])
    return written_table(alike.select(later.alias("p")).select("p.set_a", "p.first").distinct())


def _like_earliest(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes similar to the earliest one that shares a sketch key with them."""
    facts = ["set_a", "size", "bits_a", "bits_b"]
    keys = classes.select("set_a", "first", F.explode(_sketch_keys("prefix")).alias("key"))
    earliest = keys.groupBy("key").agg(F.min(F.struct("first", "set_a")).alias("e"), F.count("*").alias("n")).where("n > 1")
    shared = written_table(earliest.select("key", F.col("e.set_a").alias("b")))
    pairs = keys.join(shared, "key").where("set_a <> b").select(F.col("set_a").alias("a"), "b").distinct()
    x, y = classes.select(*facts, F.lit(0).alias("at")).alias("x"), classes.select(*facts, F.lit(0).alias("at")).alias("y")
    near = pairs.join(x, F.col("a") == F.col("x.set_a")).join(y, (F.col("b") == F.col("y.set_a")) & _may_be_similar("x", "y"))
    return _later_of_similar(docs, classes, written_table(near.select("a", "b")))


def _pairs_sharing_words(classes: DataFrame, gone: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of classes that may be similar, unless the later one is ``gone`` anyway."""
    facts = ["set_a", "size", "bits_a", "bits_b"]
    marked = classes.join(gone.select("set_a", F.lit(True).alias("gone")), "set_a", "left")
    known = written_table(marked.select(*facts, F.col("first.id").alias("id"), F.col("gone").isNotNull().alias("gone"), "prefix"))
    entries = known.select(*facts, "id", "gone", F.posexplode("prefix").alias("at", "word"))
    found = []
    for part in range(WORD_PARTS):
        some = entries.where(F.pmod("word", F.lit(WORD_PARTS)) == part)
        # The larger set shares one of its prefix words with even fewer words of the smaller one.
        larger, smaller = some.alias("x"), some.where(F.col("at") * (100 + SIMILAR_PERCENT) <= F.col("size") * (100 - SIMILAR_PERCENT)).alias("y")
        ordered = F.struct("x.size", "x.set_a") > F.struct("y.size", "y.set_a")
        later_gone = F.when(F.col("x.id") < F.col("y.id"), F.col("y.gone")).when(F.col("x.id") > F.col("y.id"), F.col("x.gone")).otherwise(F.col("x.gone") & F.col("y.gone"))
        near = larger.join(smaller, (F.col("x.word") == F.col("y.word")) & ordered & ~later_gone & _may_be_similar("x", "y"))
        found.append(written_table(near.select(F.col("x.set_a").alias("a"), F.col("y.set_a").alias("b")).distinct()))
    return written_table(reduce(DataFrame.union, found).distinct())


def similar_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``mark`` (hash of the text) and ``removed`` (sorted line numbers from 0) of documents that lose lines."""
    spark = docs.sparkSession
    line_sets = _line_sets(spark.sparkContext.broadcast(word_rarity(docs)))
    lines = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), F.explode(line_sets("text")).alias("l")).select("id", "mark", "l.*")
    place = F.struct("id", "mark", "line")
    facts = [F.first(c).alias(c) for c in ("size", "bits_a", "bits_b", "prefix")]
    classes = written_table(lines.groupBy("set_a", "set_b").agg(F.min(place).alias("first"), F.count("*").alias("n"), *facts))

    gone = _like_earliest(docs, classes)
    pairs = _pairs_sharing_words(classes, gone)
    removed = gone.union(_later_of_similar(docs, classes, pairs)).select("first.*").distinct()

    often = classes.where("n > 1").select("set_a", "set_b", "first")
    copies = lines.select("id", "mark", "line", "set_a", "set_b").join(often, ["set_a", "set_b"]).where(~place.eqNullSafe(F.col("first"))).select("id", "mark", "line")
    return copies.union(removed).groupBy("id", "mark").agg(F.array_sort(F.collect_set("line")).alias("removed"))


@F.arrow_udf(T.StringType())
def without_lines(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers (null: none)."""
    out = []
    for value, cut in zip(text.to_pylist(), removed.to_pylist(), strict=True):
        if value is not None and cut:
            gone = set(cut)
            value = "\n".join(line for k, line in enumerate(value.split("\n")) if k not in gone)
        out.append(value)
    return pa.array(out, pa.string())


def remove_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and shorter texts; documents that lose every word go."""
    found = similar_lines(docs).withColumnsRenamed({"id": "_id", "mark": "_mark", "removed": "_removed"})
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_mark"])
    left = docs.join(found, same, "left").withColumn("text", without_lines("text", "_removed"))
    return left.where(F.col("_removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines every document loses, as numbers from 0."""
    docs = read_table(spark, tables_dir, "documents")
    found = similar_lines(docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("own"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["own"] == found["mark"]), "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return joined.select("doc_id", F.size(removed).alias("n_removed"), removed.alias("removed"))
