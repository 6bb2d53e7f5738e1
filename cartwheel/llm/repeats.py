"""Removing long passages that repeat anywhere in the corpus, by digests of phrases.

Each line is cut into phrases.  A phrase is normalised (lower case, single spaces)
and digested; of all phrases with one digest the earliest stays, by document id and
position.  Of the others, runs of ``LEAST_WORDS`` words or more go: a whole repeated
line, several lines, or part of one.  Shorter repeats, such as a common phrase or a
license line, stay.  Where a phrase ends depends on the words just before only, so
a passage has the same phrases in any text, except for its first and last one.

Digests that hold a large part of all phrases are joined by broadcast, so no task
gets all rows of one.

Results in odd cases: null and empty texts stay as they are; a null id ranks first.
Rows with the same id and text are one document, so they lose the same passages.  A
text without punctuation has one phrase per line, however long it is, and loses whole
lines only.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table

LEAST_WORDS = 35
# A digest is hot if it holds at least this part of all phrases, so there are at most 10,000 hot ones.
HOT_PART = 10_000
# A phrase ends with its line, or with a mark after three words without one; text full of marks isn't cut into words.
PHRASE_END = re.compile(r"\n|(?<!\S)(?:\S++(?<![.!?,;:|])[^\S\n]++){3}\S++(?<=[.!?,;:|])(?=\s)")

_PHRASES = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("words", T.IntegerType()),
            T.StructField("digest", T.BinaryType()),
        ]
    )
)


def phrases_of(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start and end (in characters), number of words, and digest of every phrase that has a word."""
    out, at = [], 0
    for end in [*(m.end() for m in PHRASE_END.finditer(text)), len(text)]:
        phrase = text[at:end]
        if words := phrase.lower().split():
            start = at + len(phrase) - len(phrase.lstrip())
            out.append((start, start + len(phrase.strip()), len(words), hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()))
        at = end
    return out


@F.arrow_udf(_PHRASES)
def phrase_digests(text: pa.Array) -> pa.Array:
    """The phrases of each text."""
    offsets, found = [0], []
    for value in text:
        found += phrases_of(value.as_py() or "")
        offsets.append(len(found))
    columns = zip(*found, strict=True) if found else [[]] * 4
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["start", "end", "words", "digest"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


@F.arrow_udf(T.StringType())
def without_spans(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without the characters between ``starts`` and ``ends``, which are in order (null: none)."""
    out = []
    for value, begin, end in zip(text, starts, ends, strict=True):
        value = value.as_py()
        if value is not None and begin.is_valid:
            value = "".join(value[a:b] for a, b in zip([0, *end.as_py()], [*begin.as_py(), len(value)], strict=True))
        out.append(value)
    return pa.array(out, pa.string())


def later_phrases(docs: DataFrame) -> DataFrame:
    """``id``, ``mark`` (hash of the text), ``at`` (number in the text), ``start``, ``end``, ``words``
    and ``first_id`` of every phrase that an earlier place has already."""
    identity = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark")]
    phrases = written_table(docs.select(*identity, F.posexplode(phrase_digests("text")).alias("at", "p")).select("id", "mark", "at", "p.*"))
    place = F.struct("id", "mark", "at")
    repeated = written_table(phrases.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    hot = repeated.where(F.col("n") * HOT_PART >= phrases.count()).select("digest", F.col("first").alias("hot_first"))
    marked = phrases.join(F.broadcast(hot), "digest", "left")
    common = marked.where("hot_first IS NOT NULL").withColumnRenamed("hot_first", "first")
    others = marked.where("hot_first IS NULL").drop("hot_first").join(repeated.select("digest", "first"), "digest")
    later = common.unionByName(others).where(~place.eqNullSafe(F.col("first")))
    return later.select("id", "mark", "at", "start", "end", "words", F.col("first.id").alias("first_id"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``id``, ``mark`` and ``removed`` for documents that lose passages: an array of ``start``, ``end``
    and ``first_id`` (the document that keeps the passage's first phrase)."""
    later = later_phrases(docs).dropDuplicates(["id", "mark", "at"])
    # Consecutive phrases differ from their rank by the same number.
    run = F.col("at") - F.row_number().over(Window.partitionBy("id", "mark").orderBy("at"))
    runs = later.withColumn("run", run).groupBy("id", "mark", "run")
    passages = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_id", "at").alias("first_id"), F.sum("words").alias("words"))
    removed = F.array_sort(F.collect_list(F.struct("start", "end", "first_id")))
    return passages.where(F.col("words") >= least_words).groupBy("id", "mark").agg(removed.alias("removed"))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``removed`` for every row of ``docs``."""
    found = repeated_passages(docs, least_words)
    rows = docs.select("doc_id", "text")
    same = rows["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(rows["text"]) == found["mark"])
    out = rows.join(found, same, "left").select("doc_id", "text", "removed")
    rest = without_spans("text", F.col("removed.start"), F.col("removed.end"))
    return out.select("doc_id", rest.alias("text"), F.coalesce("removed", F.array()).alias("removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long passages that earlier places in the corpus have already."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")
