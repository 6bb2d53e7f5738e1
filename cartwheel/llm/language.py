"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting, scoring and prediction use the whole text.  The n-grams of a text are
hashed into a fixed number of buckets; a language is its bucket counts.  Tasks
count within themselves first, so training shuffles at most one row per task,
language and bucket.  The model is a matrix of languages by buckets, whose size
doesn't depend on the corpus, and is broadcast for scoring.

Results in odd cases: a null text, or one without any letter, is ``und``
(undetermined) with score 0, as is every text when nothing could be learned.
Rows without a language teach nothing.  Equal scores go to the first language
in alphabetical order; repeated rows are judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.sources.landing import read_table

UNDETERMINED = "und"
BUCKET_BITS = 15
GRAM_SIZES = (2, 3)
# A corpus with more language values than this has a wrong column; the model's size is bounded by it.
MAX_LANGUAGES = 1000


class Model(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray  # by language
    log_probability: np.ndarray  # languages by buckets


def _grams(texts: words.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of every n-gram, one n at a time; ASCII letters count in lower case."""
    data, offsets = texts
    hasher = words.Hasher(data, words.LOWER_VALUES)
    lead = (data & 0xC0) != 0x80
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), words.per_text(lead, offsets))
    at = np.append(np.flatnonzero(lead), len(data))
    for n in GRAM_SIZES:
        inside = owner[: 1 - n] == owner[n - 1 :]
        found = hasher(at[:-n], at[n:]) >> np.uint64(64 - BUCKET_BITS) if len(owner) >= n else np.zeros(0, np.uint64)
        yield owner[: 1 - n][inside], found[inside].astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        start = 0
        for piece in words.slices(batch.column("text")):
            of = np.array(batch.column("lang").slice(start, len(piece)).to_pylist(), object)
            start += len(piece)
            for owner, bucket in _grams(words.as_texts(piece)):
                for language in set(of):
                    counts[language] += np.bincount(bucket[(of == language)[owner]], minlength=1 << BUCKET_BITS)
    for language, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used])], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> Model:
    """Learn from all rows of ``labelled`` (``text``, ``lang``)."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = known.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = sums.limit((MAX_LANGUAGES << BUCKET_BITS) + 1).toArrow()
    names = rows.column("lang").unique().to_pylist()
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column lang")
    languages = sorted(names)
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    index = {name: i for i, name in enumerate(languages)}
    for batch in rows.to_batches():
        counts[[index[x] for x in batch.column("lang").to_pylist()], batch.column("bucket").to_numpy()] = batch.column("n").to_numpy()
    totals = counts.sum(axis=1, keepdims=True)
    probability = (counts + 0.5) / (totals + 0.5 * counts.shape[1])
    prior = totals[:, 0] / max(1, totals.sum())
    return Model(languages, np.log(np.maximum(prior, 1e-12)), np.log(probability).astype(np.float32))


def _scores(texts: words.Texts, model: Model) -> np.ndarray:
    """The probability of every language for every text."""
    count = len(texts.offsets) - 1
    total = np.tile(model.log_prior, (count, 1))
    for owner, bucket in _grams(texts):
        for k, row in enumerate(model.log_probability):
            total[:, k] += np.bincount(owner, weights=row[bucket], minlength=count)
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def predictor(spark: SparkSession, model: Model):
    """A function from a text column to ``struct<lang, score>``."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(text: pa.Array) -> pa.Array:
        found, score = [], []
        for piece in words.slices(text):
            has_letter = [any(map(str.isalpha, x or "")) for x in piece.to_pylist()]
            if not sent.value.languages:
                has_letter = [False] * len(piece)
            p = _scores(words.as_texts(piece), sent.value) if any(has_letter) else np.zeros((len(piece), 1))
            best = p.argmax(axis=1)
            found += [sent.value.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has_letter, strict=True)]
            score += [float(row[k]) if ok else 0.0 for row, k, ok in zip(p, best, has_letter, strict=True)]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by checksum of their id, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    predict = predictor(spark, train(docs.where(~held_out(F.col("doc_id")))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
