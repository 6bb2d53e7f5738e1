"""Quality rules whose cutoffs carry a statistical guarantee.

Every text gets plain measures (words, symbols, repeated lines, repeated word
windows).  Fixed base rules reject hopeless texts.  Further rules compare a
ratio with a cutoff, and the cutoffs are learned: on documents labelled good or
bad, a cutoff is admissible only if an exact binomial bound shows that it
rejects at most the allowed share of good documents.  The bounds hold for all
strata and rules together (Bonferroni), and the cutoffs of one rule are tested
from lenient to strict until the first failure, which needs no further
correction.  Of the admissible cutoffs the one that removes most bad documents
per good one lost is used; a rule that catches no bad documents stays off.

Results in odd cases: a null text has no words and fails the base rules; a
stratum without labels, or with too few for a guarantee, has base rules only;
repeated rows are judged alike; a null stratum is a stratum of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.sources.landing import read_table
from cartwheel.warehouse import shared_folder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule rejects texts whose ratio lies above a cutoff; cutoffs go from lenient to strict.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}
CUTOFFS = {
    "symbols": [0.5 * 0.8**k for k in range(24)],
    "dup_lines": [0.9 - 0.05 * k for k in range(17)],
    "repeats": [0.5 - 0.02 * k for k in range(24)],
    "word_length": [20.0 - 0.5 * k for k in range(30)],
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _measured(column: pa.Array) -> list[np.ndarray]:
    texts = words.as_texts(column)
    data, offsets = texts
    count = len(offsets) - 1
    found, hasher = words.words_of(texts), words.Hasher(data)
    n_words = np.bincount(found.text, minlength=count)
    word_chars = words.per_text(~words.SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    n_symbols = words.per_text(_SYMBOLS[data], offsets)

    windows = words.window_hashes(hasher(found.start, found.end), 3)
    at = np.flatnonzero(found.text[: len(windows)] == found.text[2:]) if len(windows) else np.zeros(0, np.int64)
    salt = words.mix(np.arange(count, dtype=np.uint64) + np.uint64(1))
    often, _ = words.repeated(windows[at] ^ salt[found.text[at]])
    covered = np.zeros(len(found.text), bool)
    for k in range(3):
        covered[at[often] + k] = True

    lines = words.lines_of(texts)
    wordy = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    text, start, end = lines.text[wordy], lines.start[wordy], lines.end[wordy]
    _, later = words.repeated(hasher(start, end) ^ salt[text])
    return [
        n_words,
        word_chars,
        n_symbols,
        np.bincount(text, minlength=count),
        np.bincount(text[later], minlength=count),
        np.bincount(found.text[covered], minlength=count),
    ]


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure(text: pa.Array) -> pa.Array:
    """The measures of each text."""
    parts = [_measured(piece) for piece in words.slices(text)]
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], list(MEASURES))


# Spark copies deterministic functions into the filters on their result, and would measure each text twice.
measure = measure.asNondeterministic()


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _ratio(m: Column, rule: str) -> Column:
    part, whole = RATIOS[rule]
    return m[part] / F.greatest(m[whole], F.lit(1))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), from the incomplete beta function's continued fraction."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1.0, 1.0 - p  # P(X <= k) = I_{1-p}(n - k, k + 1)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _beta_fraction(b, a, 1 - x)
    return _beta_fraction(a, b, x)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function I_x(a, b) for x below its mean (Lentz's method)."""
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    value, c, d = 1.0, 1.0, 0.0
    for i in range(100_000):
        m = i // 2
        if i == 0:
            term = 1.0
        elif i % 2 == 0:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1 / (1 + term * d or tiny)
        c = 1 + term / c or tiny
        value *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return front * (value - 1)


def choose_cutoff(good: int, lost: list[int], caught: list[int], cutoffs: list[float], risk: float, error: float) -> float | None:
    """The admissible cutoff that gains most, or None.

    ``lost`` and ``caught``: good and bad documents above each cutoff.  A cutoff
    is admissible if, were its true false-rejection rate above ``risk``, so few
    losses among ``good`` documents had a chance of at most ``error``.
    """
    best, gain = None, 0
    for cutoff, bad_out, good_out in zip(cutoffs, caught, lost, strict=True):
        if binomial_tail(good_out, good, risk) > error:
            break
        if bad_out - 4 * good_out > gain:
            best, gain = cutoff, bad_out - 4 * good_out
    return best


def learn_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule (null: rule off).

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``m`` (measures).
    At most the share ``risk`` of a stratum's good documents is lost to all its
    rules together, with confidence 1 - ``error`` for all strata at once.
    """
    above = [
        F.count_if((F.col("good") == good) & (_ratio(F.col("m"), rule) > cutoff)).alias(f"{rule}_{good}_{k}")
        for rule in RATIOS
        for good in (True, False)
        for k, cutoff in enumerate(CUTOFFS[rule])
    ]
    shared_folder(labelled.sparkSession)
    counts = labelled.where(~base_failed(F.col("m"))).groupBy("stratum").agg(F.count_if("good").alias("n_good"), *above).checkpoint()
    share = error / max(1, counts.count() * len(RATIOS))

    def chooser(rule: str) -> Column:
        @F.udf(T.DoubleType())
        def choose(n_good, lost, caught):
            return choose_cutoff(n_good, lost, caught, CUTOFFS[rule], risk / len(RATIOS), share)

        lost, caught = (F.array(*[f"{rule}_{good}_{k}" for k in range(len(CUTOFFS[rule]))]) for good in (True, False))
        return choose("n_good", lost, caught).alias(rule)

    # Few rows that meet all documents: without the hint these would be shuffled and sorted by stratum.
    return F.broadcast(counts.select("stratum", F.struct(*[chooser(rule) for rule in RATIOS]).alias("cutoffs")))


def rejected(m: Column, cutoffs: Column) -> Column:
    """Whether any learned rule rejects the text; an absent cutoff rejects nothing."""
    out = F.lit(False)
    for rule in RATIOS:
        out = out | F.coalesce(_ratio(m, rule) > cutoffs[rule], F.lit(False))
    return out


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the measures ``m``, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    shared_folder(docs.sparkSession)
    measured = docs.select("doc_id", F.col(stratum).alias("stratum"), measure("text").alias("m")).checkpoint()
    cutoffs = learn_cutoffs(_labelled(measured, labels))
    found = measured.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    failed = base_failed(F.col("m"))
    return found.select("doc_id", "m", failed.alias("base_failed"), (~failed & ~rejected(F.col("m"), F.col("cutoffs"))).alias("kept"))


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return measured.join(known, "doc_id").select("stratum", "good", "m")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged.

    Texts are measured once for the labelled documents and once where they
    lie, so no text is shuffled.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    measured = docs.select("doc_id", F.col(stratum).alias("stratum"), measure("text").alias("m"))
    cutoffs = learn_cutoffs(measured.join(known, "doc_id").select("stratum", "good", "m"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measure("text").alias("m"))
    found = rows.join(cutoffs, F.col("row")[stratum].eqNullSafe(F.col("stratum")), "left")
    return found.where(~base_failed(F.col("m")) & ~rejected(F.col("m"), F.col("cutoffs"))).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned from ``labels``."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    shown = [m for m in MEASURES if m != "n_lines"]
    return judged.select("doc_id", *[F.col("m")[m].alias(m) for m in shown], "base_failed", "kept")
