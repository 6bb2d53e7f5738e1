"""How much the words of a corpus's sources differ from each other and from their language.

Terms are runs of ASCII letters and other non-ASCII characters, in lower case.
Each language keeps the terms that at least ``LEAST_DOCUMENTS`` of its documents
have.  A term's share in a source is smoothed, in billionths:
``p = 1 + floor(10**9 * (count + 1) / (N + V))``, where N counts the source's
kept terms with repeats and V the language's kept terms.  The divergence of p
from q is ``floor((p - q)**2 / q)`` a term.  Everything is exact whole numbers.

1. Inside each task, Arrow's compute functions cut texts into terms and count
   them per language and source, so only partial counts are shuffled.
2. Merged counts become one row per term with its count in every source.
3. Tasks read these rows as columns, a block of terms at a time, and add up the
   divergences of all pairs of sources of a language.

A language's sources are all compared with each other in the result, so their
totals (one number each) are few enough to be sent to every task.

Results in odd cases: null texts, languages and sources count as empty ones; a
source without kept terms has the least share of every term; a language without
kept terms has divergences of 0; repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import words
from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
_TEXT_BYTES = 1 << 22
_MERGED_ROWS = 1 << 19
_BLOCK_NUMBERS = 1 << 20
_KEYS = ["lang", "source", "term"]

# Counting ---------------------------------------------------------------------------


def _term_counts(rows: pa.RecordBatch) -> pa.Table:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``docs`` of a few texts."""
    found = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), BETWEEN_TERMS)
    term = pc.list_flatten(found).dictionary_encode()
    each = pa.table({"doc": pc.list_parent_indices(found), "code": term.indices})
    per_doc = each.group_by(["doc", "code"]).aggregate([([], "count_all")])
    # Languages and sources as numbers, too: whole numbers group faster than texts.
    lang, source = (rows.column(c).dictionary_encode() for c in _KEYS[:2])
    doc = per_doc["doc"]
    coded = pa.table({"lang": lang.indices.take(doc), "source": source.indices.take(doc), "term": per_doc["code"], "n": per_doc["count_all"]})
    sums = coded.group_by(_KEYS).aggregate([("n", "sum"), ("n", "count")])
    columns = [names.dictionary.take(sums[c].combine_chunks()) for c, names in zip(_KEYS, (lang, source, term), strict=True)]
    out = pa.table([*columns, sums["n_sum"], sums["n_count"]], [*_KEYS, "n", "docs"])
    return out.filter(pc.not_equal(out["term"], ""))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, merged while they fit a bounded table."""
    parts, rows = [], 0
    for batch in batches:
        start = 0
        for piece in words.slices(batch.column("text"), _TEXT_BYTES):
            parts.append(_term_counts(batch.slice(start, len(piece))))
            start += len(piece)
            rows += len(parts[-1])
            if rows > _MERGED_ROWS:
                merged = _merged(parts)
                parts, rows = [merged], len(merged)
                if rows > _MERGED_ROWS // 2:
                    yield from merged.to_batches()
                    parts, rows = [], 0
    if parts:
        yield from _merged(parts).to_batches()


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, its count ``n`` in the language and ``sources`` (array of ``source``, ``n``), one row per kept term."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    partial = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    counts = partial.groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has one entry for each of the language's sources at most.
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


# Divergences --------------------------------------------------------------------------


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, by long division so that no product overflows."""
    quotient, rest = np.divmod(count + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + more
    return quotient + 1


class Totals(NamedTuple):
    """A language's sources in order, N + V of each, and N + V of the whole language."""

    sources: list[str]
    of_source: np.ndarray
    of_language: int


def _columns(batch: pa.RecordBatch, totals: dict[str, Totals]) -> Iterator[tuple]:
    """Per language and block of terms: its name and totals, the terms, their counts in it, and the
    place (source, term) and value of each count in a source."""
    codes = batch.column("lang").dictionary_encode()
    for k, lang in enumerate(codes.dictionary.to_pylist()):
        known = totals[lang]
        own = batch.filter(pc.equal(codes.indices, k))
        step = max(1, _BLOCK_NUMBERS // len(known.sources))
        for start in range(0, len(own), step):
            rows = own.slice(start, step)
            counts = pc.list_flatten(rows.column("sources"))
            source = pc.index_in(counts.field("source"), pa.array(known.sources, pa.string())).to_numpy()
            place = (source, pc.list_parent_indices(rows.column("sources")).to_numpy())
            yield lang, known, rows.column("term"), rows.column("n").to_numpy(), place, counts.field("n").to_numpy()


def _rows(lang: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([lang] * len(value), pa.string()), source, item, pa.array(value)], ["lang", "source", "item", "value"])


def _pair_sums(totals):
    """Maps kept terms to the divergence of every source from every other over these terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, known, term, _, place, n in _columns(batch, totals.value):
                count = np.zeros((len(known.sources), len(term)), np.int64)
                count[place] = n
                p = shares(count, known.of_source[:, None])
                found = sums.setdefault(lang, np.zeros((len(p), len(p)), np.int64))
                for k, own in enumerate(p):
                    found[k] += ((own - p) ** 2 // p).sum(axis=1)
        for lang, found in sums.items():
            names = totals.value[lang].sources
            for source, value in zip(names, found, strict=True):
                yield _rows(lang, pa.array([source] * len(names), pa.string()), pa.array(names, pa.string()), value)

    return run


def _term_values(totals):
    """Maps kept terms to their divergence in each source that has them more than its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, known, term, in_language, (source, row), n in _columns(batch, totals.value):
                p = shares(n, known.of_source[source])
                q = shares(in_language, np.int64(known.of_language))[row]
                more = np.flatnonzero(p > q)
                value = (p[more] - q[more]) ** 2 // q[more]
                yield _rows(lang, pa.array(known.sources, pa.string()).take(pa.array(source[more])), term.take(pa.array(row[more])), value)

    return run


def _totals(groups: DataFrame, kept: DataFrame) -> dict[str, Totals]:
    """By language; ``groups`` has every ``lang`` and ``source``."""
    in_source = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    rows = groups.join(in_source, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")).collect()
    languages = {r.lang: r for r in kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).collect()}
    out = {}
    for lang, own in languages.items():
        found = sorted((r.source, r.n + own.terms) for r in rows if r.lang == lang)
        out[lang] = Totals([s for s, _ in found], np.array([n for _, n in found], np.int64), own.n + own.terms)
    return out


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergences(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first).

    Part ``pair`` has the divergence of each source from every other source of
    its language (``item``).  Part ``term`` has the terms that a source uses most
    above its language's share, at most ``MOST_TERMS``.
    """
    groups = written_table(docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct())
    kept = written_table(kept_terms(docs))
    totals = docs.sparkSession.sparkContext.broadcast(_totals(groups, kept))
    kind = "lang string, source string, item string, value long"
    every = groups.join(groups.withColumnRenamed("source", "item"), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = kept.mapInArrow(_pair_sums(totals), kind).union(every).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = _ranked(kept.mapInArrow(_term_values(totals), kind), "term").where(F.col("rank") <= MOST_TERMS)
    return _ranked(pairs, "pair").union(terms)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return divergences(read_table(spark, tables_dir, "documents"))
