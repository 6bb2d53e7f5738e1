"""Ranked lexical search: the documents that score highest for each of many queries.

A document's score for a query adds up the impacts of the query's terms in it, in
whole numbers.  An impact grows with the term's rarity and its frequency in the
document, and falls with the document's length (see ``impacts``).

1. One pass over all texts counts documents, terms, and the documents that have
   each query term.
2. A second pass cuts the texts into blocks.  In each block, every query term has
   a list of its documents, highest impact first.  The lists are read from the top,
   side by side, by the Best Position Algorithm: each document met is looked up in
   all lists, which gives its full score and marks its place in every one of them.
   A list's best position is the last one before its first unmarked place.  No
   document that is still unseen can score more than the impacts at the best
   positions together, so reading stops once these are strictly below the lowest
   score that still counts.
3. Each block gives its best documents, unless earlier blocks of the task have
   enough better ones, and Spark ranks them.

Queries are taken in blocks of a bounded size, each with its own passes.  Terms are
told apart by 64-bit hashes.

Results in odd cases: null and empty texts match nothing, as documents and as
queries; every row of queries is answered, also repeated ones; equal scores go by
ascending document id, with a null id first; rows with one id are documents of
their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import words
from cartwheel.llm.steps import written_table
from cartwheel.operators.conform import union_all
from cartwheel.sources.landing import read_table

TOP = 10
# Terms are runs of ASCII letters, digits and characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_QUERY_BYTES = 1 << 24
_BLOCK_BYTES = 1 << 24
_FIRST_STEP = 16


class Queries(NamedTuple):
    """Sorted hashes of all terms, and for each query its row number and the places of its distinct terms."""

    terms: np.ndarray
    rows: list[int]
    places: list[np.ndarray]


class Corpus(NamedTuple):
    """How many documents have a term, how many terms they have in all, and each query term's weight."""

    documents: int
    tokens: int
    weights: np.ndarray


def _terms(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every term."""
    found = words.words_of(texts, BETWEEN_TERMS)
    return found.text, words.Hasher(texts.data, words.LOWER_VALUES)(found.start, found.end)


def _postings(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each text; and for every query term in a text: its place in ``terms``, the text and how often it occurs."""
    sizes, keys, counts, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for piece in words.slices(column):
        text, hashes = _terms(words.as_texts(piece))
        sizes.append(np.bincount(text, minlength=len(piece)))
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        key, count = np.unique(at[known] << 32 | (text[known] + first), return_counts=True)
        keys.append(key)
        counts.append(count)
        first += len(piece)
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    return np.concatenate(sizes), key[order] >> 32, key[order] & 0xFFFFFFFF, count[order]


def _count(terms):
    """Maps texts to documents per query term; places -1 and -2 count all documents with terms, and their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, tokens = np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            size, term, _, _ = _postings(batch.column("text"), terms.value)
            found += np.bincount(term, minlength=len(found))
            documents += np.count_nonzero(size)
            tokens += int(size.sum())
        place = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(place, [-1, -2])), pa.array(np.append(found[place], [documents, tokens]))], ["place", "n"])

    return run


def weight(documents: int, having: int) -> int:
    """A term's weight, given how many of the documents have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def impacts(weights: np.ndarray, count: np.ndarray, size: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What terms that occur ``count`` times in documents of ``size`` terms add to their scores."""
    length = 100 - 90 + (90 * size * corpus.documents) // max(1, corpus.tokens)
    return weights * ((1_000_000_000 * count) // (1000 * count + 8 * length))


class Lists(NamedTuple):
    """The impact lists of a block, one term after another.

    ``by_doc`` and ``impact`` hold each list in order of documents, ``place`` where
    each of its entries stands by impact, and ``ranked`` the entries in that order.
    """

    start: np.ndarray
    key: np.ndarray
    impact: np.ndarray
    place: np.ndarray
    ranked: np.ndarray


def impact_lists(term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int) -> Lists:
    """Lists from postings in order of term and document."""
    start = np.searchsorted(term, np.arange(terms + 1))
    ranked = np.lexsort((doc, -impact, term))
    place = np.empty(len(ranked), np.int64)
    place[ranked] = np.arange(len(ranked)) - start[term]
    return Lists(start, term << 32 | doc, impact, place, ranked)


def best_documents(lists: Lists, terms: np.ndarray, documents: int, top: int = TOP, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The best ``top`` documents (by score, then place in the block) with a score of ``least`` or more, and their scores.

    Documents below ``least`` may be left unread.
    """
    first, size = lists.start[terms], lists.start[terms + 1] - lists.start[terms]
    first, terms, size = first[size > 0], terms[size > 0], size[size > 0]
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms):
        return found, scores
    # One place more per list, which is never marked, ends the search for its first unmarked one.
    marked = np.zeros((len(terms), int(size.max()) + 1), bool)
    known = np.zeros(documents, bool)
    depth, step = 0, _FIRST_STEP
    while True:
        places = depth + np.arange(step)
        inside = places < size[:, None]
        entries = lists.ranked[(first[:, None] + places)[inside]]
        docs = np.unique(lists.key[entries] & 0xFFFFFFFF)
        docs = docs[~known[docs]]
        known[docs] = True
        # Direct access to every list.
        wanted = terms[:, None] << 32 | docs
        at = np.minimum(np.searchsorted(lists.key, wanted), len(lists.key) - 1)
        held = lists.key[at] == wanted
        marked[np.nonzero(held)[0], lists.place[at[held]]] = True
        total = np.where(held, lists.impact[at], 0).sum(axis=0)
        found, scores = np.append(found, docs[total >= least]), np.append(scores, total[total >= least])
        order = np.lexsort((found, -scores))[:top]
        found, scores = found[order], scores[order]

        best = np.argmin(marked, axis=1)  # as many places from the top on are marked
        over = best >= size
        threshold = int(np.where(over, 0, lists.impact[lists.ranked[first + np.maximum(np.minimum(best, size) - 1, 0)]]).sum())
        if over.all() or threshold < (max(least, int(scores[-1])) if len(scores) == top else least):
            return found, scores
        depth, step = depth + step, 2 * step


def _search(queries, corpus, top: int):
    """Maps ``doc_id`` and ``text`` to the best documents of each block: ``query``, ``doc_id``, ``score``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        parts, size = [], 0
        for batch in batches:
            start = 0
            for piece in words.slices(batch.column("text"), _BLOCK_BYTES):
                parts.append(batch.slice(start, len(piece)))
                start += len(piece)
                size += len(words.as_texts(piece).data)
                if size >= _BLOCK_BYTES:
                    yield pa.Table.from_batches(parts)
                    parts, size = [], 0
        if parts:
            yield pa.Table.from_batches(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = queries.value, corpus.value
        best = np.zeros((len(asked.rows), top), np.int64)  # the highest scores of the task so far
        for block in blocks(batches):
            # In order of ids, so that equal scores go by place.
            block = block.take(pc.array_sort_indices(block["doc_id"].combine_chunks(), null_placement="at_start"))
            size, term, doc, count = _postings(block["text"].combine_chunks(), asked.terms)
            lists = impact_lists(term, doc, impacts(known.weights[term], count, size[doc], known), len(asked.terms))
            out = []
            for k, places in enumerate(asked.places):
                found, scores = best_documents(lists, places, len(block), top, max(1, int(best[k, -1])))
                if len(found):
                    best[k] = -np.sort(-np.append(best[k], scores))[:top]
                    out.append((np.full(len(found), asked.rows[k]), found, scores))
            if out:
                row, found, scores = map(np.concatenate, zip(*out, strict=True))
                yield pa.record_batch([pa.array(row), block["doc_id"].combine_chunks().take(pa.array(found)), pa.array(scores)], ["query", "doc_id", "score"])

    return run


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries' distinct terms (columns ``query``, ``text``), in blocks of bounded size."""

    def block(rows: list) -> Queries:
        text, hashes = _terms(words.as_texts(pa.array([r.text for r in rows], pa.large_string())))
        terms = np.unique(hashes)
        places = [np.unique(np.searchsorted(terms, hashes[text == k])) for k in range(len(rows))]
        return Queries(terms, [r.query for r in rows], places)

    some = queries.where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    rows, size = [], 0
    for row in some.toLocalIterator():
        rows.append(row)
        size += len(row.text)
        if size >= _QUERY_BYTES:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def _answers(docs: DataFrame, asked: Queries, top: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    counted = docs.select("text").mapInArrow(_count(context.broadcast(asked.terms)), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = {r.place: r.n for r in counted.collect()}
    documents, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = np.zeros(len(asked.terms), np.int64)
    for place, having in counts.items():
        weights[place] = weight(documents, having)
    corpus = context.broadcast(Corpus(documents, tokens, weights))
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search(context.broadcast(asked), corpus, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for every row of ``queries`` (``item_id``, ``text``)."""
    asked = written_table(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")))
    answers = [written_table(_answers(docs, block, top)) for block in _query_blocks(asked)]
    if not answers:
        return asked.limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return union_all(answers).join(asked.drop("text"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each item of the table ``benchmark``."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
