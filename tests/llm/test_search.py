import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cartwheel.llm import search

draw = random.Random(8)


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, top=10):
    """Plain Python over every document; ``docs`` and ``queries`` are pairs of id and text."""
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    having = Counter(t for _, b in bags for t in b)
    count, total = len(bags), sum(b.total() for _, b in bags)
    out = []
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) for t in set(_terms(text))}
        scores = []
        for i, b in bags:
            m = 100 - 90 + (90 * b.total() * count) // total
            score = sum(w * ((10**9 * b[t]) // (1000 * b[t] + 8 * m)) for t, w in weights.items() if t in b)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, k, i, -s) for k, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = [[tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert Counter(map(tuple, search.benchmark_matches(spark, tables).collect())) == _expected(*rows)


def test_ties_and_odd_rows(spark):
    # Texts made up for the test; many documents tie.
    texts = [" ".join(draw.choices("aa bb cc dd ee É 12 x_y Zz".split(), k=draw.randrange(6))) for _ in range(400)]
    docs = [(draw.randrange(300), t) for t in texts] + [(None, "zz É"), (None, None), (7, ""), (8, "dd " * 300_000)]
    queries = [(1, "AA, bb!"), (1, "AA, bb!"), (2, None), (3, "..."), (None, "É zz zz 12"), (4, "unknown"), (5, "dd ee x")]
    made = [spark.createDataFrame([(*r, 1, 2) for r in rows], f"{i} long, text string, rank int, query int") for rows, i in ((docs, "doc_id"), (queries, "item_id"))]
    assert Counter(map(tuple, search.search(*made).collect())) == _expected(docs, queries)
    assert search.search(made[0].limit(0), made[1]).count() == search.search(made[0], made[1].limit(0)).count() == 0


def test_reading_stops_early_with_the_same_result(monkeypatch):
    monkeypatch.setattr(search, "_FIRST_STEP", 2)
    shape = (6, 5000)
    impact = np.array([[int(draw.paretovariate(1) * 100) for _ in range(shape[1])] for _ in range(shape[0])])
    impact[:, ::7] = 50  # ties
    term, doc = map(np.ravel, np.indices(shape))
    lists = search.impact_lists(term, doc, impact.ravel(), shape[0])
    reads = []
    monkeypatch.setattr(np, "lexsort", lambda keys, f=np.lexsort: reads.append(len(keys[0])) or f(keys))
    for chosen in ([0], [1, 3], [0, 1, 2, 3, 4, 5]):
        total = impact[chosen].sum(axis=0)
        best = sorted(range(shape[1]), key=lambda d: (-total[d], d))[:10]
        found, scores = search.best_documents(lists, np.array(chosen), shape[1])
        assert found.tolist() == best and scores.tolist() == total[best].tolist()
        few, _ = search.best_documents(lists, np.array(chosen), shape[1], least=int(scores[3]))
        assert few.tolist() == [d for d in best if total[d] >= scores[3]]
    assert sum(reads) < 3 * shape[1]


def test_postings_count_terms_over_slices(monkeypatch):
    monkeypatch.setattr(search.words, "SLICE_BYTES", 8)
    texts = pa.array(["bb aa bb", None, "aa aa", "", "cc"])
    terms = np.unique(search._terms(search.words.as_texts(pa.array(["aa bb"])))[1])
    size, term, doc, count = search._postings(texts, terms)
    assert size.tolist() == [3, 0, 2, 0, 1]
    assert sorted(zip(doc.tolist(), count.tolist(), strict=True)) == [(0, 1), (0, 2), (2, 2)] and (np.diff(term) >= 0).all()
