import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from cartwheel.llm import divergence


def _share(count, total):
    return 1 + 10**9 * (count + 1) // total


def _expected(rows):
    """Plain Python over ``text``, ``lang``, ``source``."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[x or "" for x in r] for r in rows]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: {t: c[t] for t in kept} for (of, s), c in counts.items() if of == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        total = lambda g: sum(g.values()) + len(kept)
        p = {s: {t: _share(n, total(g)) for t, n in g.items()} for s, g in groups.items()}
        q = {t: _share(n, total(whole)) for t, n in whole.items()}
        value = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-value(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:200])):
                out += [(lang, s, part, item, -v, k) for k, (v, item) in enumerate(found, 1)]
    return Counter(out)


# Sentences made up for the tests.
ROWS = [("The ÉCOLE, the école 7x😀", "en", s) for s in ("a", "b", None, "c")] + [("the the The X", "en", "a"), (None, "en", "d"), ("", None, "a"), ("x x", None, None)] * 2
ROWS += [("only once", "fr", "a"), ("la " * 100_000, "fr", "b"), ("1 2 3", "de", "z")]


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang", "source").collect()
    assert Counter(map(tuple, divergence.source_divergences(spark, tables).collect())) == _expected(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1, "n") for r in ROWS], "text string, lang string, source string, n int, term string")
    assert Counter(map(tuple, divergence.divergences(docs).collect())) == _expected(ROWS)
    assert divergence.divergences(docs.limit(0)).count() == 0


def test_partial_counts_add_up(monkeypatch):
    for name in ("_TEXT_BYTES", "_MERGED_ROWS"):
        monkeypatch.setattr(divergence, name, 8)
    batch = pa.RecordBatch.from_pylist([dict(zip(("text", "lang", "source"), [x or "" for x in r], strict=True)) for r in ROWS])
    sums = Counter()
    for found in divergence._partial_counts(iter([batch, batch])):
        for r in found.to_pylist():
            sums[r["lang"], r["source"], r["term"]] += r["n"]
    assert sums["en", "a", "the"] == 16 and sums["fr", "b", "la"] == 200_000 and sums["en", "b", "école"] == 2


def test_blocks_of_terms_add_up(monkeypatch):
    totals = SimpleNamespace(value={"en": divergence.Totals(["a", "b", "c"], np.array([13, 9, 30]), 52)})
    rows = [{"lang": "en", "term": str(k), "n": 3 * k, "sources": [{"source": s, "n": k} for s in "abc"[k % 3 :]]} for k in range(1, 9)]
    batch = pa.RecordBatch.from_pylist(rows)
    whole = [r for found in divergence._pair_sums(totals)(iter([batch])) for r in found.to_pylist()]
    monkeypatch.setattr(divergence, "_BLOCK_NUMBERS", 4)
    assert whole == [r for found in divergence._pair_sums(totals)(iter([batch])) for r in found.to_pylist()]
    assert len(whole) == 9 and any(r["value"] for r in whole)


def test_shares_of_large_counts():
    for count, total in ((10**14, 10**15), (0, 3), (6, 7), (10**12, 10**12 + 1)):
        assert int(divergence.shares(np.array([count]), np.array([total]))[0]) == _share(count, total)
