import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

from cartwheel.llm import long_repeats
from cartwheel.llm.long_repeats import LENGTH

draw = random.Random(9)


def _noise(n):
    return "".join(draw.choices("abcdefgh éü\n", k=n))


def _corpus():
    """Made-up texts with copies that just reach, or just miss, the length; periodic runs; odd rows."""
    shared = [_noise(n) for n in (300, 380, 500, 900, 1500)]
    texts = []
    for _ in range(60):
        text = _noise(draw.randrange(900))
        for _ in range(draw.randrange(3)):
            piece = draw.choice(shared)
            start = draw.randrange(150)
            text += piece[start : start + draw.choice([330, 390, 400, 1000])] + _noise(draw.randrange(30))
        texts.append(text)
    exact = "".join(draw.choices("xyz", k=LENGTH))
    texts += [exact + "1", "2" + exact, "3" + exact[1:], exact[:-1] + "4"]
    return texts + [None, "", "a" * 3000, "Re " * 150, "Re " * 133 + "x", texts[5], texts[6][:-1] + "?", "ab" * 199 + "a", "ab" * 200 + "a" * 401]


def _expected(texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + LENGTH] for b in raw for i in range(len(b) - LENGTH + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b) + 1)
        for i in range(len(b) - LENGTH + 1):
            if counts[b[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(gone[i] > gone[i - 1] for i in range(len(b)))
        out.append((len(b), bytes(x for x, g in zip(b, gone) if not g), spans))
    return out


def test_kept_bytes_match_all_windows(spark):
    texts = _corpus()
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, at int, id string")
    expected = _expected(texts)
    found = long_repeats.remove_long_repeats(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_bytes, bytes(r.kept), len(r.removed)) == expected[r.doc_id or 0], r.doc_id
    assert long_repeats.remove_long_repeats(docs.limit(0)).count() == 0


def test_parts_do_not_overlap():
    assert all(wide % narrow == 0 for wide, narrow in pairwise(long_repeats.WIDTHS)) and long_repeats.WIDTHS[-1] == 1


def test_documents_match_all_windows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    expected = {i: e for (i, _), e in zip(docs, _expected([t for _, t in docs]), strict=True)}
    found = long_repeats.documents_without_long_repeats(spark, tables).collect()
    assert len(found) == len(docs)
    for r in found:
        size, kept, spans = expected[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (size, size - len(kept), spans), r.doc_id
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_rows_are_ranked_in_one_shuffle(spark, capsys):
    columns = ["id", "id AS mark", "int(id) AS at", "0 AS low", "id % 7 AS core", "id % 5 AS around_a", "id % 3 AS around_b"]
    rows = spark.range(100).selectExpr(*columns)
    for single in (False, True):
        long_repeats._rank(rows, single).explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
