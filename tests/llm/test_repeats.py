import os
import random

import pytest

from cartwheel.llm import repeats

draw = random.Random(5)


def _sentence(n):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) + "."


def _expected(docs, least):
    """Plain removal, one document after the other; rows with the same id and text are one document."""
    seen, out = {}, {}
    for key, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        runs, last = [], None
        for at, (start, end, words, digest) in enumerate(repeats.phrases_of(text or "")):
            if digest not in seen:
                seen[digest] = key
            elif last == at - 1:
                runs[-1][1:3] = end, runs[-1][2] + words
                last = at
            else:
                runs.append([start, end, words, seen[digest]])
                last = at
        out[key, text] = [(a, b, first) for a, b, words, first in runs if words >= least]
    return out


def _cut(text, spans):
    for start, end, _ in reversed(spans):
        text = text[:start] + text[end:]
    return text


# Sentences made up for the test.
PASSAGE = " ".join(_sentence(n) for n in (9, 14, 11, 12, 10))
DOCS = [
    (1, f"{_sentence(8)} {PASSAGE} {_sentence(7)}\nAll rights reserved."),
    (2, f"😀 {_sentence(6)}\n{PASSAGE.upper()}\n{_sentence(9)}\nAll rights reserved."),
    (3, f"{_sentence(6)} start {PASSAGE[:-1]} end. {_sentence(9)}"),
    (4, None),
    (5, ""),
    (6, "z\n" * 5000 + "end"),
    (7, _sentence(200_000)),
    (8, "!!! a, b, c, d, " * 3),
    (9, f"{PASSAGE}"),
    (9, f"{PASSAGE}"),
    (10, " ".join(PASSAGE.split()[:20])),
    (None, f"own words here.\n{_sentence(50)}"),
]


def test_later_passages_go(spark):
    docs = spark.createDataFrame([(*d, "x", 0) for d in DOCS], "doc_id long, text string, id string, mark int")
    expected = _expected(DOCS, repeats.LEAST_WORDS)
    found = repeats.remove_repeated_passages(docs).collect()
    assert len(found) == len(DOCS)
    assert {r.doc_id for r in found if r.removed} == {2, 3, 6, 9}
    for row in found:
        text = dict(DOCS)[row.doc_id]
        assert [tuple(c) for c in row.removed] == expected[row.doc_id, text]
        assert row.text == (text and _cut(text, expected[row.doc_id, text]))
    assert repeats.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("hot_part", [1, 10**9])
def test_hot_and_rare_phrases_are_joined_alike(spark, monkeypatch, hot_part):
    monkeypatch.setattr(repeats, "HOT_PART", hot_part)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    expected = _expected(DOCS, repeats.LEAST_WORDS)
    found = repeats.remove_repeated_passages(docs).collect()
    assert all([tuple(c) for c in r.removed] == expected[r.doc_id, dict(DOCS)[r.doc_id]] for r in found)


def test_every_document_of_the_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()]
    expected = _expected(docs, repeats.LEAST_WORDS)
    found = {r.doc_id: r for r in repeats.documents_without_repeats(spark, tables).collect()}
    assert len(found) == len(docs)
    for key, text in docs:
        spans = expected[key, text]
        assert found[key].n_removed == len(spans) and found[key].text == (text and _cut(text, spans))
