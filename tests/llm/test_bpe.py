import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello World, it's 2024!! don't WE'LL 'S's",
    "École déjà vu ΑΣ ΣΑΣ İstanbul ß ŉ",
    "é Å <|endoftext|>After<|startoftext|> mid<|endoftext|>",
    "a\x1cb\x85c​d﻿e᠎f g\x00h",
    "😀😀 名前は🇩🇪 १२३ ½²",
    "x" * 1500 + "ab" * 900 + "!?" * 700,
    "aaaaaaaaaaaaaaaaaaaaaaa thethethethe",
]


@pytest.fixture(scope="module")
def library():
    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))
    out.no_truncation()
    out.no_padding()
    return out


def _check(texts, library):
    ours = bpe.load()
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        theirs = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == theirs, text[:80]
        assert ours.decode(ids) == library.decode(theirs, skip_special_tokens=False)


def test_odd_texts(library):
    _check(TEXTS, library)


def test_random_texts(library):
    draw = random.Random(7)
    letters = "etaoin shrdlu ETA'sdm.,!?0123 éüñß\n" + "".join(map(chr, range(0x20, 0x250)))
    _check(["".join(draw.choices(letters, k=draw.randrange(200))) for _ in range(600)], library)
    # The library may know letters that this Python's Unicode tables leave unassigned.
    known = [c for c in map(chr, range(0x20, 0xD7FF)) if unicodedata.category(c) != "Cn"]
    _check(["".join(draw.choices(known, k=50)) for _ in range(300)], library)


def test_table(spark, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "a b", 1), (3, TEXTS[3], 2)], "doc_id long, text string, ids int")
    rows = bpe.tokenize(docs, bpe.load()).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "a b" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.decoded == library.decode(library.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
    assert bpe.tokenize(docs.limit(0), bpe.load()).count() == 0


def test_tokens_are_handed_on_in_slices():
    batch = pa.record_batch({"doc_id": list(range(8)), "text": [f"{i} " * 100_000 for i in range(8)]})
    found = list(bpe.encoded_slices(iter([batch]), bpe.load()))
    assert [b.num_rows for b in found] == [2] * 4 and pa.Table.from_batches(found)["doc_id"].to_pylist() == list(range(8))
