import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartwheel.llm import token_files, words

draw = random.Random(3)


def _bytes(ids):
    return np.array(ids, "<u4").tobytes()


def _tokenizer():
    return Tokenizer.from_str(token_files.byte_tokenizer())


def _least_bits(counts, longest):
    """The total of an optimal length-limited code, by trying all lengths in order of weight."""
    counts = sorted((c for c in counts if c), reverse=True)
    best = {(1 << longest): 0}
    for c in counts:
        best_next = {}
        for room, bits in best.items():
            for length in range(1, longest + 1):
                left = room - (1 << (longest - length))
                if left >= 0 and bits + c * length < best_next.get(left, float("inf")):
                    best_next[left] = bits + c * length
        best = best_next
    return min(best.values())


def test_code_is_optimal_and_limited():
    for longest in (3, 4, 6):
        for _ in range(20):
            counts = np.array([draw.choice([0, 1, 2, 5, 40, 1000]) for _ in range(draw.randrange(2, 1 << longest))] + [1, 1])
            counts = counts[: 1 << longest]
            length = token_files.code_lengths(counts, longest)
            assert ((length > 0) == (counts > 0)).all() and length.max() <= longest
            assert int((counts * length).sum()) == _least_bits(counts.tolist(), longest)
            words = [format(int(c), f"0{n}b") for c, n in zip(token_files.code_words(length), length, strict=True) if n]
            assert not any(a != b and b.startswith(a) for a in words for b in words)


def test_words_encode_as_whole_texts(spark):
    pieces = ["don't", "'s", " 'll", "a", "É", " ", "　", " ", "  ", "\n", "\r\n", "\t", "12", "--", "…", "<|endoftext|>", "日本", " ", "😀", "\x1c", "\x00", "x" * 50, "\u0085", "'S"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(3000)] + [None, "", "ab " * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    plain = _tokenizer()
    for r in token_files.encode_texts(docs, token_files.byte_tokenizer()).collect():
        assert bytes(r.ids) == _bytes([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]), texts[r.doc_id]


def test_new_words_are_encoded_together():
    encoder = token_files.WordEncoder(token_files.byte_tokenizer())
    calls, plain = [], encoder.tokenizer

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return plain.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    text = "x" + "".join(f" é{k}<|endoftext|>{k}  日{k}本 " for k in range(500))
    ids, size = encoder.encode(words.as_texts(pa.array([text, "", " a"])))
    whole = plain.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == whole + plain.encode(" a", add_special_tokens=False).ids and size.tolist() == [len(whole), 0, len(ids) - len(whole)]
    # Words that end in letters beyond ASCII are encoded one by one.
    assert len(calls) < 510


def test_files_give_back_what_was_written(spark, tmp_path):
    rows = [(draw.randrange(-50, 50), _bytes([int(draw.expovariate(0.01)) for _ in range(draw.choice([0, 1, 127, 128, 129, 700]))])) for _ in range(300)]
    rows += [(None, _bytes([7])), (5, _bytes(range(20_000))), (5, rows[0][1])]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary"), str(tmp_path / "a"), block_tokens=3000)
    assert spark.read.parquet(str(tmp_path / "a/blocks")).where("before > 0").count() > 8
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: (r.start, len(r.ids)))
    key = lambda r: (r[0] is not None, r[0] or 0, bytes(r[1]))
    assert sorted(((r.doc_id, r.ids) for r in found), key=key) == sorted(rows, key=key)
    ids = [-99 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids) and [r.start for r in found] == np.cumsum([0, *[len(r.ids) // 4 for r in found]])[:-1].tolist()
    for name, few in (("one", [(1, _bytes([9, 9]))]), ("none", [])):
        token_files.write_token_files(spark.createDataFrame(few, "doc_id long, ids binary"), str(tmp_path / name))
        assert [(r.doc_id, bytes(r.ids)) for r in token_files.read_token_files(spark, str(tmp_path / name)).collect()] == few


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = sorted(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    found = sorted(token_files.document_token_files(spark, tables).collect())
    plain, start = _tokenizer(), 0
    assert len(found) == len(docs)
    for (doc_id, text), r in zip(docs, found, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(_bytes(ids)))
        start += len(ids)
