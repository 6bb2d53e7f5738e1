"""Byte-pair encoding with word ends, and decoding, from a tokenizer file.

Text is cut at special tokens, normalised (NFC, lower case) and split into
words.  A word's symbols merge pair by pair, always the pair with the lowest
rank and of those the leftmost.  A segment tree over the ranks of adjacent
pairs finds it: the root holds the next merge, and a merge changes three leaves
and their ancestors.  Many words go through their trees at the same time, as
rows of numpy arrays, and each distinct word is encoded once per worker.

A null or empty text has no tokens and decodes to the empty text.  Letters are
told by this Python's Unicode tables; characters that these leave unassigned
count as symbols.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.sources.landing import read_table

WORD_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
_NONE = np.iinfo(np.int64).max
# Distinct words a worker remembers; beyond it, the memory starts anew.
REMEMBERED_WORDS = 400_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class WordBpe:
    """The tokenizer described by a tokenizer file's JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {content: np.uint32(i).tobytes() for content, i in special.items()}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in (vocab | special).items():
            self.tokens[i] = token
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = np.append(pairs[order], _NONE), order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.known: dict[str, bytes] = {}

    # encoding ------------------------------------------------------------
    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; _NONE if it never merges or has no right side."""
        key = (left << 32) + right
        at = np.searchsorted(self.pairs, key)
        found = (self.pairs[at] == key) & (right >= 0) & (left >= 0)
        return np.where(found, self.ranks[np.where(found, at, 0)], _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row's symbols as far as they go; -1 marks places without a symbol."""
        count, size = symbols.shape
        place = np.arange(size)
        after = np.tile(place + 1, (count, 1))
        before = np.tile(place - 1, (count, 1))
        wide = np.concatenate([symbols, np.full((count, 1), -1)], axis=1)
        tree = np.full((count, 2 * size), _NONE)
        rank = self._rank(wide[:, :-1], wide[:, 1:])
        # A leaf orders by rank, then by place.
        tree[:, size:] = np.where(rank == _NONE, _NONE, rank * size + place)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            following, previous = after[row, gone], before[row, at]
            wide[row, at] = self.merged[rank]
            wide[row, gone] = -1
            after[row, at] = following
            inner = following < size
            before[row[inner], following[inner]] = at[inner]
            self._set(tree, row, gone, np.full(len(row), _NONE), size)
            rank = self._rank(wide[row, at], wide[row, following])
            self._set(tree, row, at, np.where(rank == _NONE, _NONE, rank * size + at), size)
            some = previous >= 0
            if some.any():
                r, p = row[some], previous[some]
                rank = self._rank(wide[r, p], wide[r, at[some]])
                self._set(tree, r, p, np.where(rank == _NONE, _NONE, rank * size + p), size)
            row = row[tree[row, 1] != _NONE]
        return wide[:, :-1]

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray, size: int) -> None:
        """Change one leaf in each row and bring its ancestors up to date."""
        node = place + size
        tree[row, node] = value
        while size > 1:
            value = np.minimum(value, tree[row, node ^ 1])
            node = node >> 1
            tree[row, node] = value
            size >>= 1

    def encode_words(self, found: list[str]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit integers."""
        raw = [w.encode() for w in found]
        length = np.array([len(b) for b in raw], np.int64)
        out: list[bytes] = [b""] * len(found)
        width = 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64)
        for size in np.unique(width):
            chosen = np.flatnonzero(width == size)
            step = max(1, (1 << 18) // int(size))
            for part in (chosen[i : i + step] for i in range(0, len(chosen), step)):
                data = np.frombuffer(b"".join(raw[i].ljust(size, b"\0") for i in part), np.uint8).reshape(len(part), size)
                symbols = np.where(np.arange(size) < length[part, None], self.inner[data], -1)
                ends = (np.arange(len(part)), length[part] - 1)
                symbols[ends] = self.last[data[ends]]
                merged = self._merge(symbols)
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                cut = np.concatenate([[0], 4 * np.cumsum(kept.sum(axis=1))]).tolist()
                for k, i in enumerate(part):
                    out[i] = ids[cut[k] : cut[k + 1]]
        return out

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        out: list[str] = []
        for piece in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]:
            if piece in self.special:
                out.append(piece)
            elif piece:
                # Only this letter's lower case would depend on its neighbours.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += regex.findall(self.pattern, plain)
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = [self.split(text or "") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known.update(self.special)
        new = list(set().union(*found).difference(self.known))
        self.known.update(zip(new, self.encode_words(new), strict=True))
        return [b"".join(map(self.known.__getitem__, x)) for x in found]

    # decoding ------------------------------------------------------------
    def decode(self, ids: bytes) -> str:
        """The tokens, separated by spaces as the file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(path: str | None = None) -> WordBpe:
    """The tokenizer of a file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return WordBpe(file.read())


def encoded_slices(batches: Iterator[pa.RecordBatch], tokenizer: WordBpe) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``ids`` and ``decoded`` of ``doc_id`` and ``text``; a worker holds the tokens of one slice of texts at a time."""
    for batch in batches:
        start = 0
        for piece in words.slices(batch.column("text")):
            ids = tokenizer.encode(piece.to_pylist())
            columns = [pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]
            yield pa.record_batch([batch.column("doc_id").slice(start, len(piece)), *columns], ["doc_id", "ids", "decoded"])
            start += len(piece)


def tokenize(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """``doc_id``, ``ids`` (binary, four bytes a token) and ``decoded`` (text) for every row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded_slices(batches, sent.value), kind)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return tokenize(read_table(spark, tables_dir, "documents"), load()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
