"""Token ids of a corpus in compact files, and reading them back.

Ids are written with a canonical Huffman code that is made from their counts in
the whole corpus, with no code word longer than ``LONGEST`` bits.  A folder of
token files holds three tables:

- ``codes``: the length of every id's code word.  Canonical codes follow from
  their lengths, so nothing else is stored.
- ``blocks``: in ascending order of document ids, blocks of whole documents, each
  with the documents' ids and sizes, their bits, and checkpoints: the bit offset
  of every ``STRIDE``-th token.  A block is read without any other, and its
  stretches between checkpoints are decoded side by side with one table lookup
  per token.
- ``parts``: how many tokens each range of documents has, which tells where in the
  corpus a block begins.

Parquet holds the blocks, so Spark writes them to any shared store, commits them
as a whole and splits them among readers.

Texts are encoded by the tokenizers library.  A byte-level tokenizer never joins
a word with the white space after it, so texts are cut there and every distinct
word is encoded once per worker.  Words are told apart by 64-bit hashes.

Results in odd cases: a null or empty text has the end id only; a null document
id comes first; rows with equal ids follow each other in any order; no documents
give files without blocks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cartwheel.llm import words
from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table
from cartwheel.warehouse import shared_folder

BYTE_FILE = "byte_bpe_50k.json"
END_ID = 0
LONGEST = 20
STRIDE = 128
BLOCK_TOKENS = 1 << 19
# Documents are dealt out by ranges of about this many tokens each.
PART_TOKENS = 1 << 26
# Distinct words a worker remembers; beyond it, the memory starts anew.
REMEMBERED_WORDS = 500_000
# New words that are encoded as one text.
JOINED_WORDS = 1000
# Bytes of texts or ids handled at a time.
_ENCODED_BYTES = 1 << 20
_CODED_BYTES = 1 << 21

# Encoding texts -----------------------------------------------------------------


def _word_starts(texts: words.Texts) -> np.ndarray:
    """Where to cut texts: at their beginnings, and at white space after anything else."""
    data, offsets = texts
    cut = np.zeros(len(data), bool)
    cut[1:] = words.SPACE[data[1:]] & (data[:-1] > 0x20)
    # White space beyond ASCII belongs together with what follows.
    cut[2:] &= (data[:-2] != 0xC2) | ((data[1:-1] != 0x85) & (data[1:-1] != 0xA0))
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """A byte-level tokenizer that remembers the tokens of words."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level token has a character for each byte; an added one is plain text.
        length = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        length |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes = np.zeros(1 + max(length), np.int64)
        self.bytes[list(length)] = list(length.values())
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _joined(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words that stay apart when written one after the other, and how many each has."""
        raw, ids, sizes = data.tobytes(), [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(start), JOINED_WORDS):
            first, last = start[k : k + JOINED_WORDS], end[k : k + JOINED_WORDS]
            text = b"".join([raw[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)])
            found = np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            ids.append(found)
            # Tokens stand for all bytes, so their lengths tell where words end.
            upto = np.cumsum(self.bytes[found])
            sizes.append(np.bincount(np.searchsorted(np.cumsum(last - first), upto), minlength=len(first)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _single(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of any words, and how many each has."""
        found = [data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(found, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())), size

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        last = data[end - 1]
        apart = words.SPACE[data[start]] & (last > 0x20) & (last < 0x80)
        joined, single = self._joined(data, start[apart], end[apart]), self._single(data, start[~apart], end[~apart])
        size = np.concatenate([joined[1], single[1]])
        first = len(self.tokens) + np.cumsum(size) - size
        self.tokens = np.concatenate([self.tokens, joined[0], single[0]])
        hashes = np.concatenate([self.hashes, hashes[apart], hashes[~apart]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first, self.size = np.concatenate([self.first, first])[order], np.concatenate([self.size, size])[order]

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and how many each text has."""
        data, offsets = texts
        start = _word_starts(texts)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        end = np.append(start[1:], len(data))
        distinct, example, word = np.unique(words.Hasher(data)(start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        self._learn(distinct[new], data, start[example[new]], end[example[new]])
        at = np.searchsorted(self.hashes, distinct)
        size = self.size[at][word]
        upto = np.cumsum(size)
        ids = self.tokens[np.arange(upto[-1]) + np.repeat(self.first[at][word] - upto + size, size)]
        owner = np.searchsorted(offsets, start, side="right") - 1
        return ids, np.bincount(owner, weights=size, minlength=len(offsets) - 1).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """This worker's encoder; it outlives a task."""
    # Spark has a task on every core already, and the library's threads each keep memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(spec)


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int | None = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, four bytes a token) of every row of ``docs``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  ``end_id`` ends every document (None: nothing does).
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            start = 0
            for piece in words.slices(batch.column("text"), _ENCODED_BYTES):
                ids, size = _encoder(spec.value).encode(words.as_texts(piece))
                raw, at = ids.astype("<u4").tobytes(), [0, *(4 * np.cumsum(size)).tolist()]
                each = pa.array([raw[a:b] + end for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.record_batch([batch.column("doc_id").slice(start, len(piece)), each], ["doc_id", "ids"])
                start += len(piece)

    kind = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, kind)


# The code -------------------------------------------------------------------------


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code word: the least for these counts with none over ``longest`` (0: never used).

    Package-merge: in every round, symbols and pairs of the round before are
    sorted by weight; each time that one of the best holds a symbol, its word
    grows by a bit.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit in {longest} bits")
    length = np.zeros(len(counts), np.int64)
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    if len(order) == 1:
        length[order] = 1
    packages, single = np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate([weight, packages])
        rank = np.argsort(both, kind="stable")
        single.append(rank < len(weight))
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(order) - 2
    for flags in reversed(single):
        symbols = int(np.count_nonzero(flags[: max(0, chosen)]))
        length[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return length


def code_words(length: np.ndarray) -> np.ndarray:
    """The canonical code words: shorter ones first, and equally long ones in order of symbols."""
    order = np.lexsort((np.arange(len(length)), length))
    order = order[length[order] > 0]
    step = np.uint64(1) << (np.uint64(63) - length[order].astype(np.uint64))
    out = np.zeros(len(length), np.uint64)
    out[order] = (np.cumsum(step) - step) >> (np.uint64(63) - length[order].astype(np.uint64))
    return out


def decoding_table(length: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """For every value of the next ``longest`` bits: the symbol that they begin with (above 5 bits) and its length."""
    order = np.lexsort((np.arange(len(length)), length))
    order = order[length[order] > 0]
    table = np.repeat(order << 5 | length[order], 1 << (longest - length[order]))
    return np.append(table, np.zeros((1 << longest) - len(table), np.int64)).astype(np.uint32)


def pack(ids: np.ndarray, size: np.ndarray, length: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bits of several documents, each from a full byte on; where each begins (in bytes, with the end); the bit offset of every token."""
    bits = length[ids]
    upto = np.append(0, np.cumsum(bits))
    last = np.cumsum(size)
    own = upto[last] - upto[last - size]
    begin = np.append(0, np.cumsum(-(-own // 8)))
    at = upto[:-1] + np.repeat(8 * begin[:-1] - upto[last - size], size)
    value = code[ids] << (np.uint64(64) - bits.astype(np.uint64) - (at & 31).astype(np.uint64))
    # Tokens never share a bit, so adding their halves is exact.
    count = int(begin[-1]) // 4 + 3
    packed = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), count)
    packed += np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
    return packed.astype(">u4").tobytes(), begin, at


def unpack(bits: bytes, checkpoints: np.ndarray, size: np.ndarray, table: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """All ids of a block; ``size`` tells the tokens of each document."""
    raw = np.append(np.frombuffer(bits, np.uint8), np.zeros(4, np.uint8)).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    stretches = -(-size // STRIDE)
    first = np.cumsum(stretches) - stretches
    within = (np.arange(len(checkpoints)) - np.repeat(first, stretches)) * STRIDE
    to = np.repeat(np.cumsum(size) - size, stretches) + within
    left = np.minimum(np.repeat(size, stretches) - within, STRIDE)
    # The longest stretches come first, so that those still open stay in front.
    order = np.argsort(-left, kind="stable")
    at, to = checkpoints[order].astype(np.int64), to[order]
    open_at = np.searchsorted(-left[order], -np.arange(STRIDE), side="left")
    out = np.zeros(int(size.sum()), np.uint32)
    for step in range(STRIDE):
        n = int(open_at[step])
        if not n:
            break
        found = table[(window[at[:n] >> 3] << (at[:n] & 7).astype(np.uint32)) >> np.uint32(32 - longest)]
        out[to[:n] + step] = found >> 5
        at[:n] += found & 31
    return out


# Files ------------------------------------------------------------------------------


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for piece in words.slices(batch.column("ids"), _CODED_BYTES):
            found = np.bincount(words.as_texts(piece).data.view("<u4"))
            if len(found) > len(counts):
                counts = np.append(counts, np.zeros(len(found) - len(counts), np.int64))
            counts[: len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _coded(length: np.ndarray, bounds: np.ndarray):
    """Maps ``doc_id`` and ``ids`` to ``part``, ``doc_id``, ``n``, ``bits`` and ``checkpoints`` of each document."""
    code = code_words(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in words.slices(batch.column("ids"), _CODED_BYTES):
                doc_id = batch.column("doc_id").slice(start, len(piece))
                start += len(piece)
                part = np.searchsorted(bounds, doc_id.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False))
                data, offsets = words.as_texts(piece)
                ids, size = data.view("<u4"), np.diff(offsets) // 4
                packed, begin, at = pack(ids, size, length, code)
                last = np.cumsum(size)
                edges = begin.tolist()
                bits = [packed[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
                checkpoints = [(at[b - n : b : STRIDE] - 8 * a).astype("<u4").tobytes() for a, b, n in zip(edges[:-1], last, size, strict=True)]
                yield pa.record_batch([pa.array(part.astype(np.int32)), doc_id, pa.array(size), pa.array(bits, pa.binary()), pa.array(checkpoints, pa.binary())], ["part", "doc_id", "n", "bits", "checkpoints"])

    return run


_BLOCK = "part int, before long, doc_id array<long>, size array<long>, bits binary, checkpoints binary"


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Join coded documents, which come in order, to blocks of at most so many tokens or one
    document; ``before`` counts the tokens of the part before a block."""
    part, before, tokens, rows = -1, 0, 0, []

    def block() -> pa.RecordBatch:
        checkpoints, base = [], 0
        for r in rows:
            checkpoints.append(np.frombuffer(r["checkpoints"], "<u4").astype("<u8") + np.uint64(base))
            base += 8 * len(r["bits"])
        values = [part, before, [r["doc_id"] for r in rows], [r["n"] for r in rows], b"".join(r["bits"] for r in rows), np.concatenate(checkpoints).tobytes()]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["part", "before", "doc_id", "size", "bits", "checkpoints"])

    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["part"] != part or tokens + row["n"] > most):
                yield block()
                before, tokens, rows = (before + tokens if row["part"] == part else 0), 0, []
            part = row["part"]
            tokens += row["n"]
            rows.append(row)
    if rows:
        yield block()


def write_token_files(encoded: DataFrame, path: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write ``encoded`` (``doc_id``, and ``ids`` as of ``encode_texts``) as token files to the new folder ``path``."""
    spark = encoded.sparkSession
    encoded = written_table(encoded)
    # One row for every id in use, and vocabularies have LONGEST bits at most.
    found = encoded.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 + max(found.column("id").to_pylist(), default=0), np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    length = code_lengths(counts)
    spark.createDataFrame(pa.table({"id": np.flatnonzero(length), "bits": length[length > 0]})).coalesce(1).write.parquet(f"{path}/codes")

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // PART_TOKENS + 1)
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = np.array(encoded.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [], np.int64)
    coded = encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(_coded(length, np.unique(bounds)), "part int, doc_id long, n long, bits binary, checkpoints binary")
    ordered = coded.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, block_tokens), _BLOCK).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").select("part", F.aggregate("size", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    sizes.groupBy("part").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/parts")


def _decoded(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = np.array(row["size"], np.int64)
                ids = unpack(row["bits"], np.frombuffer(row["checkpoints"], "<u8"), size, table.value)
                last = np.cumsum(size)
                raw, edges = ids.astype("<u4").tobytes(), [0, *(4 * last).tolist()]
                each = pa.array([raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
                start = row["before"] + row["tokens_before"] + last - size
                yield pa.record_batch([pa.array(row["doc_id"], pa.int64()), pa.array(start), each], ["doc_id", "start", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (binary, four bytes a token) of every document."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    length = np.zeros(1 + max(codes.column("id").to_pylist(), default=0), np.int64)
    length[codes.column("id").to_numpy()] = codes.column("bits").to_numpy()
    table = spark.sparkContext.broadcast(decoding_table(length))
    # One row per part, each of millions of tokens.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = spark.read.parquet(f"{path}/parts").select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tokens_before"))
    return spark.read.parquet(f"{path}/blocks").join(begin, "part").mapInArrow(_decoded(table), "doc_id long, start long, ids binary")


def byte_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the byte-level one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and read them back: place, size and checksum of every document's ids."""
    path = f"{shared_folder(spark)}/cartwheel/tokens-{uuid.uuid4().hex}"
    write_token_files(encode_texts(read_table(spark, tables_dir, "documents"), byte_tokenizer()), path)
    size = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
