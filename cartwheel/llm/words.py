"""Words, lines and byte strings of many texts at once, as numpy arrays.

Tasks see texts as Arrow string arrays.  Their UTF-8 bytes already lie in one
buffer, so words are found and hashed there for all texts together, without a
Python object per word.  Words are runs of characters other than the ASCII
white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:size]


class Texts(NamedTuple):
    """The UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    """View an Arrow string or binary array; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[at[0] : at[-1]], at - at[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of a string array, each of about ``size`` bytes or one text."""
    if not len(column):
        return
    offsets = as_texts(column).offsets
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield column.slice(start, end - start)
        start = end


class Hasher:
    """Hashes of any substrings of some bytes, from one pass over them.

    The hash of a string doesn't depend on where it lies.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        terms = values[data]
        terms *= _power_table(_BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Spans(NamedTuple):
    """Substrings: the text each lies in, and its start and end in ``data``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words_of(texts: Texts, between: np.ndarray = SPACE) -> Spans:
    """The maximal runs of bytes that aren't ``between`` words."""
    data, offsets = texts
    inside = ~between[data]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    return Spans(np.searchsorted(offsets, start, side="right") - 1, start, np.flatnonzero(last) + 1)


def lines_of(texts: Texts) -> Spans:
    """The newline-separated lines of each text; an empty text has one empty line."""
    data, offsets = texts
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    every = np.arange(len(offsets) - 1)
    text = np.concatenate([every, owner])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    ends = np.concatenate([offsets[1:], breaks])
    return Spans(text, start, ends[np.lexsort((ends, np.concatenate([every, owner])))])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive word hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    found = hashes[:count].copy()
    for k in range(1, size):
        found *= np.uint64(0xC6A4A7935BD1E995)
        found += hashes[k : k + count]
    return mix(found)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    often = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Consecutive values as one list per count."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
