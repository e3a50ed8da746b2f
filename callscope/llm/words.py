"""Words and word n-grams of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; its bytes are taken unchanged (or with A-Z lower-cased).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same set as a regular expression, for Spark's functions.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = {1: np.uint64(0xD6E8FEB86659FD93), 2: np.uint64(0xA0761D6478BD642F)}
_BACK = np.uint64(pow(int(_STEPS[1]), -1, 1 << 64))
_SLICE = 200_000


class Words(NamedTuple):
    """hashes, begin and end (byte positions) have one entry a word; first[t] is the first word of text t."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODES[_IS_SPACE] = 0


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each begins (one more entry than texts); null is empty."""
    array = texts.cast(pa.large_string())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    array = array.fill_null("")
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Find and hash all words of the texts."""
    data, at = text_bytes(texts)
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _IS_SPACE[data]
    begins = ~space[:-1]
    begins[1:] &= space[:-2]
    starts = at[:-1][at[:-1] < at[1:]]
    begins[starts] = ~space[starts]
    ends = ~space[:-1] & space[1:]
    ends[starts[starts > 0] - 1] = ~space[starts[starts > 0] - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    hashes = np.empty(len(begin), np.uint64)
    powers = back = np.zeros(0, np.uint64)
    for i in range(0, len(begin), _SLICE):
        b = begin[i : i + _SLICE]
        stop = end[min(i + _SLICE, len(begin)) - 1]
        if stop - b[0] > len(powers):
            powers, back = (np.cumprod(np.full(stop - b[0], x)) for x in (_STEPS[1], _BACK))
        # Powers count from the slice's start; those before the word are taken back.
        sums = np.add.reduceat(codes[data[b[0] : stop]] * powers[: stop - b[0]], b - b[0])
        sums[1:] *= back[b[1:] - b[0] - 1]
        hashes[i : i + _SLICE] = sums
    hashes = mix(hashes + (end - begin).astype(np.uint64) * _BASE)
    return Words(hashes, begin, end, np.searchsorted(begin, at))


def ngrams(words: Words, n: int, family: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each word on, and whether they all lie in one text; family picks the hash."""
    size = len(words.hashes)
    out = np.zeros(size, np.uint64)
    for k in range(min(n, size)):
        out[: size - k] = out[: size - k] * _STEPS[family] + words.hashes[k:]
    whole = np.arange(size) + n <= np.repeat(words.first[1:], np.diff(words.first))
    return mix(out), whole


def in_parts(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `most` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
