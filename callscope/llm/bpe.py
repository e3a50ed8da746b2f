"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The leaves of a word's tree are its adjacent pairs, valued by merge rank and
place, so the root is the leftmost pair of the lowest rank. A merge changes up
to three leaves and the nodes above them. The trees of all new words of a
batch with about the same length are kept side by side in one array and merge
in step.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import in_parts

_NONE = np.int64(2**62)
_KEPT = 400_000
#: From so many bytes on, words are merged one at a time: too few have that length to share the cost of array operations.
_LONG_WORD = 1024


class Vocabulary(NamedTuple):
    """What encoding needs of a tokenizer file."""

    tokens: list[str]  # by id
    pairs: np.ndarray  # sorted, left id * 65536 + right id
    ranks: np.ndarray  # of each pair
    merged: np.ndarray  # id of each rank's result
    inner: np.ndarray  # id of each byte within a word
    final: np.ndarray  # id of each byte at a word's end
    pattern: str
    special: dict[str, int]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file: lower-casing byte-level BPE with a word-end suffix and ids below 65,536."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    model, end = data["model"], data["model"]["end_of_word_suffix"]
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *special.values()]))
    for token, k in (ids | special).items():
        tokens[k] = token
    pairs = np.array([ids[a] * 65536 + ids[b] for a, b in model["merges"]], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        tokens, pairs[order], order.astype(np.int64), np.array([ids[a + b] for a, b in model["merges"]], np.int64),
        np.array([ids[c] for c in byte_characters()]), np.array([ids[c + end] for c in byte_characters()]),
        data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], special,
    )


class Ragged(NamedTuple):
    """Many short arrays in one: where each begins in `flat`, and its size."""

    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        """The arrays at rows, one after another."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        return Ragged(self.flat[np.repeat(self.starts[rows] - starts, sizes) + np.arange(ends[-1] if len(ends) else 0)], starts, sizes)

    def plus(self, flat: np.ndarray, sizes: np.ndarray) -> Ragged:
        """With further arrays at the end."""
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        return Ragged(np.concatenate([self.flat, flat]), np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes]))


def _none() -> Ragged:
    return Ragged(*[np.zeros(0, np.int64)] * 3)


def _merge_words(words: list[bytes], size: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words of up to `size` bytes, in a row, and how many each has; size is a power of two."""
    bits = np.int64(size.bit_length())
    count, pairs = len(words), vocabulary.pairs
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    row, place = np.repeat(np.arange(count), lengths), np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids = np.full((count, size + 1), -1, np.int64)
    ids[row, place] = vocabulary.inner[data]
    ids[np.arange(count), lengths - 1] = vocabulary.final[data[np.cumsum(lengths) - 1]]
    after = np.tile(np.arange(1, size + 2), (count, 1))
    before = np.tile(np.arange(-1, size), (count, 1))
    alive = ids[:, :size] >= 0

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = left * 65536 + right
        found = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (pairs[found] == key), (vocabulary.ranks[found] << bits) | at, _NONE)

    tree = np.full((count, 2 * size), _NONE, np.int64)
    tree[:, size:] = leaf(ids[:, :size], ids[:, 1:], np.arange(size))
    for node in range(size - 1, 0, -1) if size <= 64 else ():
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    level = size // 2
    while size > 64 and level:
        tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(count, level, 2).min(2)
        level //= 2

    rows = np.flatnonzero(tree[:, 1] < _NONE)
    while len(rows):
        root = tree[rows, 1]
        at = root & ((np.int64(1) << bits) - 1)
        ids[rows, at] = vocabulary.merged[root >> bits]
        gone = after[rows, at]
        behind, front = np.minimum(after[rows, gone], size), before[rows, at]
        after[rows, at], before[rows, behind], alive[rows, gone] = behind, at, False
        tree[rows, size + gone] = _NONE
        tree[rows, size + at] = leaf(ids[rows, at], ids[rows, behind], at)
        has = front >= 0
        tree[rows[has], size + front[has]] = leaf(ids[rows[has], front[has]], ids[rows[has], at[has]], front[has])
        for changed, which in ((gone, rows), (at, rows), (front[has], rows[has])):
            node = (size + changed) >> 1
            while node.size and node[0]:
                tree[which, node] = np.minimum(tree[which, 2 * node], tree[which, 2 * node + 1])
                node = node >> 1
        rows = rows[tree[rows, 1] < _NONE]
    return ids[:, :size][alive], alive.sum(1)


def _merge_long_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Token ids of one word, by the same tree in plain lists."""
    count = len(word)
    size = 1 << (count - 1).bit_length()
    ranks, merged = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist(), strict=True)), vocabulary.merged.tolist()
    ids = [*vocabulary.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(vocabulary.final[word[-1]])]
    before, after = list(range(-1, count)), list(range(1, count + 1))
    none = len(merged) * size

    def leaf(at: int) -> int:
        rank = ranks.get(ids[at] * 65536 + ids[after[at]]) if after[at] < count else None
        return none if rank is None else rank * size + at

    tree = [none] * size + [leaf(at) for at in range(count)] + [none] * (size - count)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        rank, at = divmod(tree[1], size)
        gone = after[at]
        ids[at], ids[gone] = merged[rank], -1
        after[at] = after[gone]
        before[after[at]] = at
        for place, value in ((gone, none), (at, leaf(at)), *([(before[at], leaf(before[at]))] if at else [])):
            node = size + place
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                tree[node] = value
    return [k for k in ids if k >= 0]


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> Ragged:
    """Token ids of each word (not empty), merged in order of rank, leftmost first."""
    lengths = np.array([len(w) for w in words], np.int64)
    sizes = np.int64(1) << np.ceil(np.log2(np.maximum(lengths, 4))).astype(np.int64)
    out, place = _none(), np.empty(len(words), np.int64)
    for size in np.unique(sizes):
        own, step = np.flatnonzero(sizes == size), max(1, (1 << 17) // int(size))
        for i in range(0, len(own), step):
            part = own[i : i + step]
            place[part] = len(out.sizes) + np.arange(len(part))
            if size < _LONG_WORD:
                out = out.plus(*_merge_words([words[k] for k in part], int(size), vocabulary))
            else:
                coded = [_merge_long_word(words[k], vocabulary) for k in part]
                out = out.plus(np.array([*itertools.chain.from_iterable(coded)], np.int64), np.array([*map(len, coded)], np.int64))
    return Ragged(out.flat, out.starts[place], out.sizes[place])


class Encoder:
    """Encodes texts; remembers the ids of the stretches between white space that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.pattern)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.index = {f"\n{token}": k for k, token in enumerate(special)}
        self.ids = _none().plus(np.array([*special.values()], np.int64), np.ones(len(special), np.int64))

    def stretches(self, text: str) -> list[str]:
        """Normalised text between white space; special tokens are marked by a line feed."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [s for k, part in enumerate(parts) for s in ([f"\n{part}"] if k % 2 else self.stretches(part))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return regex.sub(r"\s+", " ", text).split(" ") if re.search("[\x1c-\x1f]", text) else text.split()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one more entry than texts)."""
        if len(self.index) > _KEPT:
            self.forget()
        split = [self.stretches(t) if t else [] for t in texts]
        index = self.index
        new = [s for s in set(itertools.chain.from_iterable(split)) if s not in index]
        found = [self.pattern.findall(s) for s in new]
        words = {w: k for k, w in enumerate(set(itertools.chain.from_iterable(found)))}
        coded = encode_words([w.encode() for w in words], self.vocabulary)
        counts = np.array([len(own) for own in found], np.int64)
        parts = coded.take(np.fromiter((words[w] for own in found for w in own), np.int64))
        edges = np.concatenate([[0], np.cumsum(parts.sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        index.update(zip(new, range(len(index), len(index) + len(new)), strict=True))
        self.ids = self.ids.plus(parts.flat, np.diff(edges))
        all_ids = self.ids.take(np.fromiter(map(index.__getitem__, itertools.chain.from_iterable(split)), np.int64))
        ends = np.concatenate([[0], np.cumsum(all_ids.sizes)])
        return all_ids.flat.astype(np.int32), ends[np.cumsum([0, *map(len, split)])]


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded (the ids' tokens joined by one space) for every row.

    tokenizer: path of a file as read_vocabulary takes it. Null and empty texts
    have no ids. Special tokens in a text are one id each; none are added.
    Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)

    def run(batches):
        encoder, tokens = Encoder(vocabulary), pa.array(vocabulary.tokens)
        for batch in batches:
            for part in in_parts(batch, "text"):
                flat, ends = encoder.encode(part["text"].to_pylist())
                ends = pa.array(ends, pa.int32())
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(pa.array(flat))), " ")
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(ends, pa.array(flat)), "decoded": decoded})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
