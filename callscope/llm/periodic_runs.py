"""Find stretches of text that repeat with a fixed period, such as a line printed over and over.

Every suffix of a text is sorted by prefix doubling, which also names all
stretches of 2**k words: equal names, equal words. Blocks of 2**k words, one
every half block, then ask for their next occurrence in the window of 2**k
words after their start: the least text position above their own among the
suffixes that begin with the block, found by a range successor in a wavelet
tree over the suffix array. The occurrences of a block in such a window are
an arithmetic progression, and its difference is the period of any run that
holds two of them. A run of LEAST_TIMES periods always holds such a block
with its next occurrence, so no run is missed. The names also tell how far
the period goes on to both sides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import Words, in_parts, mix, split_words

LEAST_WORDS, LEAST_TIMES = 6, 4
_RUNS = "runs array<struct<start: long, length: long, period: long>>"


class Runs(NamedTuple):
    """Runs in order of start, then period; start is a word of all texts in a row."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def block_names(words: Words) -> list[np.ndarray]:
    """names[k][i] is equal for equal stretches of 2**k words of one text, and is the place of the first suffix that begins with it.

    A stretch that its text's end cuts short has a name of its own. The last
    names differ for all suffixes. One more entry, -1, ends each array.
    """
    size = len(words.hashes)
    text = words.text_of_word()
    symbols = mix(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    ends = words.first[1:][text]
    name, active, group, follow, width = np.zeros(size + 1, np.int32), np.arange(size), np.zeros(size, np.int64), symbols, 0
    name[-1] = -1
    names = []
    while len(active):
        order = np.argsort(follow, kind="stable") if not names else np.lexsort((follow, group))
        active, group, follow = active[order], group[order], follow[order]
        new = np.ones(len(active), bool)
        new[1:] = (np.diff(group) != 0) | (follow[1:] != follow[:-1])
        place = np.arange(len(active))
        outer = np.ones(len(active), bool)
        outer[1:] = np.diff(group) != 0
        within = place - np.maximum.accumulate(np.where(outer, place, 0))
        fresh = np.maximum.accumulate(np.where(new, place, 0))
        name = name.copy()
        name[active] = group + within[fresh]
        names.append(name)
        width = width * 2 or 1
        alone = new & np.append(new[1:], True)
        active = np.sort(active[~alone])
        group = name[active].astype(np.int64)
        after = active + width
        follow = np.where(after < ends[active], name[np.minimum(after, size)], -1)
    return names


class WaveletTree:
    """Values below 2**bits, stored bit by bit: level by level, those with a 0 go before those with a 1."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one, dtype=np.int32)]))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The least value greater than `above` at the places from low to high (without high), or -1."""
        start, stop, rank, limit = low, high, np.zeros(len(low), np.int64), above + 1
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            a, b = zeros[start], zeros[stop]
            one = (limit >> bit & 1).astype(bool)
            rank += np.where(one, b - a, 0)
            start, stop = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + stop - b, b)
        found = (rank < high - low) & (limit < 1 << self.bits)
        start, stop, value = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            a, b = zeros[start], zeros[stop]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            start, stop = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + stop - b, b)
        return np.where(found, value, -1)


def _periods(words: Words, names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that come again within their own length, and after how many words."""
    size, longest = len(words.hashes), int(np.diff(words.first).max())
    suffixes = np.empty(size, np.int64)
    suffixes[names[-1][:-1]] = np.arange(size)
    again = np.full(size, size, np.int64)
    first = names[0][:-1]
    order = np.argsort(first, kind="stable")
    same = first[order[1:]] == first[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    ends = np.repeat(words.first[1:], np.diff(words.first))
    tree, blocks, periods = None, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, name in enumerate(names):
        width = 1 << k
        if k and width // 2 * LEAST_TIMES >= longest:
            break
        # A block can only come again within `width` words if each of its words does.
        far = np.concatenate([[0], np.cumsum(again > width)])
        at = np.arange(0, size, max(1, width // 2))
        at = at[at + width <= ends[at]]
        at = at[far[at + width] == far[at]]
        if len(at):
            tree = tree or WaveletTree(suffixes)
            low = name[at].astype(np.int64)
            following = tree.successor(low, np.searchsorted(name[suffixes], low, side="right"), at)
            near = (following >= 0) & (following <= at + width)
            blocks.append(at[near])
            periods.append((following - at)[near])
    return np.concatenate(blocks), np.concatenate(periods)


def find_runs(words: Words) -> Runs:
    """All runs of LEAST_WORDS words and LEAST_TIMES periods or more that no neighbouring word extends."""
    size = len(words.hashes)
    if not size:
        return Runs(*[np.zeros(0, np.int64)] * 3)
    names = block_names(words)
    at, period = _periods(words, names)
    begin, end, first = at, at, words.first[words.text_of_word()[at]]
    for k, name in reversed([*enumerate(names)]):
        more = name[end] == name[np.minimum(end + period, size)]
        end = end + (more << k)
        back = begin - (1 << k)
        more = (back >= first) & (name[back] == name[back + period])
        begin = np.where(more, back, begin)
    length = end + period - begin
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    begin, period, length = np.unique(np.stack([begin, period, length])[:, long], axis=1)
    return Runs(begin, length, period)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find each text's runs and keep only their first period.

    A run is a stretch of words in which words `period` apart are identical,
    for the smallest such period, with LEAST_WORDS words and LEAST_TIMES
    periods or more, that no neighbouring word extends. Returns doc_id, text
    (the words that no run holds after its first period, joined by one space),
    n_words and runs (start, length, period in words, by start, then period)
    for every row. Null and empty texts have no words; rows with equal or no
    doc_id are texts of their own. Other columns are ignored. A text is
    searched as a whole, which takes about 300 bytes of memory a word.
    """

    def run(batches):
        for batch in batches:
            for part in in_parts(batch, "text"):
                words = split_words(part["text"])
                found = find_runs(words)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, found.start + found.period, 1)
                np.add.at(edge, found.start + found.length, -1)
                kept = np.cumsum(edge)[:-1] == 0
                dropped = np.diff(np.concatenate([[0], np.cumsum(~kept)])[words.first])
                texts = []
                for text, a, b, n in zip(part["text"].to_pylist(), words.first[:-1], words.first[1:], dropped, strict=True):
                    own = (text or "").encode().split()
                    texts.append(b" ".join([w for w, k in zip(own, kept[a:b].tolist(), strict=True) if k] if n else own).decode())
                edges = np.searchsorted(found.start, words.first)
                start = found.start - np.repeat(words.first[:-1], np.diff(edges))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, found.length, found.period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, text string, n_words long, {_RUNS}")
