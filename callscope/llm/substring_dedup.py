"""Remove passages that an earlier document has already said.

Two equal passages of LONG words can begin at any two positions. Windows of
ANCHOR words are hashed only at positions that are in COVER modulo PERIOD;
because COVER is a difference cover, some shift below PERIOD brings both
passages to such a position at the same time, so every passage that occurs
twice shares an anchor. Only windows of LONG words around shared anchors are
then compared over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import ANSWERS, BLOCK_BYTES, QUESTIONS, answer, answers_of, ask, in_blocks
from callscope.llm.words import Words, ngrams, split_words

LONG, PERIOD, COVER = 13, 7, (0, 1, 3)
ANCHOR = LONG - PERIOD + 1
_NO_ID = np.iinfo(np.int64).max


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors and their hashes."""
    hashes, whole = ngrams(words, ANCHOR)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
    return at, hashes[at]


def _sorted_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions by hash, where each distinct hash begins, the distinct hashes, and in how many texts (2: more)."""
    at, hashes = _anchors(words)
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    text = words.text_of_word()[at]
    last = np.append(starts[1:], len(at)) - 1
    return at, starts, hashes[starts], (1 + (text[starts] != text[last[: len(starts)]])).astype(np.uint8)


def _windows(words: Words, ids: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows that hold a shared anchor, by hash: position, where each distinct one begins, its hash, more bits of it, smallest id."""
    at, starts, _, _ = _sorted_anchors(words)
    hit = np.zeros(len(words.hashes) + PERIOD, np.int32)
    hit[at[np.repeat(shared.astype(bool), np.diff(np.append(starts, len(at))))]] = 1
    ahead = np.cumsum(hit, dtype=np.int32)
    near = ahead[PERIOD - 1 : -1] - ahead[: -PERIOD] + hit[:-PERIOD] > 0
    keys, whole = ngrams(words, LONG)
    at = np.flatnonzero(near & whole)
    more = ngrams(words, LONG, family=2)[0][at].astype(np.uint32)
    order = np.lexsort((more, keys[at]))
    at, more = at[order], more[order]
    keys = keys[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(keys) != 0) | (np.diff(more) != 0)
    starts = np.flatnonzero(new)
    owner = ids[words.text_of_word()[at]]
    least = np.minimum.reduceat(owner, starts) if len(at) else owner
    return at, starts, keys[starts], more[starts], least


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the words that a passage of an earlier document covers.

    A word goes if some LONG consecutive words of its document that include it
    also stand in a document with a smaller doc_id; passages are judged on the
    input, not on what is left. Returns doc_id, text (kept words joined by one
    space), n_words and n_removed for every row. Null texts have no words. A
    row without doc_id counts as later than all others; rows with equal doc_id
    don't affect one another. Other columns are ignored.
    """
    rows, count = in_blocks(docs, [F.col("doc_id").cast("long").alias("doc_id"), "text"], block_bytes)
    by_block = rows.groupBy("block")

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, _, keys, texts = _sorted_anchors(split_words(table["text"]))
        return ask(table["block"][0].as_py(), count, keys, texts, bits=32)

    def ask_windows(table: pa.Table, said: pa.Table) -> pa.Table:
        if not len(table) or not len(said):
            return pa.table({n: pa.array([], t) for n, t in zip(("range", "block", "keys", "more", "value"), (pa.int32(), pa.int32(), *[pa.binary()] * 3), strict=True)})
        _, _, keys, more, least = _windows(split_words(table["text"]), _ids(table), answers_of(said, 0, "u1"))
        return ask(table["block"][0].as_py(), count, keys, least, more)

    def keep(table: pa.Table, said: pa.Table) -> pa.Table:
        words, ids = split_words(table["text"]), _ids(table)
        edge = np.zeros(len(words.hashes) + 1, np.int32)
        if len(said):
            at, starts, _, _, least = _windows(words, ids, answers_of(said, 0, "u1"))
            each = np.diff(np.append(starts, len(at)))
            earlier = np.repeat(answers_of(said, 1, "u1").astype(bool), each) | (ids[words.text_of_word()[at]] > np.repeat(least, each))
            np.add.at(edge, at[earlier], 1)
            np.add.at(edge, at[earlier] + LONG, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        texts = []
        for text, first, last, n in zip(table["text"].to_pylist(), words.first[:-1], words.first[1:], removed, strict=True):
            own = (text or "").encode().split()
            texts.append(b" ".join(own if not n else [w for w, x in zip(own, gone[first:last].tolist(), strict=True) if not x]).decode())
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    shared = answer(by_block.applyInArrow(ask_anchors, QUESTIONS), "u1", lambda texts, own: (texts > 1).astype(np.uint8), bits=32)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, QUESTIONS)
    earlier = answer(windows, "i8", lambda least, own: (least < own).astype(np.uint8), combine="minimum", kind=1)
    return by_block.cogroup(shared.unionByName(earlier).groupBy("block")).applyInArrow(keep, "doc_id long, text string, n_words long, n_removed long")
