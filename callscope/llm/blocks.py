"""Questions about the whole corpus, asked and answered block by block.

Texts are dealt into blocks of a few MB. Each block sends the distinct keys
that it holds (word or n-gram hashes), once each, with a value; a second
grouping by key range combines the values of equal keys and answers every
block for each of its keys. However often a key occurs in the corpus, a block
sends it once, so no key makes a large group, and a row carries thousands of
keys. Answers are in the order of the block's sorted keys, so a lost task can
be run again at any time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "range int, block int, keys binary, more binary, value binary"
ANSWERS = "block int, range int, kind int, answer binary"
BLOCK_BYTES = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, and so on: the high bytes of small numbers compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: str | type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(dtype).reshape(-1)


def joined(cells: list[bytes], dtype: str | type) -> np.ndarray:
    """The values of all cells in a row."""
    return np.concatenate([np.zeros(0, dtype), *(unpack(c, dtype) for c in cells)])


def joined_keys(cells: list[bytes], dtype: str | type = np.uint64) -> np.ndarray:
    """The keys of all cells, which hold each key less the one before it."""
    return np.concatenate([np.zeros(0, dtype), *(np.cumsum(unpack(c, dtype), dtype=dtype) for c in cells)])


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the place of each hash among them.

    Sorts the upper bits of the hashes with their positions as lower bits, which
    is faster than sorting positions by hash.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(hashes), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


def dealt(df: DataFrame) -> DataFrame:
    """df dealt by block. A union of such tables needs no further shuffle, and Spark makes each only once in a query."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")


def in_blocks(docs: DataFrame, columns: list[str], block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The columns of all rows with their block's number, and the number of blocks; needs doc_id and text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    return docs.select(*columns, block.alias("block")), count


def ask(block: int, count: int, keys: np.ndarray, value: np.ndarray, more: np.ndarray | None = None, bits: int = 64) -> pa.Table:
    """One row for each range of the sorted keys. more: further bits of the keys; bits: how many to send of a key beyond its range."""
    edges = np.searchsorted(_range(keys, count), np.arange(count + 1))
    sent = keys if bits == 64 else (keys * np.uint64(count) >> np.uint64(64 - bits)).astype(_key_type(bits))
    full = np.flatnonzero(np.diff(edges))
    steps = np.diff(sent, prepend=sent.dtype.type(0))
    steps[edges[full]] = sent[edges[full]]
    cut = lambda a: [pack(a[edges[r] : edges[r + 1]]) for r in full] if a is not None else [None] * len(full)
    return pa.table({
        "range": pa.array(full, pa.int32()), "block": pa.array(np.full(len(full), block), pa.int32()),
        "keys": pa.array(cut(steps), pa.binary()), "more": pa.array(cut(more), pa.binary()), "value": pa.array(cut(value), pa.binary()),
    })


def _key_type(bits: int) -> type:
    return np.uint32 if bits <= 32 else np.uint64


def _range(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def answer(questions: DataFrame, value: str, reply: Callable[[np.ndarray, np.ufunc], np.ndarray], combine: str = "add", kind: int = 0, bits: int = 64) -> DataFrame:
    """Answer all questions.

    value: NumPy type of the values; combine: "add" or "minimum" over equal
    keys; reply(combined, own) gives each key's answer from the combined value
    and the block's own.
    """

    def replies(table: pa.Table) -> pa.Table:
        keys = joined_keys(table["keys"].to_pylist(), _key_type(bits))
        own = joined(table["value"].to_pylist(), value)
        if table["more"].null_count:
            order = np.argsort(keys)
            new = np.diff(keys[order]) != 0
        else:
            more = joined(table["more"].to_pylist(), np.uint32)
            order = np.lexsort((more, keys))
            new = (np.diff(keys[order]) != 0) | (np.diff(more[order]) != 0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        whole = getattr(np, combine).reduceat(own[order].astype(np.int64), starts)
        combined = np.empty(len(keys), np.int64)
        combined[order] = np.repeat(whole, np.diff(np.append(starts, len(keys))))
        said = reply(combined, own)
        width = np.dtype(_key_type(bits)).itemsize
        edges = np.cumsum([0, *(len(k) // width for k in table["keys"].to_pylist())])
        return pa.table({
            "block": table["block"], "range": table["range"], "kind": pa.array(np.full(len(table), kind), pa.int32()),
            "answer": pa.array([pack(said[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
        })

    return questions.groupBy("range").applyInArrow(replies, ANSWERS)


def answers_of(table: pa.Table, kind: int, dtype: str) -> np.ndarray:
    """The answers to one block's questions, in the order of its sorted keys."""
    rows = sorted((r, a) for k, r, a in zip(*(table[c].to_pylist() for c in ("kind", "range", "answer")), strict=True) if k == kind)
    return joined([a for _, a in rows], dtype)
