"""Align the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes, so they can be cut wherever tokens
of both end together. The cuts are found by divide and conquer: the end next
to the middle of an interval that the other side shares, looked up by bisect,
halves the interval; an interval without any is a group of its own. All
intervals of a batch of texts are halved in step.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.bpe import byte_characters
from callscope.llm.words import in_parts, text_bytes

#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(NamedTuple):
    """encode gives the ids of texts, with a space before each; pieces has the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: pa.Array


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary in JSON; special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {t["content"] for t in data["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in data["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (1 + max(ranks.values()))
    for piece, k in ranks.items():
        pieces[k] = piece
    model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [model.encode_ordinary(f" {t}") for t in texts], pa.array(pieces, pa.large_binary()))


def piece_level(path: str) -> Tokenizer:
    """A SentencePiece model that adds the space itself and has a piece for each byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spell = lambda k: bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pa.array([*map(spell, range(model.vocab_size()))], pa.large_binary()))


class Tokens(NamedTuple):
    """Ids of many texts in a row, where each text's begin (one more entry than texts), and the byte at which each ends."""

    ids: np.ndarray
    first: np.ndarray
    ends: np.ndarray

    def of(self, kept: np.ndarray) -> Tokens:
        """Without the tokens of the texts that aren't kept."""
        sizes = np.diff(self.first)
        ids, lengths = (x[np.repeat(kept, sizes)] for x in (self.ids, np.diff(self.ends, prepend=0)))
        return Tokens(ids, np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))]), np.cumsum(lengths))


def _tokens(texts: list[str], tokenizer: Tokenizer, wanted: tuple[np.ndarray, np.ndarray]) -> tuple[Tokens, np.ndarray]:
    """Tokens of the texts, and which texts they spell exactly. wanted: the bytes and their texts' begins."""
    coded = tokenizer.encode(texts)
    ids = np.fromiter(itertools.chain.from_iterable(coded), np.int32)
    first = np.cumsum([0, *map(len, coded)])
    spelled = tokenizer.pieces.take(pa.array(ids))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[1 : len(ids) + 1] if len(ids) else np.zeros(0, np.int64)
    data = np.frombuffer(spelled.buffers()[2], np.uint8) if len(ids) else np.zeros(0, np.uint8)
    begins, (whole, at) = np.concatenate([[0], ends])[first], wanted
    exact = np.diff(begins) == np.diff(at)
    same = np.repeat(exact, np.diff(at))
    wrong = np.zeros(len(whole) + 1, np.int64)
    wrong[1:][same] = whole[same] != data[: begins[-1]][np.repeat(exact, np.diff(begins))]
    return Tokens(ids, first, ends), exact & (np.diff(np.cumsum(wrong)[at]) == 0)


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which tokens of a end where one of b does. a, b: increasing ends; first: where each text begins in a; texts end together."""
    low, high, cuts = first[:-1], first[1:], [np.zeros(0, np.int64)]
    while len(low := (kept := np.stack([low, high])[:, low < high])[0]):
        high = kept[1]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, reach = np.arange(len(low)), 0
        while len(open_):
            for at in (middle[open_] + reach, middle[open_] - reach):
                own = np.flatnonzero((at >= low[open_]) & (at < high[open_]) & (cut[open_] < 0))
                ends = a[at[own]]
                hit = own[b[np.searchsorted(b, ends)] == ends]
                cut[open_[hit]] = at[hit]
            reach += 1
            open_ = open_[(cut[open_] < 0) & ((middle[open_] - reach >= low[open_]) | (middle[open_] + reach < high[open_]))]
        low, high, cut = (x[cut >= 0] for x in (low, high, cut))
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(cuts))


class _Writer:
    """Writes groups of ids as text: ids of a, |, ids of b, groups parted by semicolons."""

    def __init__(self, a: int, b: int):
        self.offset = 2 * a
        self.parts = pa.array([f"{k}{s}" for k in range(a) for s in ",|"] + [f"{k}{s}" for k in range(b) for s in (",", ";", "")], pa.large_string())

    def write(self, a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray) -> pa.Array:
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        last_a[cut_a], last_b[cut_b] = 1, 1
        before_b = np.concatenate([[0], cut_b + 1])[np.cumsum(last_a) - last_a]
        before_a = (cut_a + 1)[np.cumsum(last_b) - last_b]
        last_b[b.first[1:][np.diff(b.first) > 0] - 1] = 2
        order[np.arange(len(a.ids)) + before_b] = 2 * a.ids.astype(np.int64) + last_a
        order[np.arange(len(b.ids)) + before_a] = self.offset + 3 * b.ids.astype(np.int64) + last_b
        written = self.parts.take(pa.array(order))
        ends = np.frombuffer(written.buffers()[1], np.int64)[a.first + b.first] if len(order) else np.zeros(len(a.first), np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), written.buffers()[2] if len(order) else pa.py_buffer(b"")])


def _cells(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per text."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer((first * values.itemsize).astype(np.int64).tobytes()), pa.py_buffer(values.tobytes())])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Cut both tokenizers' tokens of each text into the smallest groups that spell the same bytes.

    a is the byte-level vocabulary of byte_file, b the SentencePiece model of
    piece_file, both with up to 65,536 ids; each text is encoded with a space
    before it. Returns the columns of docs but text, which must include
    doc_id, with n_a and n_b (tokens), n_groups, groups (such as
    `a1,a2|b1;a3|b2,b3`), and links and times: the distinct pairs of tokens
    that end together (a * 65536 + b, 32 bits each, sorted) and how often each
    does (32 bits each). Null and empty texts, and those that either tokenizer
    doesn't spell exactly, have no tokens.
    """
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        a_side, b_side = byte_level(byte_file), piece_level(piece_file)
        writer = _Writer(len(a_side.pieces), len(b_side.pieces))
        for batch in batches:
            for part in in_parts(batch, "text", 1 << 20):
                texts = [t or "" for t in part["text"].to_pylist()]
                wanted = text_bytes(pa.array([f" {t}" for t in texts], pa.large_string()))
                a, exact_a = _tokens(texts, a_side, wanted)
                b, exact_b = _tokens(texts, b_side, wanted)
                exact = exact_a & exact_b & (np.diff(wanted[1]) > 1)
                a, b = a.of(exact), b.of(exact)
                cut_a = shared_ends(a.ends, b.ends, a.first)
                cut_b = np.searchsorted(b.ends, a.ends[cut_a])
                edges = np.searchsorted(cut_a, a.first)
                text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(edges))
                links, times = np.unique(text << 32 | a.ids[cut_a].astype(np.int64) << 16 | b.ids[cut_b], return_counts=True)
                own = np.searchsorted(links, np.arange(len(texts) + 1) << 32)
                yield pa.RecordBatch.from_pydict({f.name: part[f.name] for f in kept} | {
                    "n_a": pa.array(np.diff(a.first), pa.int64()), "n_b": pa.array(np.diff(b.first), pa.int64()), "n_groups": pa.array(np.diff(edges), pa.int64()),
                    "groups": writer.write(a, b, cut_a, cut_b).cast(pa.string()),
                    "links": _cells(links.astype(np.uint32), own).cast(pa.binary()), "times": _cells(times.astype(np.uint32), own).cast(pa.binary()),
                })

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{given}, n_a long, n_b long, n_groups long, groups string, links binary, times binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in all of the corpus.

    aligned: links and times as align_tokens gives them, and a column block
    that deals the documents into blocks of a few MB. Returns the other
    columns with n_links, count_sum (the corpus-wide counts of the links'
    pairs, added up) and n_best (links whose pair is the most frequent one of
    its b token, ties included).
    """
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times", "block")]
    by_block = aligned.groupBy("block")
    joined = lambda table, name: np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)

    def pairs(table: pa.Table) -> pa.Table:
        links, place = np.unique(joined(table, "links"), return_inverse=True)
        times = np.bincount(place, joined(table, "times"), len(links)).astype(np.int64)
        return pa.table({"block": pa.array(np.full(len(links), table["block"][0].as_py()), pa.int32()), "pair": pa.array(links, pa.int64()), "times": times})

    def look_up(table: pa.Table, said: pa.Table) -> pa.Table:
        said = said.sort_by("pair")
        known, count, best = (said[c].to_numpy() for c in ("pair", "count", "best"))
        place, times = np.searchsorted(known, joined(table, "links")), joined(table, "times").astype(np.int64)
        edges = np.cumsum([0, *(len(x) // 4 for x in table["links"].to_pylist())])
        sums = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[edges]), pa.int64())
        found = {"n_links": sums(times), "count_sum": sums(times * count[place]), "n_best": sums(times * best[place])}
        return pa.table({f.name: table[f.name] for f in kept} | found)

    asked = by_block.applyInArrow(pairs, "block int, pair long, times long")
    counts = asked.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % 65536)
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    said = asked.select("block", "pair").join(counts, "pair")
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return by_block.cogroup(said.groupBy("block")).applyInArrow(look_up, f"{given}, n_links long, count_sum long, n_best long")
