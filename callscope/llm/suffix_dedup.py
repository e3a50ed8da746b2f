"""Remove long passages that occur more than once, in one text or in several.

A text is searched as bytes. Whether LONG bytes that begin at some place occur
again is seen from sorted suffixes: equal passages begin neighbouring ones. To
sort few of them, each passage is judged from one suffix that begins in its
first half or so, at a place that the passage's own bytes pick: where the
least hash of its GRAM-byte strings is, or REACH bytes before. Copies pick the
same place, so each finds the other's suffix with the NAMED bytes that all
passages judged from there share.

It is a merge sort over all blocks of texts. Each block sorts its suffixes,
drops those whose first NAMED bytes occur nowhere else, names these bytes by
their hash and sends one run to each range of names, front-coded: a suffix
without what it shares with the one before it. A range merges its runs with a
loser tree that knows how much the contestants share with the last winner, so
that no shared prefix is compared again. The bytes before each suffix are
sorted in the same way, backwards. A passage occurs again if another suffix
shares both what it has before the suffix's start and what it has after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import ANSWERS, BLOCK_BYTES, QUESTIONS, answer, answers_of, ask, in_blocks
from callscope.llm.words import mix, text_bytes

LONG, GRAM = 400, 32
REACH = (LONG - GRAM) // 2 + 1
NAMED = LONG - REACH + 1
#: A name with more suffixes than this is settled by the hashes of its passages, which spread over all ranges.
CROWD = 100_000

_SLICE = 1 << 19
_HASH, _PLACE = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_OTHER = 0xD6E8FEB86659FD93
_RUN = pa.struct([(name, pa.binary()) for name in ("place", "shared", "size", "rest")])
_RUNS = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("passages", pa.binary()), ("after", _RUN), ("before", _RUN)])
_RUNS_DDL = "range int, block int, passages binary, " + ", ".join(f"{side} struct<place: binary, shared: binary, size: binary, rest: binary>" for side in ("after", "before"))


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on."""
    hashes, width = _BYTES[data], 1
    while width < GRAM:
        longer = hashes * np.uint64(pow(_STEP, width, 1 << 64))
        longer[:-width] += hashes[width:]
        hashes, width = longer, 2 * width
    return mix(hashes)


def _spelled(grams: np.ndarray, at: np.ndarray, length: int, step: int = _STEP) -> np.ndarray:
    """Hash of the `length` bytes from each of the positions."""
    out = np.zeros(len(at), np.uint64)
    for k in (*range(0, length - GRAM, GRAM), length - GRAM):
        out = out * np.uint64(step) + grams[at + k]
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each position on."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - width + done], values[width - done :])


class Suffixes(NamedTuple):
    """Suffixes that differ in their name or passages, in order of name; name n has those from first[n] on.

    Passages begin from `most` to `fewest` bytes before the position `at`.
    """

    at: np.ndarray
    fewest: np.ndarray
    most: np.ndarray
    times: np.ndarray
    names: np.ndarray
    first: np.ndarray
    every: np.ndarray
    kind: np.ndarray

    def each(self, of_names: np.ndarray) -> np.ndarray:
        return np.repeat(of_names, np.diff(np.append(self.first, len(self.at))))


def find_suffixes(data: np.ndarray, text: np.ndarray) -> Suffixes:
    """The suffixes from which all passages of the texts are judged. text: where each begins in data, one more entry than texts.

    every and kind list them with their repeats: positions, and which of the
    different ones each is. The order of the texts changes nothing else.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(text) >= LONG
    np.add.at(inside, text[:-1][long], 1)
    np.add.at(inside, text[1:][long] - LONG + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)
    cuts = [0]
    for start, stop in zip(text[:-1].tolist(), text[1:].tolist(), strict=True):
        if start > cuts[-1] and stop > cuts[-1] + _SLICE:
            cuts.append(start)
        cuts += range(start + _SLICE, stop, _SLICE)
    found = [np.zeros((5, 0), np.uint64)]
    for start, stop in zip(cuts, [*cuts[1:], len(data)], strict=True):
        begin = np.flatnonzero(inside[start:stop])
        if not len(begin):
            continue
        grams = _grams(data[start : stop + LONG - 1])
        least = _least(grams & _HASH | np.arange(len(grams), dtype=np.uint64), LONG - GRAM + 1)
        at = (least[begin] & _PLACE).astype(np.int64)
        at = np.where(at - begin < REACH, at, at - REACH)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        at, early, late = at[new], begin[new], begin[np.append(new[1:], len(begin)) - 1]
        most, fewest = (at - early).astype(np.uint64), (at - late).astype(np.uint64)
        content = mix(_spelled(grams, early, LONG) * np.uint64(_OTHER) + _spelled(grams, late, LONG) + (most << np.uint64(8) | fewest))
        found.append(np.stack([_spelled(grams, at, NAMED), content, (at + start).astype(np.uint64), fewest, most]))
    name, content, at, fewest, most = np.concatenate(found, axis=1)
    order = np.lexsort((content, name))
    name, content, at = name[order], content[order], at[order].astype(np.int64)
    named = np.ones(len(name), bool)
    named[1:] = name[1:] != name[:-1]
    new = named.copy()
    new[1:] |= content[1:] != content[:-1]
    starts = np.flatnonzero(new)
    return Suffixes(
        at[starts], fewest[order][starts].astype(np.int64), most[order][starts].astype(np.int64), np.diff(np.append(starts, len(name))),
        name[named], np.flatnonzero(named[starts]), at, np.cumsum(new) - 1,
    )


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which `known` bytes need no look."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differing.bit_length() + 7) // 8


def front_code(strings: list[bytes], places: list[int]) -> dict[str, bytes]:
    """A sorted run of strings[p] for the places p, each without what it shares with the one before it."""
    places = sorted(places, key=strings.__getitem__)
    shared, rest, last = [], [], b""
    for p in places:
        shared.append(_common(last, strings[p], 0))
        rest.append(strings[p][shared[-1] :])
        last = strings[p]
    pack = lambda values, kind: np.array(values, kind).tobytes()
    return {"place": pack(places, "u4"), "shared": pack(shared, "u2"), "size": pack([*map(len, rest)], "u2"), "rest": b"".join(rest)}


def read_run(run: dict[str, bytes], offset: int = 0) -> Iterator[tuple[bytes, int, int]]:
    """Each string of a run, how much it shares with the one before it, and its place plus offset."""
    text, at = b"", 0
    for place, shared, size in zip(*(np.frombuffer(run[k], t).tolist() for k, t in (("place", "u4"), ("shared", "u2"), ("size", "u2"))), strict=True):
        text = text[:shared] + run["rest"][at : at + size]
        at += size
        yield text, shared, place + offset


def merge_runs(runs: list[Iterator[tuple[bytes, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings in order, and how much each shares with the one before it.

    Each node of the tree keeps the loser of its match and what it shares with
    the winner. The next string of the last winner's run and the losers on its
    way up all know what they share with that winner: more of it is less in
    order, and only equal amounts call for a look at the bytes after them.
    """
    size, end = len(runs), (b"", -1, -1)
    order, shares = [], []

    def match(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser of two (string, shared, place, run)."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        common = _common(a[0], b[0], a[1])
        if a[0][common : common + 1] > b[0][common : common + 1]:
            a, b = b, a
        return a, (b[0], common, b[2], b[3])

    best = [None] * size + [(*next(run, end), k) for k, run in enumerate(runs)]
    losers = [None] * size
    for node in range(size - 1, 0, -1):
        best[node], losers[node] = match(best[2 * node], best[2 * node + 1])
    winner = best[1] if size else (*end, 0)
    while winner[1] >= 0:
        order.append(winner[2])
        shares.append(winner[1])
        run = winner[3]
        winner, node = (*next(runs[run], end), run), (run + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(shares, np.int64)


def repeated_passages(fewest: np.ndarray, most: np.ndarray, after: tuple[np.ndarray, np.ndarray], before: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each suffix, the fewest and most bytes before it at which a passage begins that another suffix has too; 255 and 0 if none.

    after, before: order of the strings on both sides and what neighbours
    share, the 8 bytes of their name included.
    """
    out = np.tile(np.array([255, 0], np.uint8), (len(fewest), 1))
    group = np.empty((2, len(fewest)), np.int64)
    for ahead in range(REACH):
        for side, (order, shared), wanted in ((0, after, LONG - NAMED - ahead), (1, before, ahead)):
            group[side, order] = np.cumsum(shared < 8 + wanted)
        here = np.flatnonzero((fewest <= ahead) & (ahead <= most))
        both = group[0, here] * (len(fewest) + 1) + group[1, here]
        order = np.argsort(both)
        same = np.zeros(len(here) + 1, bool)
        same[1:-1] = np.diff(both[order]) == 0
        again = here[order[same[1:] | same[:-1]]]
        out[again, 0] = np.minimum(out[again, 0], ahead)
        out[again, 1] = ahead
    return out


def remove_repeated_bytes(docs: DataFrame, block_bytes: int = BLOCK_BYTES, crowd: int = CROWD) -> DataFrame:
    """Each document's UTF-8 bytes without those that a repeated passage covers.

    A byte goes if some LONG consecutive bytes of its document that include it
    also begin at any other place, of the same document or of another;
    passages may overlap and are judged on the input, not on what is left.
    Returns doc_id, kept (binary, may cut characters), n_bytes, n_removed and
    n_spans (removed stretches) for every row. Null texts are empty; rows with
    equal or no doc_id are documents of their own. Other columns are ignored.
    """
    rows, count = in_blocks(docs, [F.col("doc_id").cast("long").alias("doc_id"), "text"], block_bytes)
    by_block = rows.groupBy("block")

    def ask_names(table: pa.Table) -> pa.Table:
        found = find_suffixes(*text_bytes(table["text"]))
        number = np.add.reduceat(np.minimum(found.times, 2), found.first) if len(found.first) else found.first
        return ask(table["block"][0].as_py(), count, found.names, number.astype(np.uint32), bits=32)

    def send_runs(table: pa.Table, said: pa.Table) -> pa.Table:
        if not len(table) or not len(said):
            return _RUNS.empty_table()
        data, text = text_bytes(table["text"])
        found, raw = find_suffixes(data, text), data.tobytes()
        chosen = np.flatnonzero(found.each(answers_of(said, 0, "u1")) == 1)
        name = found.each(found.names)[chosen]
        passages = np.stack([found.fewest[chosen], found.most[chosen], found.times[chosen] > 1], 1).astype(np.uint8)
        edges = np.searchsorted((name >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1))
        out = []
        for k in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[k], edges[k + 1])
            own = [*zip(name[part].tolist(), found.at[chosen[part]].tolist(), *passages[part, :2].T.tolist(), strict=True)]
            after = [n.to_bytes(8, "big") + raw[at + NAMED : at - least + LONG] for n, at, least, _ in own]
            before = [n.to_bytes(8, "big") + raw[at - most : at][::-1] for n, at, _, most in own]
            out.append({"range": k, "block": table["block"][0].as_py(), "passages": passages[part].tobytes()} | {side: front_code(strings, [*range(len(own))]) for side, strings in (("after", after), ("before", before))})
        return pa.Table.from_pylist(out, _RUNS)

    def merge(table: pa.Table) -> pa.Table:
        passages = [np.frombuffer(p, np.uint8).reshape(-1, 3) for p in table["passages"].to_pylist()]
        edges = np.cumsum([0, *map(len, passages)])
        fewest, most, twice = np.concatenate(passages).astype(np.int64).T
        sides = [merge_runs([read_run(run, at) for run, at in zip(table[side].to_pylist(), edges[:-1].tolist(), strict=True)]) for side in ("after", "before")]
        again = repeated_passages(fewest, most, *sides)
        again[twice > 0] = np.stack([fewest, most], 1)[twice > 0]
        return pa.table({
            "block": table["block"], "range": table["range"], "kind": pa.array(np.full(len(table), 1), pa.int32()),
            "answer": pa.array([again[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
        })

    def crowded(data: np.ndarray, found: Suffixes, names: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passages of crowded names, with their repeats by hash: position, where each different one begins, hash, more bits of it."""
        one = np.flatnonzero((found.each(names) == 2)[found.kind])
        kind, at = found.kind[one], found.every[one]
        each = (found.most - found.fewest)[kind] + 1
        begin = np.repeat(at - found.most[kind] - np.cumsum(each) + each, each) + np.arange(each.sum())
        grams = _grams(data) if len(begin) else np.zeros(0, np.uint64)
        keys, more = _spelled(grams, begin, LONG), _spelled(grams, begin, LONG, _OTHER).astype(np.uint32)
        order = np.lexsort((more, keys))
        begin, keys, more = begin[order], keys[order], more[order]
        new = np.ones(len(begin), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])
        starts = np.flatnonzero(new)
        return begin, starts, keys[starts], more[starts]

    def ask_crowded(table: pa.Table, said: pa.Table) -> pa.Table:
        none = np.zeros(0, np.uint64)
        if not len(table) or not len(said) or not (answers_of(said, 0, "u1") == 2).any():
            return ask(0, count, none, none, none)
        data, text = text_bytes(table["text"])
        begin, starts, keys, more = crowded(data, find_suffixes(data, text), answers_of(said, 0, "u1"))
        return ask(table["block"][0].as_py(), count, keys, np.diff(np.append(starts, len(begin))).astype(np.uint32), more)

    def keep(table: pa.Table, said: pa.Table) -> pa.Table:
        data, text = text_bytes(table["text"])
        edge = np.zeros(len(data) + 1, np.int32)
        if len(said):
            found, names = find_suffixes(data, text), answers_of(said, 0, "u1")
            again = np.tile(np.array([255, 0], np.uint8), (len(found.at), 1))
            again[found.each(names) == 1] = answers_of(said, 1, "u1").reshape(-1, 2)
            fewest, most = again[found.kind].astype(np.int64).T
            hit = fewest <= most
            np.add.at(edge, (found.every - most)[hit], 1)
            np.add.at(edge, (found.every - fewest)[hit] + LONG, -1)
            if (names == 2).any():
                begin, starts, _, _ = crowded(data, found, names)
                begin = begin[np.repeat(answers_of(said, 2, "u1").astype(bool), np.diff(np.append(starts, len(begin))))]
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + LONG, -1)
        gone = np.cumsum(edge)[:-1] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        begins = text[:-1][text[:-1] < text[1:]]
        first[begins] = gone[begins]
        total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[text])
        kept = np.concatenate([[0], np.cumsum(~gone)])[text].astype(np.int64)
        left = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~gone].tobytes())])
        numbers = {"n_bytes": np.diff(text), "n_removed": total(gone), "n_spans": total(first)}
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "kept": left.cast(pa.binary())} | {k: pa.array(v, pa.int64()) for k, v in numbers.items()})

    names = answer(by_block.applyInArrow(ask_names, QUESTIONS), "u4", lambda number, own: ((number > 1) + (number > crowd)).astype(np.uint8), bits=32)
    runs = by_block.cogroup(names.groupBy("block")).applyInArrow(send_runs, _RUNS_DDL)
    passages = by_block.cogroup(names.groupBy("block")).applyInArrow(ask_crowded, QUESTIONS)
    said = names.unionByName(runs.groupBy("range").applyInArrow(merge, ANSWERS)).unionByName(answer(passages, "u4", lambda number, own: (number > 1).astype(np.uint8), kind=2))
    return by_block.cogroup(said.groupBy("block")).applyInArrow(keep, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
