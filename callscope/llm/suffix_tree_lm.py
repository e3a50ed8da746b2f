"""Score text with a probabilistic suffix tree over words.

The tree's symbols are all words that training has LEAST_COUNT times or more,
one for all other words, and the end of a text. A context of up to DEPTH
symbols is kept if training has it as often and its next-symbol distribution
diverges from that of its suffix; each distribution is smoothed with that of
the longest kept suffix. The longest kept context that ends at a symbol
predicts the next one. A word outside the frequent ones is then chosen by its
own count; words that training doesn't have are one word together, as likely
as a word seen once.

The tree grows with the corpus, so it is nowhere in one piece: the counts of
words and sequences are gathered and looked up block by block, shorter ones
first. A sequence is only counted if what is known by then allows that all but
its last symbol is a frequent context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import ANSWERS, BLOCK_BYTES, QUESTIONS, answer, answers_of, ask, dealt, distinct, in_blocks, joined, joined_keys, pack
from callscope.llm.words import Words, mix, split_words
from callscope.session import checkpoint_dir

DEPTH, LEAST_COUNT, LEAST_DIVERGENCE = 4, 50, 0.002
#: Sequences after contexts of up to this length are counted one length after the other, all longer ones together.
SINGLY = 2
#: Bits sent of a sequence's hash beyond its range. One sequence in a million or fewer shares them with another one.
KEY_BITS = 40
_END, _RARE, _STEP = np.uint64(1), np.uint64(2), np.uint64(0xD6E8FEB86659FD93)
_SMOOTH, _UNIT = 20.0, 1 << 20
_DIVERGENCE, _TOTALS = DEPTH + 1, DEPTH + 2
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, types double, tree double, rare long, rare_logs double, rare_once long, rare_new long"


class Level(NamedTuple):
    """Symbols that follow a frequent context of one length: where they are, their contexts' hashes, and the distinct sequences of both."""

    at: np.ndarray
    context: np.ndarray
    keys: np.ndarray
    place: np.ndarray


class Step(NamedTuple):
    """Symbols that follow frequent contexts of one length: where they are, how often training has each after its context and the context at all, the distinct contexts, and the place of each symbol's among them."""

    at: np.ndarray
    n: np.ndarray
    whole: np.ndarray
    contexts: np.ndarray
    place: np.ndarray


class Totals(NamedTuple):
    """Of training: frequent words, tokens that are other words, all words, and texts."""

    frequent: int
    rare: int
    words: int
    ends: int


def symbols(words: Words, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols in a row, each text with its end, and the place of each word's symbol."""
    out = np.full(len(words.hashes) + len(words.first) - 1, _END, np.uint64)
    at = np.arange(len(words.hashes)) + words.text_of_word()
    out[at] = np.where(often, words.hashes, _RARE)
    return out, at


def _before(values: np.ndarray, first: object) -> np.ndarray:
    return np.concatenate([np.array([first], values.dtype), values[:-1]])[: len(values)]


def levels(data: np.ndarray, frequent: list[np.ndarray]) -> Iterator[Level]:
    """Levels by length of context, from 1 to the next that isn't known; after SINGLY, to DEPTH. frequent: for each known level, which of its keys are."""
    sequence, often, first = mix(data), np.ones(len(data), bool), True
    for k in range(len(frequent) + 1 if len(frequent) < SINGLY else DEPTH):
        context = _before(sequence, mix(np.array([_END]))[0])
        at = np.flatnonzero(_before(often, first)).astype(np.int32)
        sequence = mix(context * _STEP + data)
        keys, place = distinct(sequence[at])
        yield Level(at, context[at], keys, place)
        often, first = np.zeros(len(data), bool), False
        often[at] = data[at] != _END
        if k < len(frequent):
            often[at] &= frequent[k][place]


def together(found: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of some levels, and the place of each level's keys among them, in a row."""
    return distinct(np.concatenate([level.keys for level in found]))


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _steps(data: np.ndarray, single: np.ndarray, counts: list[np.ndarray], ends: int) -> Iterator[Step]:
    """The symbols after frequent contexts, by length of context. single: count of each symbol; counts: the last ones are those of `together`.

    Only what the next length needs is kept, as a block's sequences of all lengths would take most of a task's memory.
    """

    def counted() -> Iterator[tuple[Level, np.ndarray]]:
        found, done = levels(data, [n >= LEAST_COUNT for n in counts[:-1]]), 0
        yield from zip(counts[:-1], found)
        longer = [*found]
        place = together(longer)[1]
        while longer:
            size = len(longer[0].keys)
            yield counts[-1][place[done : done + size]], longer.pop(0)
            done += size

    last = single
    for own, level in counted():
        n, whole = own[level.place], _before(last, ends)[level.at]
        last = np.zeros(len(data), np.int64)
        last[level.at] = n
        often = whole >= LEAST_COUNT
        yield Step(level.at[often], _narrow(n[often]), _narrow(whole[often]), *distinct(level.context[often]))


def _singles(data: np.ndarray, at: np.ndarray, times: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
    """Count and probability of each symbol without context."""
    single = np.full(len(data), totals.ends, np.int64)
    single[at] = np.where(times >= LEAST_COUNT, times, totals.rare)
    return single, (single + _SMOOTH / (totals.frequent + 2)) / (totals.words + totals.ends + _SMOOTH)


def _merged(keys: list[np.ndarray]) -> np.ndarray:
    """The distinct keys of all the arrays, in order."""
    merged = np.concatenate([np.zeros(0, np.uint64), *keys])
    merged.sort()
    return merged[np.diff(merged, prepend=~merged[:1]) != 0]


def divergences(data: np.ndarray, single: np.ndarray, chance: np.ndarray, counts: list[np.ndarray], trained: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts, and what these texts add to each one's count times what its divergence from its suffix has over LEAST_DIVERGENCE, in units of 1 / _UNIT bits.

    The divergence is the mean, over all times that training has the context,
    of how many bits better it predicts the next symbol than its suffix does.
    So a context is kept if all of training adds up to 0 or more.
    """
    chance, contexts, bits = chance.copy(), [np.zeros(0, np.uint64)], [np.zeros(0)]
    for at, n, whole, own, place in _steps(data, single, counts, ends):
        better = np.where(trained[at], np.log2(np.maximum(n, 1) / (whole * chance[at])) - LEAST_DIVERGENCE, 0)
        contexts.append(own)
        bits.append(np.bincount(place, better, len(own)))
        chance[at] = (n + _SMOOTH * chance[at]) / (whole + _SMOOTH)
    keys = _merged(contexts)
    sums = np.zeros(len(keys))
    for own, more in zip(contexts, bits, strict=True):
        sums[np.searchsorted(keys, own)] += more
    return keys, np.rint(sums * _UNIT).astype(np.int64)


def symbol_logs(data: np.ndarray, single: np.ndarray, chance: np.ndarray, counts: list[np.ndarray], kept: np.ndarray, ends: int) -> np.ndarray:
    """log10 probability of each symbol, given those before it in its text. kept: which of the distinct contexts the tree has."""
    chance, steps = chance.copy(), [*_steps(data, single, counts, ends)]
    keys = _merged([step.contexts for step in steps])
    for at, n, whole, own, place in steps:
        known = kept[np.searchsorted(keys, own)][place]
        at, n, whole = at[known], n[known], whole[known]
        chance[at] = (n + _SMOOTH * chance[at]) / (whole + _SMOOTH)
    return np.log10(chance)


def _word_totals(table: pa.Table) -> pa.Table:
    """Frequent words, tokens of other words and all tokens, of one range of the words that blocks ask for."""
    keys, place = distinct(joined_keys(table["keys"].to_pylist()))
    n = np.bincount(place, joined(table["value"].to_pylist(), np.int64), len(keys)).astype(np.int64)
    found = np.array([(n >= LEAST_COUNT).sum(), n[n < LEAST_COUNT].sum(), n.sum()], np.int64)
    return _same_answer(found, [-1], _TOTALS)


def _same_answer(values: np.ndarray, blocks: list[int] | range, kind: int) -> pa.Table:
    return pa.table({"block": pa.array(blocks, pa.int32()), "range": pa.array([0] * len(blocks), pa.int32()), "kind": pa.array([kind] * len(blocks), pa.int32()), "answer": pa.array([pack(values)] * len(blocks), pa.binary())})


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents where held_out isn't true, and score all.

    Returns for every row doc_id, held_out, n_tokens (words with A-Z
    lower-cased, and one end), n_known (tokens that occur in training),
    train_tokens, base_score and score, the log10 probabilities of the text by
    single tokens, log10((c + 0.5) / (N + 0.5 * (V + 1))) each, and by the
    suffix tree. Null texts are empty. Without any training document all
    tokens are unknown. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ends = docs.where("not held_out").count()
    rows, count = in_blocks(docs, ["doc_id", "text", "held_out"], block_bytes)
    by_block = dealt(rows).groupBy("block")

    def words_of(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(table["text"], lower=True)
        keys, place = distinct(words.hashes)
        return words, keys, place, ~table["held_out"].to_numpy().astype(bool)

    def ask_counts(table: pa.Table) -> pa.Table:
        words, keys, place, trained = words_of(table)
        return ask(table["block"][0].as_py(), count, keys, np.bincount(place, trained[words.text_of_word()], len(keys)).astype(np.int64))

    def said_of(said: pa.Table, kind: int, dtype: str = "i8") -> np.ndarray:
        return answers_of(said, kind, dtype) if len(said) else np.zeros(0, dtype)

    def ask_sequences(length: int):
        def asked(table: pa.Table, said: pa.Table) -> pa.Table:
            words, _, place, trained = words_of(table)
            data, _ = symbols(words, (said_of(said, 0) >= LEAST_COUNT)[place])
            new = [*levels(data, [said_of(said, k) >= LEAST_COUNT for k in range(1, length)])][length - 1 :]
            own = np.repeat(trained, np.diff(words.first) + 1)
            keys, place = together(new)
            times = np.concatenate([np.bincount(level.place, own[level.at], len(level.keys)) for level in new])
            return ask(table["block"][0].as_py(), count, keys, np.bincount(place, times, len(keys)).astype(np.int64), bits=KEY_BITS)

        return asked

    def tell_all(table: pa.Table) -> pa.Table:
        return _same_answer(joined(table["answer"].to_pylist(), np.int64).reshape(-1, 3).sum(0), range(count), _TOTALS)

    total = lambda whole, own: whole
    questions = by_block.applyInArrow(ask_counts, QUESTIONS)
    said = [dealt(answer(questions, "i8", total))]
    for length in range(1, SINGLY + 2):
        asked = by_block.cogroup(reduce(DataFrame.union, said).groupBy("block")).applyInArrow(ask_sequences(length), QUESTIONS)
        said.append(dealt(answer(asked, "i8", total, kind=length, bits=KEY_BITS)))
    totals = questions.groupBy("range").applyInArrow(_word_totals, ANSWERS).groupBy("block").applyInArrow(tell_all, ANSWERS)
    counts = reduce(DataFrame.union, [*said, dealt(totals)])

    def state_of(table: pa.Table, said: pa.Table):
        words, _, place, trained = words_of(table)
        times = said_of(said, 0)[place]
        first = words.first
        data, at = symbols(words, times >= LEAST_COUNT)
        sequences = [said_of(said, k) for k in range(1, SINGLY + 2)]
        own = np.repeat(trained, np.diff(first) + 1)
        frequent, rare, tokens = said_of(said, _TOTALS).tolist() or (0, 0, 0)
        single, chance = _singles(data, at, times, Totals(frequent, rare, tokens, ends))
        return first, times, data, at, (data, single, chance, sequences), own

    def ask_divergences(table: pa.Table, said: pa.Table) -> pa.Table:
        state, own = state_of(table, said)[-2:]
        return ask(table["block"][0].as_py(), count, *divergences(*state, own, ends), bits=KEY_BITS)

    def score(table: pa.Table, said: pa.Table) -> pa.Table:
        first, times, data, at, state, _ = state_of(table, said)
        rare, known = data[at] == _RARE, times > 0
        some = np.maximum(times, 1)
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
        whole = lambda values: pa.array(sums(values.astype(np.int64)), pa.int64())
        tree_logs = np.add.reduceat(symbol_logs(*state, said_of(said, _DIVERGENCE, "u1").astype(bool), ends), first[:-1] + np.arange(len(table))) if len(table) else np.zeros(0)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(np.diff(first) + 1, pa.int64()),
            "n_known": whole(known), "logs": sums(np.log10(times + 0.5)), "types": sums(known / some), "tree": tree_logs,
            "rare": whole(rare), "rare_logs": sums(np.where(rare, np.log10(some), 0)), "rare_once": whole(rare & (times == 1)), "rare_new": whole(rare & ~known),
        })

    kept = dealt(answer(by_block.cogroup(counts.groupBy("block")).applyInArrow(ask_divergences, QUESTIONS), "i8", lambda whole, own: (whole >= 0).astype(np.uint8), kind=_DIVERGENCE, bits=KEY_BITS))
    scored = by_block.cogroup(counts.union(kept).groupBy("block")).applyInArrow(score, _SCORED).checkpoint()
    # Each training token adds 1 / (its count) to the number of distinct words.
    sums = scored.where("not held_out").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_tokens", "types", "rare", "rare_once")]).first()
    tokens = int(sums.n_tokens)
    base = F.col("logs") + math.log10(ends + 0.5) - F.col("n_tokens") * math.log10(tokens + 0.5 * (round(sums.types) + (ends > 0) + 1))
    unseen = (sums.rare_once + 0.5) / (sums.rare + 1)
    rare = F.col("rare_logs") + (F.col("rare") - F.col("rare_new")) * math.log10((1 - unseen) / max(1, sums.rare)) + F.col("rare_new") * math.log10(unseen)
    return scored.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("tree") + rare).alias("score"))
