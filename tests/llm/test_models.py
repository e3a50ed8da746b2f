"""Trained models on held-out rows; BPE against the tokenizers library."""

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from callscope.llm import suffix_tree_lm as tree
from callscope.llm.blocks import distinct
from callscope.llm.bpe import encode_and_decode
from callscope.llm.language_id import codewords, predict_language, train
from callscope.llm.suffix_tree_lm import DEPTH, LEAST_COUNT, LEAST_DIVERGENCE, score_documents
from callscope.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, score string, block long"
SYLLABLES = {"aa": ["tha", "ing", "er"], "bb": ["sch", "ung", "der"], "cc": ["eau", "que", "les"], "dd": ["ción", "los", "ado"], "ee": ["szy", "nie", "prz"]}


def made_up(spark, count, seed=1):
    """Texts of invented languages, each with its own syllables."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice([*SYLLABLES])
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 6]))) for _ in range(rng.randint(3, 120))]
        rows.append((i, " ".join(words), lang, "x", 1))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_language_of_held_out_rows(spark):
    rows, docs = made_up(spark, 400)
    model = train(docs.where("doc_id % 4 != 2"), rows=60)
    odd = [(1000, None), (1001, ""), (1002, "12 34 !?"), (None, "eauque les"), (1003, "é")]
    more = spark.createDataFrame([(i, t, None, "x", 1) for i, t in odd], SCHEMA)
    got = {r.doc_id: r for r in predict_language(docs.union(more), model).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == lang for i, _, lang, *_ in rows if i % 4 == 2]) > 0.98
    assert [got[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "cc"]
    one = train(docs.where("lang = 'aa'"))
    assert {r.lang_pred for r in predict_language(docs, one).collect()} == {"aa"}
    none = train(docs.limit(0))
    assert {r.lang_pred for r in predict_language(docs, none).collect()} == {"und"}


def test_codewords_lie_apart():
    for count in (2, 3, 4, 6, 9, 40):
        words = codewords(count)
        apart = min((a != b).sum() for k, a in enumerate(words) for b in words[:k])
        assert apart >= (1 if count == 2 else words.shape[1] // 4)


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = [None, "", " ", "Hello, World's 12345", "ΑΣ ς İ ﬁ é \x1c \x85x", "<|endoftext|>ab<|startoftext|> <|endoftext", "x" * 5000, "日本 👩‍👧 ☃"]
    texts += ["".join(rng.choice("abcdeABC  \n\t'.,!19éßΣ<|>#中\x1d́") for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += ["".join(rng.choices("abdeinorstéж", k=k)) for k in (511, 512, 513, 1023, 1024, 20_000)]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in encode_and_decode(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(docs.limit(0), path).count() == 0


def test_text_scores(spark):
    rows, docs = made_up(spark, 500, 2)
    extra = [(900, None, None, "x", 1), (901, "NEW Words", None, "x", 1), (None, "tha ing", None, "x", 1)]
    docs = docs.union(spark.createDataFrame(extra, SCHEMA))
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 == 1, block_bytes=20_000).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t, *_ in rows + extra}
    counts = Counter(w for i, own in tokens.items() if i is None or i % 5 != 1 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(got[i].base_score - base) < 1e-6 and got[i].score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.9
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def plain_tree_logs(texts, trained):
    """log10 probability of each text's symbols, by counting every context in plain dictionaries."""
    often = Counter(w for own, t in zip(texts, trained, strict=True) if t for w in own)
    rows = [["<", *(w if often[w] >= LEAST_COUNT else "?" for w in own), ">"] for own in texts]
    after = defaultdict(Counter)
    for row, t in zip(rows, trained, strict=True):
        for k in range(1, len(row) if t else 0):
            for size in range(min(DEPTH, k) + 1):
                after[tuple(row[k - size : k])][row[k]] += 1
    width = sum(n >= LEAST_COUNT for n in often.values()) + 2
    def chance(context, symbol, kept=None):
        base = chance(context[1:], symbol, kept) if context else 1 / width
        whole = after[context].total()
        if context and (whole < LEAST_COUNT or kept is not None and context not in kept):
            return base
        return (after[context][symbol] + 20 * base) / (whole + 20)
    kept = set()
    for context, following in list(after.items()):
        whole = following.total()
        if context and whole >= LEAST_COUNT and sum(n / whole * math.log2(n / whole / chance(context[1:], w)) for w, n in following.items()) >= LEAST_DIVERGENCE:
            kept.add(context)
    return [sum(math.log10(chance(tuple(row[max(0, k - DEPTH) : k]), row[k], kept)) for k in range(1, len(row))) for row in rows], kept


def test_tree_equals_plain_counts_and_grows_with_the_corpus(spark):
    rng = random.Random(6)
    # Each phrase is well under one word in 2000, yet training has it 60 times or more.
    phrases = [[f"p{k}a", f"p{k}b", f"p{k}c"] for k in range(900)]
    texts = [[w for p in rng.sample(phrases, 200) for w in p] for _ in range(480)] + [["new", "p1a", "p1b", "p1c"], []]
    docs = spark.createDataFrame([(i, " ".join(t), None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 6 == 1, block_bytes=300_000).collect()}
    trained = [i % 6 != 1 for i in range(len(texts))]
    logs, kept = plain_tree_logs(texts, trained)
    counts = Counter(w for t, own in zip(texts, trained, strict=True) if own for w in t)
    assert min(counts[p[0]] for p in phrases) >= LEAST_COUNT and len(kept) > 1800
    rare = {w: n for w, n in counts.items() if n < LEAST_COUNT}
    assert not rare or set(rare) == {"new"}
    for i, t in enumerate(texts):
        if "new" not in t:
            assert abs(got[i].score - logs[i]) < 1e-6 * max(1, -logs[i])
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_word_spread_thinly_counts_by_its_total(spark):
    rng = random.Random(9)
    texts = [[f"w{rng.randrange(60)}" for _ in range(200)] for _ in range(600)]
    for k in range(LEAST_COUNT):
        texts[12 * k][100:102] = ["edge", "next"]
    docs = spark.createDataFrame([(i, " ".join(t), None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    logs, kept = plain_tree_logs(texts, [True] * len(texts))
    assert ("edge",) in kept
    for r in score_documents(docs, F.lit(False), block_bytes=100_000).collect():
        assert abs(r.score - logs[r.doc_id]) < 1e-6 * -logs[r.doc_id]


def test_a_block_of_frequent_sequences_takes_little_memory():
    """In a large corpus nearly all sequences of a block are frequent; a task then holds the most."""
    texts = pa.array([" ".join(map(str, part)) for part in np.random.default_rng(3).integers(0, 5000, (400, 500))])
    words = split_words(texts, lower=True)
    data, at = tree.symbols(words, np.ones(len(words.hashes), bool))
    counts = []
    for known in range(tree.SINGLY + 1):
        new = [*tree.levels(data, [n >= LEAST_COUNT for n in counts])][known:]
        keys, place = tree.together(new)
        times = np.concatenate([np.bincount(level.place) for level in new])
        counts.append(np.bincount(place, times, len(keys)).astype(np.int64) * LEAST_COUNT)
    hashes, place = distinct(words.hashes)
    single, chance = tree._singles(data, at, np.bincount(place)[place] * LEAST_COUNT, tree.Totals(len(hashes), 0, len(place) * LEAST_COUNT, len(texts) * LEAST_COUNT))
    state = data, single, chance, counts
    tracemalloc.start()
    try:
        contexts, over = tree.divergences(*state, np.ones(len(data), bool), len(texts) * LEAST_COUNT)
        tree.symbol_logs(*state, over >= 0, len(texts) * LEAST_COUNT)
        assert tracemalloc.get_traced_memory()[1] < 300 * len(data)
    finally:
        tracemalloc.stop()
    assert len(contexts) > len(data)
