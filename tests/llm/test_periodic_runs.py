"""Periodic runs equal those of a brute-force search over all periods."""

import random

from callscope.llm.jobs import repeated_runs
from callscope.llm.periodic_runs import LEAST_TIMES, LEAST_WORDS, collapse_runs

SCHEMA = "doc_id long, text string, runs string, start int"


def runs_of(words):
    found = []
    for q in range(1, len(words) // LEAST_TIMES + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            shorter = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if length >= max(LEAST_WORDS, LEAST_TIMES * q) and not shorter:
                found.append((i, length, q))
            i = j + 1 if j == i else j
    return sorted(found, key=lambda r: (r[0], r[2]))


def expected(text):
    words = (text or "").split()
    runs = runs_of(words)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone), len(words), runs


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "la " * 5, "la " * 6, "la " * 3000, "a b c d " * 4, "a b c " * 4 + "a b c d " * 5, "é ü " * 9]
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            a, p = rng.randrange(len(words)), rng.randint(1, 12)
            words = [w if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i, w in enumerate(words)]
        texts.append("\t".join(words))
    texts += texts[8:12]
    docs = spark.createDataFrame([(k if k % 50 else None, t, "clash", 0) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    got = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()]
    want = [(k if k % 50 else None, *expected(t)) for k, t in enumerate(texts)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_run_with_most_periods(spark):
    rows = {r.doc_id: r for r in repeated_runs(spark.createDataFrame([(1, "x " * 7 + "a b " * 5, "", 0), (2, "a b " * 4 + "c d " * 4, "", 0), (3, None, "", 0)], SCHEMA)).collect()}
    assert tuple(rows[1])[:6] == (1, 2, 0, 7, 1, 7000)
    assert tuple(rows[2])[:6] == (2, 2, 0, 8, 2, 4000)
    assert tuple(rows[3])[:6] == (3, 0, None, None, None, None)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
