"""Passages said before are removed exactly as a brute-force scan would."""

import random

from callscope.llm.substring_dedup import LONG, remove_repeated_passages

SCHEMA = "doc_id long, text string, block string"


def expected(rows):
    first = {}
    split = [(i if i is not None else 2**63 - 1, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - LONG + 1):
            gram = tuple(words[k : k + LONG])
            first[gram] = min(i, first.get(gram, i))
    out = []
    for (doc_id, _), (i, words) in zip(rows, split, strict=True):
        gone = set()
        for k in range(len(words) - LONG + 1):
            if first[tuple(words[k : k + LONG])] < i:
                gone.update(range(k, k + LONG))
        out.append((doc_id, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3) + rng.choice(["", "é", " x"])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 40)]
    rows = [(None, None), (1, ""), (2, None), (3, " \n\t"), (None, " ".join(passages[4]))]
    for i in range(4, 60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 15))] + rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [rows[10], rows[20], (20, rows[30][1]), (70, rows[40][1]), (71, "same " * 300)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    for size in (500, 1 << 20):
        got = remove_repeated_passages(docs, block_bytes=size).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
