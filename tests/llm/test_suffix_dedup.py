"""Repeated bytes are removed exactly as a brute-force scan would, and runs merge into one order."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callscope.llm import suffix_dedup
from callscope.llm.suffix_dedup import LONG, find_suffixes, front_code, merge_runs, read_run, remove_repeated_bytes
from callscope.llm.words import text_bytes

SCHEMA = "doc_id long, text string, block string"


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + LONG] for _, t in texts for k in range(len(t) - LONG + 1))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - LONG + 1):
            if seen[text[k : k + LONG]] > 1:
                gone[k : k + LONG] = b"\1" * LONG
        spans = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        out.append((doc_id, bytes(b for b, x in zip(text, gone, strict=True) if not x), len(text), sum(gone), spans))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(3)
    letters = lambda n, kinds="abcdefghij é": "".join(rng.choice(kinds) for _ in range(n))
    passages = [letters(n) for n in (300, 380, 390, 398, 399, 400, 401, 420, 600, 1500)] + ["ab" * 150 + letters(120), "x" * 700]
    rows = [(None, None), (1, ""), (2, None), (3, "short"), (4, passages[8]), (None, passages[8]), (4, passages[8])]
    for i in range(5, 90):
        parts = [letters(rng.choice([0, 1, 2, 30, 500]), rng.choice(["ab", "abcdefghij"])) + rng.choice(passages) for _ in range(rng.randint(0, 4))]
        rows.append((i, "".join(parts) + letters(rng.choice([0, 1, 40]))))
    changed = rows[20][1] or passages[9]
    rows += [(100 + k, changed[: 37 * k] + "#" + changed[37 * k + 1 :]) for k in range(12)]
    return [*rows, (200, "z" * 2000), (201, letters(9) * 200)]


@pytest.mark.parametrize(("block_bytes", "crowd"), [(20_000, 100_000), (1 << 20, 100_000), (20_000, 5), (20_000, 1)])
def test_equals_brute_force(spark, block_bytes, crowd):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = remove_repeated_bytes(docs, block_bytes, crowd).collect()
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=str) == expected(rows)


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_tables_without_passages(spark, texts):
    docs = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA)
    assert [tuple(r)[1:] for r in remove_repeated_bytes(docs).orderBy("doc_id").collect()] == [((t or "").encode(), len(t or ""), 0, 0) for t in texts]


def test_order_of_texts_changes_nothing(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SLICE", 1000)
    texts = [t for _, t in made_up_rows()]
    found = [find_suffixes(*text_bytes(pa.array(some))) for some in (texts, texts[::-1], texts[30:] + texts[:30])]
    for other in found[1:]:
        for name in ("names", "first", "times", "fewest", "most"):
            assert np.array_equal(getattr(other, name), getattr(found[0], name))


def test_merged_runs_are_sorted():
    rng = random.Random(4)
    for runs in (0, 1, 2, 5, 8):
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 12))) for _ in range(60 * runs)]
        coded = [front_code(strings, [*range(k, len(strings), runs)]) for k in range(runs)]
        order, shared = merge_runs([read_run(r) for r in coded])
        merged = [strings[k] for k in order]
        assert merged == sorted(strings)
        for a, b, n in zip([b"", *merged], merged, shared, strict=False):
            assert a[:n] == b[:n] and (len(a) == n or a[n : n + 1] != b[n : n + 1])
