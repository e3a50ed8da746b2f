"""Near-duplicate classes against a comparison of all pairs."""

import random
from collections import Counter, defaultdict

import numpy as np

from callscope.llm.components import components
from callscope.llm.near_dedup import drop_near_duplicates, near_duplicate_classes, signatures
from callscope.llm.words import mix

SCHEMA = "doc_id long, text string, kept string"


def plain_similarity(a, b):
    grams = lambda t: Counter(tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4)))
    x, y = grams(a), grams(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_groups_copies_and_leaves_others_alone(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(800)]
    rows, group = [], {}
    for g in range(25):
        base = rng.choices(vocabulary, k=rng.randint(80, 300))
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 100)):
                words[rng.randrange(len(words))] = "edited"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "  "), (1003, "two words"), (1004, "two  words"), (None, rows[0][1]), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = near_duplicate_classes(docs, block_bytes=20_000).collect()
    assert len(got) == len(rows)
    classes = defaultdict(list)
    for r in got:
        classes[r.class_id].append(r)
    for class_id, members in classes.items():
        assert sum(r.kept for r in members) == 1 and {r.class_size for r in members} == {len(members)}
        assert class_id == min(r.doc_id for r in members if r.doc_id is not None)
        assert len({group[r.doc_id] for r in members if r.doc_id in group}) <= 1
    of = {r.doc_id: r.class_id for r in got}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in got if r.kept)
    texts = dict(rows)
    for a in group:
        for b in group:
            if a < b and group[a] == group[b] and plain_similarity(texts[a].split(), texts[b].split()) >= 0.83:
                assert of[a] == of[b]
    assert of[1003] == of[1004] == 1003 and of[1000] == 1000 and of[1001] == 1001 and of[1002] == 1002 and of[None] == of[0]


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    keys = mix(np.arange(400, dtype=np.uint64))
    equal = []
    for _ in range(60):
        a, b = rng.uniform(1, 2, 400), rng.uniform(1, 2, 400)
        b[:380] = a[:380]
        bands = signatures(np.concatenate([keys, keys]) + np.uint64(rng.integers(1 << 40)), np.concatenate([a, b]), np.array([0, 400]))
        equal.append((bands[0] == bands[1]).mean())
        similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(equal) - similarity**4) < 0.03


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(200 + rng.randrange(80), 200 + rng.randrange(80)) for _ in range(50)]
    parent = {n: n for e in edges for n in e if e[0] != e[1]}
    def root(n):
        return n if parent[n] == n else root(parent[n])
    for a, b in edges:
        if a != b:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for n in parent}


def test_tables_without_words_or_without_shared_ones(spark):
    for texts in ([None, None], ["", " "], [" ".join(f"w{i}" for i in range(300))]):
        got = near_duplicate_classes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
        assert sorted((r.doc_id, r.class_id, r.class_size, r.kept) for r in got) == [(i, i, 1, True) for i in range(len(texts))]


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
