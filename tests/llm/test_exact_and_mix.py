"""Exact duplicates against a plain grouping; source mixes against their targets."""

import hashlib
import random
from collections import Counter, defaultdict

from callscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from callscope.llm.mixing import apportion, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, hash string, shard long"
LOWER = {c: c + 32 for c in range(65, 91)}


def test_exact_duplicates(spark):
    texts = [None, "", "Same Text", "same text", "ÄRGER", "ärger", "Ärger", " same text", "İx", "i̇x", "one"]
    rng = random.Random(1)
    rows = [(i, rng.choice(texts)) for i in range(80)] + [(None, "one"), (None, "alone"), (None, "alone"), (200, "twice"), (200, "twice"), (200, "Other")]
    docs = spark.createDataFrame([(*r, "s", "x", 1) for r in rows], SCHEMA)
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    got = exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest()) for i, t in rows)
    for text, ids in groups.items():
        mine = [r for r in got if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        last = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in mine} == {(last, len(ids))}
        assert [r.doc_id for r in mine if r.kept] == [last]
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "").translate(LOWER) for r in left.collect()) == sorted(groups)
    assert exact_duplicates(docs.limit(0)).count() == 0


def plain_targets(sizes):
    """Share out by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        above = [s for s in free if left * weight[s] / total >= 2 * sizes[s]]
        if not above:
            target |= {s: left * weight[s] / total for s in free}
            break
        for s in above:
            target[s] = 2 * sizes[s]
        left -= sum(2 * sizes[s] for s in above)
        free -= set(above)
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "B", "é", None, "z", "hot", "empty"]
    rows = [(i, None if s == "empty" else " ".join(["w"] * rng.randint(0, 400)), s) for i in range(3000) for s in [rng.choices(names, [5, 1, 2, 3, 1, 9, 20, 1])[0]]]
    rows += [(None, "a b c", "a"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = mix_sources(docs, shard_rows=700).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), shard_rows=700).collect()))
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert len(got) == len(rows) and sum(r.size for r in got) == sum(len((t or "").split()) for _, t, _ in rows)
    for source, target in plain_targets(sizes).items():
        assert {(r.source_size, round(r.target, 3)) for r in got if r.source == source} == {(sizes[source], round(target, 3))}
        assert abs(taken[source] - target) <= 5 * 32 + 32
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) / (1.5 * sum(sizes.values())) - 1) < 0.02
    assert mix_sources(docs.limit(0)).count() == 0


def test_seats_equal_plain_apportionment(spark):
    rng = random.Random(7)
    groups = {"few": (7, [5, 5, 5, 1, 0, 3]), "none": (0, [1, 2]), "hot": (1000, [5000, *[1] * 300, *[7] * 90]), "even": (10, [1] * 17), "empty": (3, [0, 0])}
    groups |= {f"g{k}": (rng.randint(1, 400), [rng.randint(0, 60) ** 2 for _ in range(rng.randint(1, 40))]) for k in range(30)}
    rows = [(g, k if k else None, float(v), seats) for g, (seats, votes) in groups.items() for k, v in enumerate(votes)]
    got = {(r.g, r.k): r.quota for r in apportion(spark.createDataFrame(rows, "g string, k int, v double, seats long"), "g", "k", "v", "seats").collect()}
    for g, (seats, votes) in groups.items():
        own = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            own[max(range(len(votes)), key=lambda k: (votes[k] / (2 * own[k] + 1), k != 0, -k))] += 1
        assert [got[g, k if k else None] for k in range(len(votes))] == own


def test_rare_source_meets_its_target(spark):
    rows = [(k, "w " * 40, "hot" if k % 100 else "rare") for k in range(40_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = mix_sources(docs, shard_rows=100).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 2 and all(abs(r["sum(taken)"] / r["max(target)"] - 1) < 0.02 for r in got)
