"""Near-duplicate documents by consistent weighted sampling.

A document is a set of five-word shingles weighted by term frequency times
inverse document frequency. Improved consistent weighted sampling draws one
shingle per hash so that two documents agree with a probability equal to their
weighted Jaccard similarity. Bands of several samples gather candidates, and
the similarity of each candidate pair is then computed in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import BLOCK_BYTES, QUESTIONS, answer, answers_of, ask, in_blocks
from callscope.llm.components import components
from callscope.llm.words import Words, mix, ngrams, split_words
from callscope.session import checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 12, 4
REPRESENTATIVES = 16
#: Up to so many, the rounded document frequencies tell numbers of texts apart.
FEW_COPIES = 8
#: Classes of document frequency in which the weights of a text's shingles are summed.
LEVELS = 8
#: How much more a shingle of one document weighs than one of all documents.
#: Kept small: the text of a large group of copies is common too, and must still outweigh their differences.
IDF_SHARE = 0.1
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_NO_ID = 2**63 - 1
_SIGNED = "doc_id long, row_key long, node long, twin int, bands array<long>, vector binary, total double, levels array<double>, rarity double"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Draws of Gamma(2, 1), and logarithms of other ones, which 16 bits of a hash pick from."""
    rng = np.random.default_rng(20)
    return rng.gamma(2, size=1 << 16).astype(np.float32), np.log(rng.gamma(2, size=1 << 16)).astype(np.float32)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by text and hash: text, hash, count. A text of fewer words is one shingle."""
    keys, whole = ngrams(words, SHINGLE)
    text = words.text_of_word()
    keys, text = [keys[whole]], [text[whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(words.first) == n)
        keys.append(ngrams(words, n)[0][words.first[short]])
        text.append(short)
    keys, text = np.concatenate(keys), np.concatenate(text)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys) != 0) | (np.diff(text) != 0)
    starts = np.flatnonzero(new)
    return text[starts], keys[starts], np.diff(np.append(starts, len(keys)))


def _nodes(words: Words) -> np.ndarray:
    """One hash for each text's sequence of words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes ^ mix(place.astype(np.uint64))))])
    return mix(np.diff(sums[words.first])).astype(np.int64)


def signatures(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BANDS hashes for each set of weighted shingles; starts: where each set begins."""
    gamma, log_gamma = _tables()
    log_weights, place = np.log(weights).astype(np.float32), np.arange(len(keys), dtype=np.uint64)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for k, seed in enumerate(_SEEDS):
        bits = mix(keys ^ seed)
        r = gamma[bits & np.uint64(0xFFFF)]
        shift = ((bits >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(log_weights / r + shift)
        rank = log_gamma[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (level - shift + 1)
        order = rank.view(np.int32)
        order = np.where(order < 0, ~order, order | np.int32(-(2**31))).view(np.uint32)
        first = np.minimum.reduceat((order.astype(np.uint64) << np.uint64(32)) | place, starts) & np.uint64(0xFFFFFFFF)
        drawn = mix(keys[first] + level[first].astype(np.int64).astype(np.uint64))
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] * np.uint64(31) + drawn + np.uint64(k))
    return bands


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """Sum of the smaller over sum of the larger weights of two vectors (32-bit shingle hashes, then weights)."""
    (ka, wa), (kb, wb) = ((np.frombuffer(v, np.uint32, len(v) // 8), np.frombuffer(v, np.float32, offset=len(v) // 2)) for v in (a, b))
    _, i, j = np.intersect1d(ka, kb, assume_unique=False, return_indices=True)
    both = float(np.minimum(wa[i], wb[j]).sum())
    return both / (float(wa.sum()) + float(wb.sum()) - both)


def _signed(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row for each document; bands and vector only where another text can be similar enough."""
    rows, count = in_blocks(docs, [F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key")], block_bytes)
    log_all = math.log(max(2, docs.count()))
    by_block = rows.groupBy("block")

    def ask_frequencies(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys, texts = np.unique(np.concatenate([_shingles(words)[1], _nodes(words).view(np.uint64)]), return_counts=True)
        return ask(table["block"][0].as_py(), count, keys, texts.astype(np.uint32), bits=32)

    def rarity(texts: np.ndarray, own: np.ndarray | None) -> np.ndarray:
        """255: in one text only; else from 254 down, with the logarithm of the document frequency."""
        return np.where(texts < 2, 255, np.clip(254 * (1 - np.log(texts) / log_all), 0, 254)).astype(np.uint8)

    few_copies = int(rarity(np.array([FEW_COPIES]), None)[0])

    def sign(table: pa.Table, said: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        size = len(words.first) - 1
        node, full = _nodes(words), np.diff(words.first) > 0
        ids = table["doc_id"].combine_chunks()
        order = np.lexsort((node, ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)))
        twin, known = np.zeros(size, np.int32), ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for a, b in zip(order[:-1], order[1:], strict=True):
            if known[a] == known[b] and node[a] == node[b]:
                twin[b] = twin[a] + 1
        bands, vectors = [None] * size, [None] * size
        total = rarity = np.zeros(size)
        levels = np.zeros((size, LEVELS))
        if len(said):
            text, keys, times = _shingles(words)
            asked, texts = np.unique(np.concatenate([keys, node.view(np.uint64)])), answers_of(said, 0, "u1")
            rare, copies = texts[np.searchsorted(asked, keys)], texts[np.searchsorted(asked, node.view(np.uint64))][text]
            # A shingle in as many texts as there are copies of this one is in no other.
            other = (rare < 255) & ((rare != copies) | (copies < few_copies))
            weights = (times * (1 + IDF_SHARE * (rare / 255.0))).astype(np.float32)
            total, rarity = np.bincount(text, weights, size), np.bincount(text, weights * rare, size)
            levels = np.bincount(text * LEVELS + rare // (256 // LEVELS), weights * other, size * LEVELS).reshape(size, LEVELS)
            mine = ((levels.sum(1) >= (SIMILARITY - 1e-4) * total) & full)[text]
            text, keys, weights = text[mine], keys[mine], weights[mine]
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            found = signatures(keys, weights, starts).astype(np.int64) if len(text) else []
            for t, a, b, hashes in zip(text[starts], starts, np.append(starts, len(text))[1:], found, strict=True):
                bands[t], vectors[t] = hashes, keys[a:b].astype(np.uint32).tobytes() + weights[a:b].tobytes()
        return pa.table({
            "doc_id": ids, "row_key": table["row_key"], "node": pa.array(node, pa.int64(), mask=~full), "twin": pa.array(twin),
            "bands": pa.array(bands, pa.list_(pa.int64())), "vector": pa.array(vectors, pa.binary()),
            "total": total.astype(float), "levels": pa.array([*levels.astype(float)], pa.list_(pa.float64())), "rarity": rarity / np.maximum(total, 1),
        })

    frequencies = answer(by_block.applyInArrow(ask_frequencies, QUESTIONS), "u4", rarity, bits=32)
    return by_block.cogroup(frequencies.groupBy("block")).applyInArrow(sign, _SIGNED)


def _links(pairs: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is high enough."""

    def similar(batches):
        for batch in batches:
            a, b = batch["va"].to_pylist(), batch["vb"].to_pylist()
            close = [weighted_jaccard(x, y) >= similarity for x, y in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    side = lambda name: vectors.select(F.col("node").alias(name), F.col("vector").alias(f"v{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "va", "vb").mapInArrow(similar, "a long, b long")


def _possible(a: str, b: str, similarity: float) -> Column:
    """Whether two texts could be similar enough, if their shingles of about the same frequency were the same."""
    both = sum(F.least(F.get(f"{a}.levels", F.lit(k)), F.get(f"{b}.levels", F.lit(k))) for k in range(LEVELS))
    return both >= (similarity - 1e-4) * (F.col(f"{a}.total") + F.col(f"{b}.total") - both)


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.greatest("m.node", "o.node").alias("a"), F.least("m.node", "o.node").alias("b")).distinct()


def _unlinked(members: DataFrame, found: DataFrame, few: bool, similarity: float) -> DataFrame:
    """Pairs of each bucket's members outside its largest class with members of other classes.

    few: only with up to REPRESENTATIVES members of the largest class, which
    is enough for most of a large group of copies.
    """
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").count().groupBy("bucket")
    largest = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    placed = placed.join(largest, "bucket")
    outside = placed.where("component != largest")
    if few:
        part = F.pmod(F.xxhash64("node"), F.lit(REPRESENTATIVES)).alias("part")
        first = F.min(F.struct("rarity", "node", "total", "levels")).alias("first")
        placed = placed.where("component = largest").groupBy("bucket", "component", part).agg(first).select("bucket", "component", "first.*")
    return _pairs(outside.alias("o").join(placed.alias("m"), (F.col("o.bucket") == F.col("m.bucket")) & (F.col("o.component") != F.col("m.component")) & _possible("o", "m", similarity)))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents that are linked by weighted Jaccard similarities of at least `similarity` (0.8 or more).

    Returns doc_id, class_id (smallest doc_id of the class), class_size, kept
    (true for one row of each class) and row_key (a hash of doc_id and text)
    for every row. Texts with the same
    words are one node of the graph, known by a 64-bit hash. Null and empty
    texts are alone in their class. Rows without doc_id rank last; of repeated
    rows one is kept. Other columns are ignored.

    Each candidate bucket compares all its members with the most typical one. Members
    that this doesn't join to the bucket's largest class are compared with a
    few of that class, and those still outside with every member, so no link
    between classes is missed within a bucket.
    """
    checkpoint_dir(docs.sparkSession)
    signed = _signed(docs, block_bytes).checkpoint()
    vectors = signed.where("vector is not null").select("node", "vector", "bands", "total", "levels", "rarity").dropDuplicates(["node"])
    facts = ["node", "total", "levels", "rarity"]
    members = vectors.select(*facts, F.posexplode("bands").alias("band", "hash")).select(F.xxhash64("band", "hash").alias("bucket"), *facts)
    # The member whose shingles are the most common stands nearest to the text that a group was copied from.
    heads = members.groupBy("bucket").agg(F.min(F.struct("rarity", "node", "total", "levels")).alias("head"), F.count("*").alias("size")).where("size > 1")
    members = members.join(heads, "bucket").checkpoint()
    pairs = _pairs(members.alias("m").withColumn("o", F.col("head")).where(F.col("m.node") != F.col("o.node")).where(_possible("m", "o", similarity)))
    edges = _links(pairs, vectors, similarity).checkpoint()
    found = components(edges).checkpoint()

    for few in (True, False):
        more = _links(_unlinked(members.where("size > 2").select("bucket", *facts), found, few, similarity), vectors, similarity).checkpoint()
        if not more.isEmpty():
            edges = edges.unionByName(more)
            found = components(edges).checkpoint()

    rank = F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "node", "twin")
    rows = signed.select("doc_id", "row_key", "node", "twin").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = rows.where("node is not null").groupBy("component").agg(F.min(rank).alias("first"), F.min("doc_id").alias("least"), F.count("*").alias("size"))
    return rows.join(classes, "component", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("first") == rank, F.lit(True)).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns; rows that are repeated whole count once."""
    kept = near_duplicate_classes(docs).where("kept").select("row_key")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
