"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier over
hashed byte trigrams is trained to tell the languages whose bit is set from
the others. A text's bits are decoded to the codeword with the least loss,
where a bit counts by how well its classifier did in training, so single wrong
bits are corrected.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import in_parts, text_bytes

#: Labelled documents of each language that the classifiers are trained on, at most about so many.
TRAINED_ROWS = 4000
FEATURES = 1 << 14
#: A prediction is ambiguous if the runner-up is at least this likely.
RIVAL = 0.25

_LETTERS = np.full(256, 32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # FEATURES x bits
    trust: np.ndarray  # of each bit


def codewords(count: int) -> np.ndarray:
    """A row of -1 and 1 for each language; all splits of a few languages, else random ones that lie far apart."""
    if count <= 6:
        splits = [bits for bits in itertools.product([1, -1], repeat=count) if bits[0] == 1 and -1 in bits]
        return np.array(splits, np.float32).reshape(-1, count).T
    rng, size = np.random.default_rng(7), 15 + 4 * math.ceil(math.log2(count))
    tries = [rng.choice(np.array([-1, 1], np.float32), (count, size)) for _ in range(200)]
    apart = lambda m: ((m @ m.T - size * np.eye(count)).max(), abs(m.sum(0)).max())
    return min(tries, key=apart)


def _grams(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of the trigram at each byte, and where each text begins; a text's last two trigrams reach into the next and count as blank."""
    data, at = text_bytes(texts)
    codes = np.full(len(data) + 2, 32, np.int64)
    codes[:-2] = _LETTERS[data]
    grams = ((codes[:-2] * 8191 + codes[1:-1]) * 8191 + codes[2:]) * 2654435761
    grams = (grams >> 20) & (FEATURES - 1)
    full = at[1:][np.diff(at) > 0]
    grams[full - 1] = 0
    grams[np.maximum(full - 2, 0)] = 0
    return grams, at


def _sums(texts: pa.ChunkedArray | pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's trigrams, for each bit."""
    grams, at = _grams(texts)
    out = np.zeros((len(at) - 1, weights.shape[1]))
    for t in np.flatnonzero(np.diff(at)):
        counts = np.bincount(grams[at[t] : at[t + 1]], minlength=FEATURES) if at[t + 1] - at[t] > 4 * FEATURES else None
        found = counts @ weights if counts is not None else weights[grams[at[t] : at[t + 1]]].sum(0)
        out[t] = found / (at[t + 1] - at[t])
    return out


def train(docs: DataFrame, rows: int = TRAINED_ROWS) -> Model:
    """Learn from the text and lang of docs (rows without either are ignored), from about `rows` documents a language."""
    docs = docs.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0))
    part = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, rows / size))])
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < 1_000_000 * F.element_at(part, F.col("lang"))).select("lang", "text")
    index = {lang: k for k, lang in enumerate(languages)}

    def count(batches):
        totals = np.zeros((len(languages), FEATURES), np.int64)
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            grams, at = _grams(batch["text"])
            own = np.array([index[x] for x in batch["lang"].to_pylist()], np.int64)
            totals += np.bincount(np.repeat(own, np.diff(at)) * FEATURES + grams, minlength=totals.size).reshape(totals.shape)
        lang, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.int32()), "gram": pa.array(gram, pa.int32()), "n": pa.array(totals[lang, gram], pa.int64())})

    found = sample.mapInArrow(count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), FEATURES))
    counts[found["lang"].to_numpy(), found["gram"].to_numpy()] = found["n"].to_numpy()
    shares = (counts + 0.1) / (counts.sum(1, keepdims=True) + 0.1 * FEATURES)
    code = codewords(len(languages))
    side = lambda sign: (code == sign).astype(float).T @ shares / np.maximum((code == sign).sum(0), 1)[:, None]
    weights = np.log(side(1) / side(-1)).T if code.shape[1] else np.zeros((FEATURES, 0))
    # How far apart the means of a bit's two sides are, per trigram.
    means = (shares @ weights) * code if code.shape[1] else np.zeros((len(languages), 0))
    return Model(languages, code, weights.astype(np.float32), np.maximum(means.min(0), 1e-3) if code.shape[1] else np.zeros(0))


def decode(margins: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language of each row of bit margins, its likelihood among all, and that of the runner-up."""
    if len(model.languages) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins)), np.zeros(len(margins))
    scaled = np.clip(margins / model.trust, -30, 30)
    losses = np.stack([np.log1p(np.exp(-2 * scaled * word)) @ (model.trust / model.trust.sum()) for word in model.codewords], 1)
    likely = np.exp(-4 * (losses - losses.min(1, keepdims=True)))
    likely /= likely.sum(1, keepdims=True)
    order = np.argsort(-likely, axis=1, kind="stable")
    rows = np.arange(len(margins))
    return order[:, 0], likely[rows, order[:, 0]], likely[rows, order[:, 1]]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row, from its whole text alone.

    Texts that are null or have no letter are `und` with score 0, and so is
    everything if the model knows no language. Other columns are ignored.
    """

    def predict(batches):
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            known = np.array([bool(model.languages) and _has_letter(t) for t in batch["text"].to_pylist()], bool)
            lang, score, rival = np.full(len(known), "und", object), np.zeros(len(known)), np.zeros(len(known))
            if known.any():
                best, sure, second = decode(_sums(batch["text"].filter(pa.array(known)), model.weights), model)
                lang[known], score[known], rival[known] = np.array(model.languages, object)[best], sure, second
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score), "ambiguous": pa.array(rival >= RIVAL)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
