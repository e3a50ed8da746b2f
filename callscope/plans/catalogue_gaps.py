"""Pitched plan keys that the catalogue doesn't have, with the closest key that it has.

Plan points are looked up by exact key, so a pitch whose key is spelled
differently earns none. The closest catalogue key shows what was meant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import is_unknown_key
from callscope.params import BuildParams
from callscope.plans.components import pitch_rows, plan_canonical_keys
from callscope.session import checkpoint_dir

# The search starts with keys that differ in this many characters at most.
FIRST_REACH = 2


def _sharing_a_piece(keys: DataFrame, catalogue: DataFrame, within: int, longest: int) -> DataFrame:
    """Pairs that can be `within` edits or fewer apart.

    If a catalogue key is cut into within + 1 pieces, that many edits leave at
    least one of them whole and move it by `within` characters at most. So only
    keys that share such a piece are paired.
    """
    size = F.length("plan_key")
    cut = catalogue.select("plan_key", F.explode(F.sequence(F.lit(0), F.lit(within))).alias("k")).select(
        "plan_key", F.expr(f"int(length(plan_key) * k div {within + 1})").alias("begin"),
        F.expr(f"int(length(plan_key) * (k + 1) div {within + 1})").alias("end"))
    pieces = cut.select("plan_key", "begin",
                        F.expr("substring(plan_key, begin + 1, end - begin)").alias("piece"))
    parts = keys.select(
        "key", F.explode(F.sequence(F.lit(0), F.lit(longest // (within + 1) + 1))).alias("size"),
    ).where(F.col("size") <= F.length("key")).select(
        "key", "size", F.explode(F.expr("sequence(0, length(key) - size)")).alias("at")).select(
        "key", "at", F.expr("substring(key, at + 1, size)").alias("piece"))
    near = (F.abs(F.col("at") - F.col("begin")) <= within) & (F.abs(F.length("key") - size) <= within)
    return parts.join(pieces, "piece").where(near).select("key", "plan_key").distinct()


def nearest_keys(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each `key` the catalogue's `plan_key` with the smallest edit distance.

    Ties go to the first key by code point. Searches within a few edits first
    and three times as many for the keys that are left, so a common slip is
    never compared with the whole catalogue. No rows if the catalogue is empty.
    """
    checkpoint_dir(keys.sparkSession)
    longest = catalogue.agg(F.max(F.length("plan_key"))).first()[0]
    rest, found, within = keys.select("key").checkpoint(), [], FIRST_REACH
    while longest is not None and not rest.isEmpty():
        pairs = _sharing_a_piece(rest, catalogue, within, longest).withColumn(
            "distance", F.levenshtein("key", "plan_key", within)).where("distance >= 0")
        best = pairs.groupBy("key").agg(F.min(F.struct("distance", "plan_key")).alias("best"))
        found.append(best.checkpoint())
        rest = rest.join(found[-1], "key", "left_anti").checkpoint()
        within *= 3
    none = keys.select("key", F.lit(None).cast("struct<distance: int, plan_key: string>").alias("best"))
    every = reduce(DataFrame.unionByName, found, none.where("false"))
    return every.select("key", "best.plan_key", "best.distance")


def catalogue_key_gaps(pitch_events: DataFrame, plan_master: DataFrame,
                       p: BuildParams = BuildParams()) -> DataFrame:
    """Pitched keys that equal no catalogue key: pitches, calls, and the closest catalogue key.

    Counts the pitches that a call's pitch lists keep. Pitches are first added
    up per call, so a popular key doesn't gather in one task.
    """
    kept = pitch_rows(pitch_events, p).where(~is_unknown_key("canonical_key"))
    pitched = kept.groupBy("canonical_key", "call_id").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "canonical_key").agg(F.sum("n").alias("pitches"), F.count(F.lit(1)).alias("calls"))
    catalogue = plan_canonical_keys(plan_master).select(
        F.col("plan_canonical_key").alias("plan_key")).distinct()
    checkpoint_dir(pitch_events.sparkSession)
    gaps = pitched.join(catalogue, F.col("canonical_key") == F.col("plan_key"), "left_anti").checkpoint()
    closest = nearest_keys(gaps.select(F.col("canonical_key").alias("key")), catalogue)
    return gaps.join(closest, F.col("canonical_key") == F.col("key"), "left").select(
        "canonical_key", "pitches", "calls", F.col("plan_key").alias("nearest_plan_key"), "distance")
