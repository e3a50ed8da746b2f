"""Where pitched calls drop out on the way to the population that reports look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.classify import has_low_rec_column
from callscope.functions.dates import week_start
from callscope.params import BuildParams
from callscope.plans import components as K
from callscope.sources.tables import TableSource

# Outcomes in the order in which they are tested; the last five are calls of the call table.
OUTCOMES = ("no_ranking", "no_recommendation", "no_clean_pitch", "outside_target",
            "failed_qualification", "payless_pitch", "low_recommendation", "happy_path")


def call_outcomes(src: TableSource, p: BuildParams = BuildParams()) -> DataFrame:
    """call_id, call_date and outcome of every pitched call, with the first reason that applies."""
    agent_calls = src.read("agent_calls")
    rankings = K.call_recommendations(K.latest_rank_output(src.read("rank_outputs"), p))
    calls = K.call_pitch_lists(src.read("pitch_events"), p).join(rankings, "call_id", "left")
    calls = K.flag_join(calls, K.target_session_call_ids(src.read("frontend_sessions"), agent_calls, p),
                        "in_target", unique=True)
    calls = K.flag_join(calls, K.failed_qualification_ids(src.read("qualification_results"), p), "failed")
    tests = (F.col("recommended_in_order").isNull(), F.size("recommended_in_order") == 0,
             F.size("pitches_in_order") == 0, ~F.col("in_target"), F.col("failed"),
             F.col("has_payless_pitch"), has_low_rec_column(), F.lit(True))
    first = F.coalesce(*[F.when(t, F.lit(name)) for name, t in zip(OUTCOMES, tests, strict=True)])
    return calls.select("call_id", "call_date", first.alias("outcome"))


def attrition_by_week(outcomes: DataFrame) -> DataFrame:
    """Calls of each outcome per week, and their share of the week's pitched calls."""
    counts = outcomes.groupBy(week_start("call_date").alias("week_start"), "outcome").agg(
        F.count(F.lit(1)).alias("calls"))
    week = F.sum("calls").over(Window.partitionBy("week_start"))
    return counts.withColumn("pct", F.col("calls") * 100.0 / week)
