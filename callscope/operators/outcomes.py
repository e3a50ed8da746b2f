"""What follows from how agents pitch: paths, effects, calibration and fair comparisons.

All of these aggregate calls once, by a few columns with few values, and do
their arithmetic on that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.classify import TIERS, sold
from callscope.functions.dates import in_range, sorted_range

SOLD_TIERS = (*TIERS, "Unknown", "No Sale")


def _cr() -> Column:
    """A call's conversion in percent: 100 if it wrote an order, else 0."""
    return F.when(sold(), F.lit(100.0)).otherwise(F.lit(0.0))


def pitch_path_steps(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """How often each tier follows another within a call's pitches, and what ends a call.

    A call goes from 'Start' through the tiers of its pitches to 'Sale' or 'No
    Sale'. pct is the step's share of all steps from the same tier.
    """
    end = F.when(sold(), F.lit("Sale")).otherwise(F.lit("No Sale"))
    tiers = F.coalesce("pitch_types_in_order", F.array().cast("array<string>"))
    steps = df.where(in_range("call_date", date_from, date_to)).select(
        F.explode(F.arrays_zip(F.concat(F.array(F.lit("Start")), tiers).alias("from_step"),
                               F.concat(tiers, F.array(end)).alias("to_step"))).alias("s"))
    counts = steps.groupBy("s.from_step", "s.to_step").agg(F.count(F.lit(1)).alias("steps"))
    return counts.withColumn(
        "pct", F.col("steps") * 100.0 / F.sum("steps").over(Window.partitionBy("from_step")))


def adherence_effect(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Results of Adherence against Slide calls among calls alike in agent tier and plan type.

    Both groups are compared within each pair of agent tier and top recommended
    plan type, and the differences averaged by the pairs' calls; so better agents
    or better plans don't pass for an effect of adherence. Pairs with fewer than
    two calls of either group are left out. std_error is the standard error of
    the difference.
    """
    groups = {"a": F.col("classification_bucket") == "Adherence", "s": F.col("classification_bucket") == "Slide"}
    values = {"overall_cr": _cr(), "gcv_per_call": F.col("gcv"), "points_per_call": F.col("points")}
    strata = df.where(in_range("call_date", date_from, date_to) & (groups["a"] | groups["s"])).groupBy(
        "agent_tier", "top_recommended_plan_type").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(m, 1)).alias(f"n_{g}") for g, m in groups.items()],
        *[f(F.when(m, v)).alias(f"{name}_{k}_{g}") for g, m in groups.items() for k, v in values.items()
          for name, f in (("mean", F.avg), ("var", F.var_samp))],
    ).where((F.col("n_a") >= 2) & (F.col("n_s") >= 2))

    def result(metric: str) -> Column:
        a, s = (F.sum(F.col("n") * F.col(f"mean_{metric}_{g}")) / F.sum("n") for g in groups)
        spread = sum(F.col(f"var_{metric}_{g}") / F.col(f"n_{g}") for g in groups)
        error = F.sqrt(F.sum(F.col("n") * F.col("n") * spread)) / F.sum("n")
        return F.struct(F.lit(metric).alias("metric"), F.coalesce(F.sum("n"), F.lit(0)).alias("calls"),
                        a.alias("adherence_value"), s.alias("slide_value"), (a - s).alias("difference"),
                        error.alias("std_error"))

    return strata.agg(F.array(*[result(k) for k in values]).alias("rows")).select(F.inline("rows"))


def probability_calibration(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Predicted against actual conversion per plan type and probability band.

    Looks at calls that followed the recommendation, with the probability of the
    recommended plan type. Band k holds probabilities from (k - 1) / 10 to below
    k / 10, band 10 also 1. brier is the mean squared difference of probability
    and outcome: 0 is perfect, and always saying 50 % gives 0.25.
    """
    types = {t: f"raw_prob_{t.lower()}" for t in ("Fixed", "Tiered", "Bundled", "Low")}
    p = F.coalesce(*[F.when(F.col("top_recommended_plan_type") == t, F.col(c)) for t, c in types.items()])
    rows = df.where(in_range("call_date", date_from, date_to) & (F.col("adhered_call") == 1)).select(
        F.col("top_recommended_plan_type").alias("plan_type"), p.alias("p"),
        F.when(sold(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("y")).where(F.col("p").between(0, 1))
    band = sum(((F.col("p") >= k / 10).cast("int") for k in range(1, 10)), F.lit(1))
    return rows.groupBy("plan_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("calls"), (F.avg("p") * 100.0).alias("predicted_pct"),
        (F.avg("y") * 100.0).alias("actual_pct"),
        F.avg((F.col("p") - F.col("y")) * (F.col("p") - F.col("y"))).alias("brier"))


def pitched_vs_sold_tier(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Tier of the plan sold, or no sale, by tier of the first pitch.

    All 24 pairs appear, numbered in the order of the tiers. 'Unknown' is a sale
    whose plan has no tier. pct is the share of calls with the same first pitch.
    """
    sold_tier = F.coalesce("sale_type", F.when(sold(), F.lit("Unknown")).otherwise(F.lit("No Sale")))
    counts = df.where(in_range("call_date", date_from, date_to) & F.col("first_pitch_type").isNotNull()).groupBy(
        F.col("first_pitch_type").alias("pitched_tier"), sold_tier.alias("sold_tier")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gcv").alias("gcv_per_call"))
    pairs = [(k + 1, *pair) for k, pair in enumerate((a, b) for a in TIERS for b in SOLD_TIERS)]
    grid = df.sparkSession.createDataFrame(pairs, "position int, pitched_tier string, sold_tier string")
    calls = F.coalesce("n", F.lit(0))
    total = F.sum(calls).over(Window.partitionBy("pitched_tier"))
    return grid.join(counts, ["pitched_tier", "sold_tier"], "left").select(
        "position", "pitched_tier", "sold_tier", calls.alias("calls"),
        F.when(total > 0, calls * 100.0 / total).alias("pct"), "gcv_per_call")


def agent_expected_results(df: DataFrame, date_from=None, date_to=None,
                           kind=("site_serp", "marketing_bucket", "mover_switcher")) -> DataFrame:
    """Each agent's conversion and value against what all agents get on the same kinds of calls.

    Traffic converts differently by origin, so a plain ranking of agents also
    ranks their luck. A call's kind is the columns `kind` together. The expected
    values are the means, over the agent's calls, of all agents' results on
    calls of that kind.
    """
    per_kind = df.where(in_range("call_date", date_from, date_to) & F.col("agent_name").isNotNull()).groupBy(
        "agent_name", *kind).agg(F.count(F.lit(1)).alias("n"), F.sum(_cr()).alias("cr"),
                                 F.count("gcv").alias("n_gcv"), F.sum("gcv").alias("gcv"))
    alike = Window.partitionBy(*kind)
    expected = per_kind.withColumns({
        "expected_cr": F.col("n") * F.sum("cr").over(alike) / F.sum("n").over(alike),
        "expected_gcv": F.col("n") * F.sum("gcv").over(alike) / F.sum("n_gcv").over(alike)})

    def mean(c, n="n"):
        return F.sum(c) / F.sum(n)

    totals = expected.groupBy("agent_name").agg(
        F.sum("n").alias("calls"), mean("cr").alias("overall_cr"), mean("expected_cr").alias("expected_cr"),
        mean("gcv", "n_gcv").alias("gcv_per_call"), mean("expected_gcv").alias("expected_gcv_per_call"))
    return totals.select(
        "agent_name", "calls", "overall_cr", "expected_cr",
        (F.col("overall_cr") - F.col("expected_cr")).alias("cr_difference"),
        "gcv_per_call", "expected_gcv_per_call",
        (F.col("gcv_per_call") - F.col("expected_gcv_per_call")).alias("gcv_difference"))


DRIVER_DIMENSIONS = ("marketing_bucket", "site_serp", "agent_tier", "top_recommended_plan_type")


def metric_change_drivers(df: DataFrame, pre, post, dimensions=DRIVER_DIMENSIONS) -> DataFrame:
    """How much of a metric's change comes from other calls and how much from other results.

    For each segment (a value of a dimension), mix_effect is what its changed
    share of the calls adds to the change, rate_effect what its own changed
    result adds; over a dimension's segments both together give total_change.
    A segment without calls in one range takes its result from the other. No
    rows if a range has no calls.
    """
    ranges = {name: in_range("call_date", *sorted_range(*r)) for name, r in (("pre", pre), ("post", post))}
    values = {"overall_cr": _cr(), "gcv_per_call": F.col("gcv")}
    segments = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                                  for d in dimensions]))
    rows = df.where(ranges["pre"] | ranges["post"]).select(
        *[m.alias(name) for name, m in ranges.items()], *[v.alias(k) for k, v in values.items()], segments)
    sums = rows.groupBy("dimension", "segment").agg(*[
        c.alias(f"{r}_{name}") for r in ranges for name, c in (
            ("calls", F.count(F.when(F.col(r), 1))),
            *[(f"n_{k}", F.count(F.when(F.col(r), F.col(k)))) for k in values],
            *[(f"sum_{k}", F.sum(F.when(F.col(r), F.col(k)))) for k in values])])
    every = Window.partitionBy("dimension")

    def effects(metric: str) -> Column:
        share, value, total = {}, {}, {}
        for r in ranges:
            calls, n, amount = (F.col(f"{r}_{c}") for c in ("calls", f"n_{metric}", f"sum_{metric}"))
            share[r] = F.try_divide(calls * 100.0, F.sum(calls).over(every))
            value[r] = F.try_divide(amount, n)
            total[r] = F.try_divide(F.sum(amount).over(every), F.sum(n).over(every))
        value = {"pre": F.coalesce(value["pre"], value["post"]), "post": F.coalesce(value["post"], value["pre"])}
        middle = (value["pre"] + value["post"]) / 2 - (total["pre"] + total["post"]) / 2
        return F.struct(
            F.lit(metric).alias("metric"), "dimension", "segment", share["pre"].alias("pre_pct"),
            share["post"].alias("post_pct"), value["pre"].alias("pre_value"), value["post"].alias("post_value"),
            ((share["post"] - share["pre"]) / 100 * middle).alias("mix_effect"),
            ((value["post"] - value["pre"]) * (share["pre"] + share["post"]) / 200).alias("rate_effect"),
            (total["post"] - total["pre"]).alias("total_change"))

    found = sums.select(F.array(*[effects(k) for k in values]).alias("rows")).select(F.inline("rows"))
    return found.where(F.col("pre_pct").isNotNull() & F.col("post_pct").isNotNull())
