"""Further call reports: pitch sequences, agent tiers and trends, objection
reasons of lost calls, and sold tiers by traffic source.

The pitch-sequence reports work on the call table's ordered lists with
array functions (per-row expressions plus one small aggregation); the
others are one aggregation each, with shares taken over the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.classify import rec_key, sold
from callscope.functions.dates import in_range
from callscope.functions.metrics import share_pct


def pitch_count_outcomes(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Calls, share of calls, conversion and value per number of clean pitches.

    First-pitch credit only goes to single-pitch calls; this shows what the
    longer conversations convert at.
    """
    rows = df.where(in_range("call_date", date_from, date_to)).withColumn(
        "pitch_count", F.size("pitches_in_order"))
    counts = rows.groupBy("pitch_count").agg(
        F.count(F.lit(1)).alias("calls"),
        share_pct(sold()).alias("overall_cr"),
        F.avg("gcv").alias("gcv_per_call"))
    return counts.withColumn(
        "share_pct", F.col("calls") * F.lit(100.0) / F.sum("calls").over(Window.partitionBy()))


def recommendation_hit_position(df: DataFrame) -> DataFrame:
    """Per call: the best recommendation slot any clean pitch matched, and the
    1-based position of the first pitch that matched any recommendation.

    A pitch matches slot k when the slot's canonical key occurs in the
    pitch's canonical key (the first-pitch rule, applied to every pitch).
    Nulls when nothing matched.
    """
    recs = [rec_key(k) for k in (1, 2, 3, 4)]

    def slot_of(key):
        # smallest matching slot for one pitch key, or null
        out = None
        for k, r in enumerate(recs, start=1):
            cond = key.isNotNull() & r.isNotNull() & (F.instr(key, r) > 0)
            out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
        return out

    slots = F.transform("pitches_canonical_in_order", slot_of)
    matched = F.filter(F.transform(slots, lambda s, i: F.when(s.isNotNull(), i + 1)),
                       lambda p: p.isNotNull())
    return df.select(
        "call_id",
        F.array_min(slots).alias("hit_slot"),
        F.get(matched, 0).alias("hit_pitch_position"),
    )


def tier_mix_by_agent_tier(df: DataFrame, grain: str = "week", date_from=None,
                           date_to=None) -> DataFrame:
    """Share of first-pitch tiers per agent tier and period (calls with a tier).

    Shows whether more senior agent tiers pitch the top recommendation first
    more often. Shares sum to 100 within each (period, agent tier).
    """
    from callscope.functions.dates import period_start
    rows = df.where(in_range("call_date", date_from, date_to)
                    & F.col("first_pitch_type").isNotNull() & F.col("agent_tier").isNotNull())
    counts = rows.groupBy(period_start("call_date", grain).alias("period_start"), "agent_tier",
                          F.col("first_pitch_type").alias("tier")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("period_start", "agent_tier"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def objection_reason_mix(df: DataFrame, grain: str = "week", date_from=None,
                         date_to=None) -> DataFrame:
    """Share of objection reasons among non-converting target calls per period.

    Reasons are compared trimmed and lower-cased; calls without a reason
    count as '(none)'.
    """
    from callscope.functions.dates import period_start
    rows = df.where(in_range("call_date", date_from, date_to) & ~sold()
                    & F.coalesce(F.col("in_frontend_target"), F.lit(False)))
    reason = F.lower(F.trim("objection_reason"))
    reason = F.when(reason.isNull() | (reason == ""), F.lit("(none)")).otherwise(reason)
    counts = rows.groupBy(period_start("call_date", grain).alias("period_start"),
                          reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("period_start"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def sale_type_by_marketing_bucket(df: DataFrame, grain: str = "week", date_from=None,
                                  date_to=None) -> DataFrame:
    """Share of sold tiers per marketing bucket and period (selling calls with a tier).

    Shows which traffic sources buy the recommended plan.
    """
    from callscope.functions.dates import period_start
    rows = df.where(in_range("call_date", date_from, date_to) & sold()
                    & F.col("sale_type").isNotNull() & F.col("marketing_bucket").isNotNull())
    counts = rows.groupBy(period_start("call_date", grain).alias("period_start"),
                          "marketing_bucket", "sale_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("period_start", "marketing_bucket"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def agent_adherence_trend(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Weekly adherence per agent against the agent's own pooled four prior weeks.

    The baseline pools the calls of the 28 days before the week (weeks with
    no calls simply add nothing), also before ``date_from``, which limits the
    weeks that are returned. The window runs over one row per agent and
    week, so an agent with a very large share of calls costs no more than
    any other.
    """
    from callscope.functions.dates import week_start
    weekly = df.where(F.col("agent_name").isNotNull()).groupBy("agent_name", week_start("call_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("adhered_call").alias("_adhered"))
    day = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("agent_name").orderBy(day).rangeBetween(-28, -1)
    out = weekly.select(
        "agent_name", "week_start", "calls",
        (F.col("_adhered") * 100.0 / F.col("calls")).alias("adherence_pct"),
        F.coalesce(F.sum("calls").over(w), F.lit(0)).cast("bigint").alias("baseline_calls"),
        F.sum("_adhered").over(w).alias("_base_adhered"))
    return out.select(
        "agent_name", "week_start", "calls", "adherence_pct", "baseline_calls",
        F.when(F.col("baseline_calls") > 0,
               F.col("_base_adhered") * 100.0 / F.col("baseline_calls"))
        .alias("baseline_adherence_pct"),
    ).where(in_range("week_start", date_from, date_to)).withColumn("delta_pp", F.col("adherence_pct") - F.col("baseline_adherence_pct"))


def center_sale_tier_trend(df: DataFrame, tier: str = "Diamond", date_from=None,
                           date_to=None) -> DataFrame:
    """Weekly share of one sold tier per contact center against the center's
    pooled four prior weeks (selling calls with a tier).

    Like the agent trend, the window runs over one row per center and week.
    """
    from callscope.functions.dates import week_start
    rows = df.where(sold() & F.col("sale_type").isNotNull() & F.col("center_location").isNotNull())
    weekly = rows.groupBy("center_location", week_start("call_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("sale_type") == F.lit(tier), 1)).alias("_hits"))
    day = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("center_location").orderBy(day).rangeBetween(-28, -1)
    out = weekly.select(
        "center_location", "week_start", "sales",
        (F.col("_hits") * 100.0 / F.col("sales")).alias("tier_pct"),
        F.coalesce(F.sum("sales").over(w), F.lit(0)).cast("bigint").alias("baseline_sales"),
        F.sum("_hits").over(w).alias("_base_hits"))
    return out.select(
        "center_location", "week_start", "sales", "tier_pct", "baseline_sales",
        F.when(F.col("baseline_sales") > 0, F.col("_base_hits") * 100.0 / F.col("baseline_sales"))
        .alias("baseline_tier_pct"),
    ).where(in_range("week_start", date_from, date_to)).withColumn("delta_pp", F.col("tier_pct") - F.col("baseline_tier_pct"))
