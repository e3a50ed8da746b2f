"""Data quality: quarantine of unusable ranking payloads and call-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.classify import BUCKETS, TIERS
from callscope.functions.dates import in_range
from callscope.functions.payload import payload_problem
from callscope.params import BuildParams


def quarantined_rank_outputs(rank_outputs: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Ranking rows (all of them, not only the latest) whose payload yields no entry.

    Columns are kept as they are, plus ``reason``: missing, not_json,
    no_data or bad_entry.
    """
    rows = rank_outputs.where(
        F.col("correlationId").isNotNull()
        & (F.lower("modelFieldName") == F.lit(p.rank_model_name.lower())))
    return rows.select("correlationId", "_timeStamp", "modelFieldName", "outputValueString",
                       payload_problem("outputValueString").alias("reason")).where(
        F.col("reason").isNotNull())


def write_quarantine(rank_outputs: DataFrame, path: str,
                     p: BuildParams = BuildParams()) -> None:
    """Write the quarantined rows to a side table (Parquet)."""
    quarantined_rank_outputs(rank_outputs, p).write.mode("overwrite").parquet(path)


def _tier_bad(c: str):
    return F.col(c).isNotNull() & ~F.col(c).isin(*TIERS)


# Invariants of a built call table; each is a per-row violation test.
def _row_checks(p: BuildParams) -> dict:
    size = F.size
    return {
        "bucket_value": ~F.coalesce(F.col("classification_bucket").isin(*BUCKETS), F.lit(False)),
        "flag_sum": (F.col("adhered_call") + F.col("slide_call") + F.col("all_plans_call")) > 1,
        "tier_value": _tier_bad("first_pitch_type") | _tier_bad("sale_type"),
        "sale_without_order": F.col("sale_type").isNotNull()
        & (F.col("order_count").isNull() | (F.col("order_count") == 0)),
        "list_lengths": (size("pitches_in_order") != size("pitches_canonical_in_order"))
        | (size("pitches_in_order") != size("pitches_plan_category_in_order")),
        "empty_lists": (size("pitches_in_order") == 0) | (size("recommended_in_order") == 0),
        "date_window": ~in_range("call_date", p.start_date, p.end_date),
    }


CHECKS = ("duplicate_call_id", "bucket_value", "flag_sum", "tier_value", "sale_without_order",
          "list_lengths", "empty_lists", "date_window")


def call_table_checks(df: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Violation count per invariant (one row per check).

    One shuffle on call_id counts duplicates and row violations together;
    a global aggregate then sums them.
    """
    checks = _row_checks(p)
    per_call = df.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.when(F.coalesce(c, F.lit(True)), 1).otherwise(0)).alias(n)
          for n, c in checks.items()])
    totals = per_call.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
        .alias("duplicate_call_id"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in checks])
    structs = [F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
               for n in CHECKS]
    return totals.select(F.inline(F.array(*structs)))


class CallTableCheckError(AssertionError):
    """A built call table breaks one of its invariants."""


def assert_call_table(df: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Run the checks and fail when any violation count is above zero."""
    result = call_table_checks(df, p)
    bad = [(r["check"], r["violations"]) for r in result.collect() if r["violations"]]
    if bad:
        raise CallTableCheckError(f"call table checks failed: {bad}")
    return result


def recommendation_coverage(pitch_lists: DataFrame, latest: DataFrame) -> DataFrame:
    """Per pitch day and model version: pitched calls, calls with a usable
    ranking (at least one recommended product) and their share, and the
    version's share of the day.

    Calls without a ranking, or whose payload names no version, count under
    '(none)'. Watches the model feed: a version that stops producing usable
    rankings shows up as a falling usable share.
    """
    from callscope.functions.payload import is_json_value
    from callscope.plans.components import call_recommendations

    recs = call_recommendations(latest).select(
        "call_id", (F.size("recommended_in_order") > 0).alias("_usable"))
    versions = latest.select(
        "call_id",
        F.when(is_json_value("payload"), F.get_json_object("payload", "$.model_version"))
        .alias("_version"))
    calls = pitch_lists.select("call_id", "call_date").join(recs, "call_id", "left") \
        .join(versions, "call_id", "left")
    counts = calls.groupBy(
        "call_date", F.coalesce("_version", F.lit("(none)")).alias("model_version")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.coalesce("_usable", F.lit(False)), 1)).alias("usable_calls"))
    day = F.sum("calls").over(Window.partitionBy("call_date"))
    usable = F.col("usable_calls") * F.lit(100.0) / F.col("calls")
    return counts.withColumn("usable_pct", usable).withColumn("pct_of_day", F.col("calls") * F.lit(100.0) / day)
