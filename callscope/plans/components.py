"""Per-call components of the call-level table.

Each function turns raw tables (already conformed to their declared
schemas) into one keyed DataFrame. All of them aggregate or join on
``call_id`` so that, when they are assembled, Spark can reuse one hash
partitioning on ``call_id`` across the joins instead of reshuffling.

Null call ids never form a group: every component drops them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.dates import in_range
from callscope.functions.payload import recommendation_columns, score_columns, with_entry
from callscope.functions.text import (
    is_unknown_key,
    noterm,
    plan_canonical_key,
    to_number,
)
from callscope.operators.dedup import first_per_key
from callscope.params import BuildParams

# Screen modules whose display is tracked per call.
VIEW_MODULES = {
    "has_top_rec_pitch_view": "top_rec_pitch",
    "has_slide_recs_pitch_view": "slide_recs_pitch",
    "has_all_plans_pitch_view": "all_plans_pitch",
}

# Routing split name -> marketing bucket. A split also matches with a
# '_serp' suffix; every other value (null included) is 'Other Bucket'.
MARKETING_BUCKETS = {
    "natural_marketingbucket": "Natural",
    "brandpartner_marketingbucket": "Brand-Partner",
    "generic_marketingbucket": "Generic",
    "aggregator_marketingbucket": "Aggregator",
    "competitor_marketingbucket": "Competitor",
    "dereg_utility_check": "Utility",
    "pmax_marketingbucket": "PMax",
    "nrg_bucket": "NRG",
}
OTHER_BUCKET = "Other Bucket"


def _window(col: str | Column, p: BuildParams) -> Column:
    return in_range(col, p.start_date, p.end_date)


def flag_join(calls: DataFrame, flagged_ids: DataFrame, name: str,
              unique: bool = False) -> DataFrame:
    """Left-join a set of call ids as a boolean column (absent -> false).

    ``unique`` says the ids are already distinct, which saves an aggregation.
    """
    ids = flagged_ids.select("call_id")
    marks = (ids if unique else ids.distinct()).withColumn(name, F.lit(True))
    return calls.join(marks, "call_id", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )


def target_center_lookup(agent_calls: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """One target-center value per call (exact match on the center name)."""
    return (
        agent_calls.where(F.col("call_id").isNotNull()
                          & F.col("center_location").isin(*p.target_centers))
        .groupBy("call_id")
        .agg(F.min("center_location").alias("center_location"))
    )


def pitched_call_ids(pitch_events: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Distinct calls with a pitch row dated inside the window."""
    return (
        pitch_events.where(F.col("call_id").isNotNull() & _window("call_date", p))
        .select("call_id").distinct()
    )


def target_session_call_ids(frontend_sessions: DataFrame, agent_calls: DataFrame,
                            p: BuildParams = BuildParams()) -> DataFrame:
    """Calls with a front-end session dated in the window, taken in a target center."""
    sessions = frontend_sessions.where(
        F.col("call_id").isNotNull() & F.col("session_start_date").isNotNull()
        & _window("session_start_date", p)
    ).select("call_id")
    return sessions.join(target_center_lookup(agent_calls, p).select("call_id"),
                         "call_id", "left_semi").distinct()


def target_call_flags(pitch_events: DataFrame, frontend_sessions: DataFrame,
                      agent_calls: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """in_frontend_target per pitched call of the window (never null)."""
    return flag_join(pitched_call_ids(pitch_events, p),
                     target_session_call_ids(frontend_sessions, agent_calls, p),
                     "in_frontend_target")


def latest_objection(frontend_sessions: DataFrame, agent_calls: DataFrame,
                     p: BuildParams = BuildParams()) -> DataFrame:
    # Its calls are exactly the target-session calls (same qualifying sessions),
    # so the call-table build takes in_frontend_target from it as well.
    """Objection reason of the latest qualifying session per target call.

    The maximum of (session start, reason) keeps the reason of the latest
    session even when it is null (ties on the start go to the larger
    reason). It aggregates map-side first, so a call with many sessions is
    reduced before the shuffle.
    """
    sessions = frontend_sessions.where(
        F.col("call_id").isNotNull() & F.col("session_start_date").isNotNull()
        & _window("session_start_date", p)
    ).join(target_center_lookup(agent_calls, p).select("call_id"), "call_id", "left_semi")
    latest = F.max(F.struct("session_start_date", "objection_reason"))
    return sessions.groupBy("call_id").agg(latest["objection_reason"].alias("objection_reason"))


def failed_qualification_ids(qualification_results: DataFrame,
                             p: BuildParams = BuildParams()) -> DataFrame:
    """Calls where a listed supplier's check returned FAILURE inside the window."""
    return qualification_results.where(
        F.col("call_id").isNotNull()
        & F.col("providerName").isin(*p.failure_providers)
        & (F.upper(F.trim("response")) == F.lit("FAILURE"))
        & _window("event_ts", p)
    ).select("call_id")


def failed_qualification_flags(pitch_events: DataFrame, qualification_results: DataFrame,
                               p: BuildParams = BuildParams()) -> DataFrame:
    """failed_qualification per pitched call of the window (never null)."""
    return flag_join(pitched_call_ids(pitch_events, p),
                     failed_qualification_ids(qualification_results, p),
                     "failed_qualification")


PITCH_LIST_COLUMNS = (
    "pitches_in_order", "pitches_canonical_in_order", "pitches_plan_category_in_order",
    "first_pitch", "first_pitch_canonical", "first_pitch_plan_category",
)


def pitch_rows(pitch_events: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Pitch rows that take part in a call's lists: in the window, with a product."""
    return pitch_events.where(
        F.col("call_id").isNotNull() & F.col("product_pitched").isNotNull()
        & _window("call_date", p)
    )


def pitch_list_aggregates() -> list[Column]:
    """Per-call aggregates of pitch rows: earliest date, payless test, clean entries.

    The payless test looks at every entry (before cleaning); the entries
    collected are the clean ones, as structs so that sorting them orders by
    (pitch_index, product_pitched, canonical_key, plan_category), nulls first.
    """
    entry = F.struct("pitch_index", "product_pitched", "canonical_key", "plan_category")
    return [
        F.min("call_date").alias("call_date"),
        F.bool_or(F.coalesce(F.col("canonical_key").contains("payless"), F.lit(False)))
        .alias("has_payless_pitch"),
        F.collect_list(F.when(~is_unknown_key("canonical_key"), entry)).alias("_entries"),
    ]


def finish_pitch_lists(agg: DataFrame) -> DataFrame:
    """Ordered lists and first pitch from the per-call aggregates."""
    entries = F.sort_array("_entries")
    return agg.select(
        "call_id", "call_date",
        F.transform(entries, lambda e: e["product_pitched"]).alias("pitches_in_order"),
        F.transform(entries, lambda e: e["canonical_key"]).alias("pitches_canonical_in_order"),
        F.transform(entries, lambda e: e["plan_category"]).alias("pitches_plan_category_in_order"),
        F.get(entries, 0)["product_pitched"].alias("first_pitch"),
        F.get(entries, 0)["canonical_key"].alias("first_pitch_canonical"),
        F.get(entries, 0)["plan_category"].alias("first_pitch_plan_category"),
        "has_payless_pitch",
    )


def call_pitch_lists(pitch_events: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Ordered pitch lists per call, unknown keys cleaned out (one aggregation on call_id)."""
    return finish_pitch_lists(
        pitch_rows(pitch_events, p).groupBy("call_id").agg(*pitch_list_aggregates()))


def rank_rows(rank_outputs: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Ranking outputs with a call id and a payload (model name matched ignoring case)."""
    return rank_outputs.where(
        (F.lower("modelFieldName") == F.lit(p.rank_model_name.lower()))
        & F.col("correlationId").isNotNull() & F.col("outputValueString").isNotNull()
    ).select(
        F.col("correlationId").try_cast("bigint").alias("call_id"),
        F.col("_timeStamp").alias("ts"),
        F.col("outputValueString").alias("payload"),
    ).where(F.col("call_id").isNotNull())


def latest_rank_aggregates() -> list[Column]:
    """Latest payload per call; null timestamps rank below all others.

    Ties on the timestamp go to the larger payload text, so the pick is
    deterministic.
    """
    latest = F.max(F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("payload")))
    return [F.max("ts").alias("output_ts"), latest["payload"].alias("payload")]


def latest_rank_output(rank_outputs: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Latest ranking output per call."""
    return rank_rows(rank_outputs, p).groupBy("call_id").agg(*latest_rank_aggregates())


def call_recommendations(latest: DataFrame) -> DataFrame:
    """Recommendation lists parsed from each call's latest payload."""
    return with_entry(latest).select("call_id", *recommendation_columns(F.col("_entry")))


def rank_scores(latest: DataFrame) -> DataFrame:
    """Probabilities, expected points and score gaps from each call's latest payload."""
    return with_entry(latest).select("call_id", *score_columns(F.col("_entry")))


def parsed_rankings(latest: DataFrame) -> DataFrame:
    """Recommendations and scores in one pass over the parsed payload."""
    parsed = with_entry(latest).select("call_id", "_entry")
    return parsed.select(
        "call_id",
        *recommendation_columns(F.col("_entry")),
        *score_columns(F.col("_entry")),
    )


def view_rows(element_views: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Views of the tracked modules inside the window, keyed by call_id."""
    return element_views.where(
        F.col("callId").isNotNull() & _window("event_ts", p)
        & F.col("moduleName").isin(*VIEW_MODULES.values())
    ).withColumnRenamed("callId", "call_id")


def view_aggregates() -> list[Column]:
    return [F.bool_or(F.col("moduleName") == F.lit(m)).alias(n) for n, m in VIEW_MODULES.items()]


def view_flags(element_views: DataFrame, p: BuildParams = BuildParams()) -> DataFrame:
    """Three per-call flags for screen modules shown inside the window."""
    return view_rows(element_views, p).groupBy("call_id").agg(*view_aggregates())


def agent_call_attributes(agent_call_report: DataFrame, agent_calls: DataFrame,
                          p: BuildParams = BuildParams()) -> DataFrame:
    """Agent, tier and order count per target-center call, with a 0/1 order rate.

    A call with several report rows keeps the one with the greatest
    order_count (null lowest), then agent_name, then agent_tier ascending
    (nulls last).
    """
    rows = agent_call_report.where(F.col("call_id").isNotNull()).join(
        target_center_lookup(agent_calls, p), "call_id", "inner")
    one = first_per_key(rows, "call_id", [
        F.col("order_count").desc_nulls_last(),
        F.col("agent_name").asc_nulls_last(),
        F.col("agent_tier").asc_nulls_last(),
    ])
    return one.select(
        "call_id", "center_location", "order_count", "agent_tier", "agent_name",
        F.when(F.col("order_count") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("order_rate"),
    )


def points_values(order_points: DataFrame) -> DataFrame:
    """Usable points per submission row: trimmed text read as a number."""
    return order_points.select("call_id", to_number("points").alias("points")).where(
        F.col("call_id").isNotNull() & F.col("points").isNotNull())


def points_gcv_rows(order_points: DataFrame, plan_orders: DataFrame) -> DataFrame:
    """Usable points and non-null contract values stacked as (call_id, points, gcv) rows."""
    pts = points_values(order_points).select(
        "call_id", "points", F.lit(None).cast("double").alias("gcv"))
    gcv = plan_orders.where(F.col("call_id").isNotNull() & F.col("gcv_v2").isNotNull()).select(
        "call_id", F.lit(None).cast("double").alias("points"), F.col("gcv_v2").alias("gcv"))
    return pts.unionByName(gcv)


def points_gcv_aggregates() -> list[Column]:
    return [F.sum("points").alias("points"), F.sum("gcv").alias("gcv")]


def call_points_gcv(order_points: DataFrame, plan_orders: DataFrame) -> DataFrame:
    """Total points and total contract value per call.

    Both inputs are stacked and summed in one aggregation, so the result
    needs a single shuffle on call_id instead of two plus a join.
    """
    return points_gcv_rows(order_points, plan_orders).groupBy("call_id").agg(
        *points_gcv_aggregates())


def plan_canonical_keys(plan_master: DataFrame) -> DataFrame:
    """Catalogue plans with their canonical supplier-plus-plan key."""
    return plan_master.where(F.col("plan_id").isNotNull()).select(
        "plan_id", "plan_name", "supplier_name",
        plan_canonical_key("supplier_name", "plan_name").alias("plan_canonical_key"),
    )


def plan_points_lookup(plan_orders: DataFrame, plan_master: DataFrame,
                       order_points: DataFrame) -> DataFrame:
    """Points per plan key from its latest (highest call id) sale.

    Among the matches of the greatest call id the largest points value wins:
    ``max(struct(call_id, points))`` does both in one partial-then-final
    aggregation, which also keeps a very popular plan key from piling up
    in one task.
    """
    sold = plan_orders.where(F.col("call_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("call_id", "product_id").distinct()
    keyed = sold.join(plan_canonical_keys(plan_master).select("plan_id", "plan_canonical_key"),
                      F.col("product_id") == F.col("plan_id"), "inner")
    matched = keyed.join(points_values(order_points), "call_id", "inner")
    return matched.groupBy("plan_canonical_key").agg(
        F.max(F.struct("call_id", "points"))["points"].alias("first_pitch_plan_points"))


def first_pitch_plan_points(pitch_lists: DataFrame, lookup: DataFrame) -> DataFrame:
    """Points of each call's first clean pitched plan, by exact canonical key."""
    firsts = pitch_lists.where(F.col("first_pitch_canonical").isNotNull()) \
        .select("call_id", "first_pitch_canonical")
    return firsts.join(lookup, F.col("first_pitch_canonical") == F.col("plan_canonical_key"),
                       "left").select("call_id", "first_pitch_plan_points")


def marketing_bucket(split) -> Column:
    """Marketing bucket of a routing split name (exact, case-sensitive)."""
    c = F.col(split) if isinstance(split, str) else split
    out = None
    for name, label in MARKETING_BUCKETS.items():
        cond = c.isin(name, name + "_serp")
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER_BUCKET))


def call_attributes(call_records: DataFrame) -> DataFrame:
    """Origin, marketing bucket, mover/switcher and talk time per call.

    A call listed more than once takes all four values from one row: the
    smallest row as a struct, which is deterministic.
    """
    row = F.min(F.struct("call_start_ts", "web_session_id", "ivr_split_name",
                         "mover_switcher", "talk_time_minutes")).alias("_r")
    one = call_records.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(row)
    return one.select(
        "call_id",
        F.when(F.col("_r.web_session_id").isNull(), F.lit("SERP")).otherwise(F.lit("Site"))
        .alias("site_serp"),
        marketing_bucket(F.col("_r.ivr_split_name")).alias("marketing_bucket"),
        F.col("_r.mover_switcher").alias("mover_switcher"),
        F.col("_r.talk_time_minutes").alias("talk_time_minutes"),
    )


def sold_product(plan_orders: DataFrame, order_points: DataFrame) -> DataFrame:
    """One sold product per selling call and the call's largest points value.

    The order kept is the one with the smallest product_id (null last), then
    product_name, then order_id.
    """
    rows = plan_orders.where(F.col("call_id").isNotNull() & F.col("product_name").isNotNull())
    one = first_per_key(rows, "call_id", [
        F.col("product_id").asc_nulls_last(), F.col("product_name").asc(),
        F.col("order_id").asc(),
    ])
    best_points = points_values(order_points).groupBy("call_id").agg(
        F.max("points").alias("sold_product_points"))
    return one.select(
        "call_id",
        noterm("product_name").alias("sold_product_canon_noterm"),
        F.col("product_name").alias("sold_plan_name"),
        F.col("supplier_name").alias("sold_partner_name"),
    ).join(best_points, "call_id", "left")
