"""How points come in over time: how complete a week is, and whether a plan's value drifted."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.dates import as_date, in_range, week_start
from callscope.functions.metrics import ratio_change
from callscope.functions.text import to_number
from callscope.plans.components import plan_canonical_keys, plan_points_lookup, points_values

_DAY = _dt.timedelta(days=1)


def points_maturity(calls: DataFrame, order_points: DataFrame, max_age: int = 28) -> DataFrame:
    """Points of each week's calls that were in after 0 to max_age days, and their share.

    Late submissions make the latest weeks look low; these shares say by how
    much. Weeks whose Sunday lies less than max_age days before the latest
    submission are still filling up and left out. A submission dated before its
    call counts as made on the day.
    """
    latest = order_points.agg(F.max(F.to_date("submitted_ts"))).first()[0]
    last_sunday = None if latest is None else latest - max_age * _DAY
    values = order_points.select(
        "call_id", to_number("points").alias("points"), F.to_date("submitted_ts").alias("submitted"),
    ).where(F.col("call_id").isNotNull() & F.col("points").isNotNull())
    full = F.date_add(week_start("call_date"), 6) <= F.lit(last_sunday).cast("date")
    age = F.greatest(F.datediff("submitted", "call_date"), F.lit(0))
    sums = calls.where(full).select("call_id", "call_date").join(values, "call_id").groupBy(
        week_start("call_date").alias("week_start"),
        F.least(age, F.lit(max_age + 1)).alias("age_days")).agg(F.sum("points").alias("points"))
    days = sums.select("week_start").distinct().select(
        "week_start", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age_days"),
        F.lit(0.0).alias("points"))
    week = Window.partitionBy("week_start")
    filled = sums.unionByName(days).groupBy("week_start", "age_days").agg(F.sum("points").alias("points"))
    running = filled.select(
        "week_start", "age_days", F.sum("points").over(week.orderBy("age_days")).alias("points_so_far"),
        F.sum("points").over(week).alias("total"))
    share = F.when(F.col("total") != 0, F.col("points_so_far") * 100.0 / F.col("total"))
    return running.where(F.col("age_days") <= max_age).select(
        "week_start", "age_days", "points_so_far", share.alias("pct_complete"))


def plan_points_drift(plan_orders: DataFrame, plan_master: DataFrame, order_points: DataFrame,
                      report_date=None) -> DataFrame:
    """Each plan's latest points value against the median of its sales in the four weeks before.

    A jump means that a plan's points, or its entry in the catalogue, changed.
    The four weeks end before the Monday on or before the day before
    report_date (today if not given), or before the latest order if that is
    earlier. A call counts once for each plan sold on it, with its largest value.
    """
    latest = plan_orders.agg(F.max(F.to_date("order_ts"))).first()[0]
    as_of = (as_date(report_date) or _dt.date.today()) - _DAY
    as_of = as_of if latest is None else min(as_of, latest)
    monday = as_of - as_of.weekday() * _DAY
    recent = plan_orders.where(
        in_range("order_ts", monday - 28 * _DAY, monday - _DAY)
        & F.col("call_id").isNotNull() & F.col("product_id").isNotNull()).select("call_id", "product_id")
    keys = plan_canonical_keys(plan_master).select("plan_id", "plan_canonical_key")
    best = points_values(order_points).groupBy("call_id").agg(F.max("points").alias("points"))
    sales = recent.join(keys, F.col("product_id") == F.col("plan_id")).select(
        "plan_canonical_key", "call_id").distinct().join(best, "call_id")
    # Equal values are counted first, so the median holds a plan's different values only.
    prior = sales.groupBy("plan_canonical_key", "points").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "plan_canonical_key").agg(F.sum("n").alias("prior_sales"),
                                  F.percentile("points", 0.5, F.col("n")).alias("prior_median"))
    return plan_points_lookup(plan_orders, plan_master, order_points).join(
        prior, "plan_canonical_key", "left").select(
        "plan_canonical_key", F.col("first_pitch_plan_points").alias("latest_points"),
        F.coalesce("prior_sales", F.lit(0)).alias("prior_sales"), "prior_median",
        ratio_change("prior_median", "first_pitch_plan_points").alias("drift_pct"))
