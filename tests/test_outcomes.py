"""Outcome reports on small inputs whose expected rows were worked out by hand."""

import datetime as dt
import math

import pytest

from callscope.operators import outcomes
from callscope.operators.scorecard import agent_leaderboard, display_leaderboard
from callscope.plans.points import plan_points_drift, points_maturity
from pyspark.sql import functions as F

DAY = dt.date(2026, 3, 2)


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in df.collect()}


def test_steps_between_pitches(spark):
    df = spark.createDataFrame([(DAY, ["Gold", "Gold", "Diamond"], 1), (DAY, ["Gold"], None), (DAY, ["Diamond"], 0)],
                               "call_date date, pitch_types_in_order array<string>, order_count long")
    got = rows(outcomes.pitch_path_steps(df), "from_step", "to_step")
    assert got == {
        ("Start", "Gold"): (2, pytest.approx(200 / 3)), ("Start", "Diamond"): (1, pytest.approx(100 / 3)),
        ("Gold", "Gold"): (1, pytest.approx(100 / 3)), ("Gold", "Diamond"): (1, pytest.approx(100 / 3)),
        ("Gold", "No Sale"): (1, pytest.approx(100 / 3)), ("Diamond", "Sale"): (1, 50.0), ("Diamond", "No Sale"): (1, 50.0)}


def test_effect_within_strata(spark):
    def calls(tier, bucket, *values):
        return [(DAY, tier, "Fixed", bucket, 1 if v else 0, float(v), 1.0) for v in values]

    df = spark.createDataFrame(
        calls("A", "Adherence", 10, 20) + calls("A", "Slide", 0, 10)
        + calls(None, "Adherence", 4, 4, 7) + calls(None, "Slide", 1, 2, 3)
        + calls("B", "Adherence", 1000, 2000) + calls("B", "Slide", 5) + calls("A", "All Plans", 900),
        "call_date date, agent_tier string, top_recommended_plan_type string, classification_bucket string, "
        "order_count long, gcv double, points double")
    got = rows(outcomes.adherence_effect(df), "metric")
    # weights 4/10 and 6/10; means 15 and 5, 5 and 2; variances 50 and 50, 3 and 1
    error = math.sqrt(0.4**2 * (50 / 2 + 50 / 2) + 0.6**2 * (3 / 3 + 1 / 3))
    assert got["gcv_per_call",] == (10, pytest.approx(9.0), pytest.approx(3.2), pytest.approx(5.8), pytest.approx(error))
    assert got["overall_cr",][:4] == (10, 100.0, pytest.approx(80.0), pytest.approx(20.0))
    assert got["points_per_call",] == (10, 1.0, 1.0, 0.0, 0.0)
    none = rows(outcomes.adherence_effect(df.where("agent_tier = 'B'")), "metric")
    assert set(none.values()) == {(0, None, None, None, None)} and len(none) == 3


def test_bands_of_probabilities(spark):
    values = [(0.0, 0), (0.1, 1), (0.3, 1), (0.39, None), (0.7, 0), (1.0, 2), (1.01, 1), (-0.1, 1), (None, 1)]
    df = spark.createDataFrame([(DAY, 1.0, "Tiered", p, n) for p, n in values] + [(DAY, 0.0, "Tiered", 0.5, 1), (DAY, 1.0, "Variable", 0.5, 1)],
                               "call_date date, adhered_call double, top_recommended_plan_type string, raw_prob_tiered double, order_count long")
    df = df.withColumns({f"raw_prob_{t}": F.lit(0.5) for t in ("fixed", "bundled", "low")})
    got = {k[0]: v for k, v in rows(outcomes.probability_calibration(df).drop("plan_type"), "band").items()}
    assert {k: v[0] for k, v in got.items()} == {1: 1, 2: 1, 4: 2, 8: 1, 10: 1}
    assert got[4][1:] == (pytest.approx(34.5), 50.0, pytest.approx((0.7**2 + 0.39**2) / 2))


def test_agents_on_the_same_kinds_of_calls(spark):
    df = spark.createDataFrame(
        [("ann", "Site", 1, 10.0), ("ann", "Site", 0, 0.0), ("bob", "Site", 1, 20.0), ("bob", None, 0, 0.0), ("cem", "SERP", 1, 7.0)],
        "agent_name string, site_serp string, order_count long, gcv double").withColumns(
        {"call_date": F.lit(DAY), "marketing_bucket": F.lit("x"), "mover_switcher": F.lit(None).cast("string")})
    got = rows(outcomes.agent_expected_results(df), "agent_name")
    third = pytest.approx
    assert got["ann",] == (2, 50.0, third(200 / 3), third(-50 / 3), 5.0, 10.0, -5.0)
    assert got["bob",] == (2, 50.0, third(100 / 3), third(50 / 3), 10.0, 5.0, 5.0)
    assert got["cem",] == (1, 100.0, 100.0, 0.0, 7.0, 7.0, 0.0)


def test_effects_add_up_to_the_change(spark):
    calls = [(DAY, "Natural", 1, 10.0), (DAY, "Generic", 0, 0.0), (DAY + dt.timedelta(7), "Natural", 1, 30.0),
             (DAY + dt.timedelta(7), "Natural", 0, 0.0), (DAY + dt.timedelta(7), None, 1, 6.0)]
    df = spark.createDataFrame(calls, "call_date date, marketing_bucket string, order_count long, gcv double")
    pre, post = (DAY, DAY), (DAY + dt.timedelta(7), DAY + dt.timedelta(7))
    got = rows(outcomes.metric_change_drivers(df, pre, post, ["marketing_bucket"]).where("metric = 'gcv_per_call'"), "segment")
    assert got["Natural",][2:6] == (50.0, pytest.approx(200 / 3), 10.0, 15.0)
    assert got["Generic",][2:6] == (50.0, 0.0, 0.0, 0.0) and got[None,][2:6] == (0.0, pytest.approx(100 / 3), 6.0, 6.0)
    assert sum(v[6] + v[7] for v in got.values()) == pytest.approx(12 - 5) == got[None,][8]
    assert outcomes.metric_change_drivers(df, pre, (DAY + dt.timedelta(1),) * 2, ["marketing_bucket"]).count() == 0


def test_leaderboard_and_its_display_copy(spark):
    card = spark.createDataFrame([("b", 2, 12.34, 1234.5, None), ("a", 2, None, None, 1.0), ("c", 9, 0.0, 0.4, 2.345)],
                                 "agent_name string, calls long, gold_pct double, gcv_per_call double, points_per_call double")
    order = lambda *args: [r.agent_name for r in agent_leaderboard(card, *args).orderBy("position").collect()]
    assert order() == ["c", "a", "b"] and order("gold_pct") == ["b", "c", "a"] and order("gold_pct", True) == ["c", "b", "a"]
    shown = rows(display_leaderboard(agent_leaderboard(card)), "agent_name")
    assert shown["b",] == (3, 2, "12.3%", "$1,234", "—") and shown["a",] == (2, 2, "—", "—", "1.00")
    with pytest.raises(ValueError, match="sort_by"):
        agent_leaderboard(card, "agent_name")


def test_points_by_age(spark):
    at = lambda days: dt.datetime(2026, 3, 2, 9) + dt.timedelta(days)
    calls = spark.createDataFrame([(1, DAY), (2, DAY + dt.timedelta(6)), (3, DAY + dt.timedelta(7)), (4, DAY + dt.timedelta(8))], "call_id long, call_date date")
    points = spark.createDataFrame([(1, "10", at(-1)), (1, " 5 ", at(2)), (1, "n/a", at(0)), (2, "5", at(12)), (3, "8", at(8)), (9, "1", at(9))], "call_id long, points string, submitted_ts timestamp")
    got = points_maturity(calls, points, max_age=3).orderBy("week_start", "age_days").collect()
    assert [tuple(r) for r in got] == [(DAY, 0, 10.0, 50.0), (DAY, 1, 10.0, 50.0), (DAY, 2, 15.0, 75.0), (DAY, 3, 15.0, 75.0)]
    assert points_maturity(calls, points.where("false")).count() == 0


def test_drift_of_plan_points(spark):
    at = lambda day: dt.datetime(2026, 3, day, 9)
    orders = [(k, call, plan, at(day)) for k, (call, plan, day) in enumerate(
        [(1, 7, 1), (2, 7, 5), (2, 7, 5), (3, 7, 15), (4, 7, 16), (5, 8, 16), (6, 7, 8)])]
    orders = spark.createDataFrame(orders, "order_id long, call_id long, product_id long, order_ts timestamp")
    plans = spark.createDataFrame([(7, "Saver", "Sun "), (7, "SAVER", "SUN"), (8, "New", None)], "plan_id long, plan_name string, supplier_name string")
    points = spark.createDataFrame([(1, "10"), (2, "20"), (2, "30"), (3, "20"), (4, "50"), (5, "3"), (6, None)], "call_id long, points string")
    got = rows(plan_points_drift(orders, plans, points, "2026-03-20"), "plan_canonical_key")
    # as of Monday 16 March: calls 1, 2 and 3 came before, with 10, 30 and 20 points
    assert got == {("sunsaver",): (50.0, 3, 20.0, 150.0), ("new",): (3.0, 0, None, None)}
