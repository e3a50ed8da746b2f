"""Small inputs whose expected rows were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions.payload import is_json_value, with_entry, recommendation_columns
from callscope.functions.text import to_number
from callscope.operators.matrix import confusion_matrix
from callscope.operators.pitching import agent_adherence_trend, center_sale_tier_trend, objection_reason_mix
from callscope.operators.scorecard import sort_scorecard


def test_only_decimal_text_is_a_number(spark):
    # made-up texts for the test
    texts = {"12": 12.0, " 3.5 ": 3.5, "-1e2": -100.0, ".5": 0.5, "7.": 7.0, "nan": None, "Infinity": None, "12d": None, "1f": None, "": None, "n/a": None, None: None, "1 2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_json_values_are_complete(spark):
    # made-up payloads for the test
    texts = {'{"a": 1}': True, "[1]": True, "3": True, "null": True, '{"a": 1}]': False, '{"a": 1}] junk': False, '{"a": 1}}': False, '{"a": 1} x': False, "NaN": False, "": False, "{'a': 1}": False, '{"a": ': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_value("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_payload_is_not_parsed_inside_a_filter(spark):
    rows = with_entry(spark.createDataFrame([("{}",)], "payload string")).select(*recommendation_columns("_entry"))
    plan = rows.where(F.size("recommended_in_order") > 0)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter " in line and "from_json" in line]


def test_trends_keep_their_baseline(spark):
    day = dt.date(2026, 3, 2)
    calls = [("ann", "x", day + dt.timedelta(days=7 * w), float(hit), 1, "Diamond" if hit else "Gold") for w, hits in enumerate([(1, 1), (1, 0), (0, 0)]) for hit in hits]
    df = spark.createDataFrame(calls, "agent_name string, center_location string, call_date date, adhered_call double, order_count long, sale_type string")
    row = agent_adherence_trend(df, date_from="2026-03-16").collect()
    assert [(r.week_start, r.calls, r.adherence_pct, r.baseline_calls, r.baseline_adherence_pct, r.delta_pp) for r in row] == [(dt.date(2026, 3, 16), 2, 0.0, 4, 75.0, -75.0)]
    row = center_sale_tier_trend(df, date_from="2026-03-16").collect()
    assert [(r.sales, r.tier_pct, r.baseline_sales, r.baseline_tier_pct) for r in row] == [(2, 0.0, 4, 75.0)]


def test_long_reasons_stay_apart(spark):
    # made-up reasons that differ only at their end
    rows = [(dt.date(2026, 3, 2), 0, True, "too dear " * 9 + end) for end in ("now", "then", "then ")]
    df = spark.createDataFrame(rows, "call_date date, order_count long, in_frontend_target boolean, objection_reason string")
    got = {r.reason.split()[-1]: (r.n, r.pct) for r in objection_reason_mix(df).collect()}
    assert got == {"now": (1, pytest.approx(100 / 3)), "then": (2, pytest.approx(200 / 3))}


def test_scorecard_order(spark):
    card = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0), ("d", 3.0)], "agent_name string, diamond_pct double")
    assert [r[0] for r in sort_scorecard(card, "diamond_pct").collect()] == ["c", "d", "a", "b"]
    assert [r[0] for r in sort_scorecard(card, "diamond_pct", ascending=True).collect()] == ["a", "c", "d", "b"]


def test_matrices_by_hand(spark):
    columns = "call_id long, top_recommended_plan_type string, recommended_plan_types_in_order array<string>, first_pitch_type string, first_pitch_plan_category string, order_count long, gcv double, sale_type string"
    df = spark.createDataFrame([
        (1, "Fixed", ["Fixed", "Tiered", "Bundled"], "Diamond", "Fixed", 1, 10.0, "Diamond"),
        (2, "Fixed", ["Fixed", "Low", "Tiered", "Bundled"], "Gold", "Bundled plan", 0, 0.0, None),  # its own type, past the second
        (3, "Tiered", ["Tiered", "Fixed"], "Gold", "Low", 2, 30.0, "Gold"),  # no known type: the second recommendation's
        (4, "Bundled", ["Bundled"], "Silver", "Fixed", 1, None, "Gold"),  # sold a second recommendation without a known type
        (5, "Low", ["Low"], "Bronze", "Fixed", 1, 5.0, "Bronze"),  # no column for its type
    ], columns).withColumn("call_date", F.lit("2026-03-02").cast("date"))
    cells = lambda mode: {(r.row_label, r.col_label): (r.n, r.cr_pct, r.share_pct, r.avg_gcv) for r in confusion_matrix(df, mode).collect()}
    empty = {(r, c): (0, None, None, None) for r in ("Fixed", "Tiered", "Bundled", "Other") for c in ("Fixed", "Tiered", "Bundled")}
    assert cells("first_pitch") == empty | {
        ("Fixed", "Fixed"): (1, 100.0, 25.0, 10.0), ("Bundled", "Fixed"): (1, 0.0, 25.0, 0.0),
        ("Fixed", "Tiered"): (1, 100.0, 25.0, 30.0), ("Other", "Bundled"): (1, 100.0, 25.0, 0.0),
    }
    assert cells("sale") == empty | {("Fixed", "Fixed"): (1, 100.0, 50.0, 10.0), ("Fixed", "Tiered"): (1, 100.0, 50.0, 30.0)}
