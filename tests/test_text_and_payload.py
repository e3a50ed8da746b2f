"""Text rules and payload parsing on small hand-written rows, odd ones included."""

import json

from pyspark.sql import functions as F

from callscope.functions.payload import payload_problem
from callscope.functions.text import (canonical_key, clean_label, noterm, plan_canonical_key,
                                      standard_plan_type, whole_word_plan_type)
from callscope.plans import components as K


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_noterm_order_matters(spark):
    got = _one(spark, noterm, ["Value Plan 12", "Value 12 Plan", "Secure Rate 18 - Prepay",
                               "Price  Lock  24!", "  STEADY FIXED 12 ", "Plan 12 -",
                               "\u00c9nergie\u00a0Fixed 6", None])
    assert got == ["value plan", "value", "secure rate", "price lock", "steady fixed",
                   "plan 12 ", "nergiefixed", None]


def test_canonical_keys(spark):
    assert _one(spark, canonical_key, [" Tarrow Power - Price Lock 36 ", "A B-C\tD", None]) == \
        ["tarrowpowerpricelock36", "a bcd", None]
    df = spark.createDataFrame([(None, "Solar Bundle 6"), ("Brisco & Co", "Home-Bundle 6")],
                               "s string, p string")
    assert [r[0] for r in df.select(plan_canonical_key("s", "p")).collect()] == \
        ["solarbundle6", "brisco&cohomebundle6"]


def test_standard_plan_type(spark):
    got = _one(spark, standard_plan_type, [" Fixed ", "FIXED 12", "tier", "Bundle", "Low Usage",
                                           "variable rate", "", "\tindexed", None, "Low fixed"])
    assert got == ["Fixed", "Fixed", "Tiered", "Bundled", "Low", "Variable", "", "", None, "Fixed"]


def test_whole_word_and_labels(spark):
    assert _one(spark, whole_word_plan_type, ["fixed 12", "Fixedrate", " TIERED ", "Bundled!",
                                              None, "Low"]) == \
        ["Fixed", None, "Tiered", "Bundled", None, None]
    assert _one(spark, clean_label, ["  Nimbrook ", "", "NaN", "none", None, "x" * 120]) == \
        ["Nimbrook", "(Unknown)", "(Unknown)", "(Unknown)", "(Unknown)", "x" * 100]


# Made-up ranking payloads for the test, including broken ones.
GOOD = {"data": [{
    "product_category_1": {"product_category": "Fixed 12",
                           "product_1": {"product_name": "Alpha Plan 12"},
                           "product_2": {"product_name": "Beta"}},
    "product_category_2": {"product_category": None, "product_1": {"product_name": "Gamma"}},
    "product_category_3": {"product_category": "bundle", "product_1": {"product_name": ""}},
    "raw_probabilities": {"Fixed": 0.5, "tiered_x": "0.2", "FIXED_RATE": "0.25", "BUNDLE": None},
    "points_weights": {"fixed": 30, "Tier": 40},
}]}

PAYLOADS = {
    1: json.dumps(GOOD),
    2: None,
    3: "   ",
    4: "not json",
    5: "[1]",
    6: '{"data":{}}',
    7: '{"data":[]}',
    8: '{"data":[null]}',
    9: '{"data":[1]}',
    10: json.dumps(GOOD)[:-5],
    11: json.dumps(GOOD) + " trailing",
    12: '{"data":[{"product_category_1":"Fixed","raw_probabilities":{"low":0.3},'
        '"points_weights":{"low":10}}]}',
    13: "{'data':[{'product_category_1':{'product_category':'Fixed'}}]}",
}


def test_payload_problems(spark):
    df = spark.createDataFrame(list(PAYLOADS.items()), "k int, p string")
    got = dict(df.select("k", payload_problem("p")).collect())
    assert got == {1: None, 2: "missing", 3: "missing", 4: "not_json", 5: "no_data",
                   6: "no_data", 7: "no_data", 8: "bad_entry", 9: "bad_entry", 10: "not_json",
                   11: "not_json", 12: None, 13: "not_json"}


def test_recommendations_and_scores(spark):
    latest = spark.createDataFrame([(k, v) for k, v in PAYLOADS.items()],
                                   "call_id long, payload string")
    rows = {r["call_id"]: r for r in K.parsed_rankings(latest).collect()}
    good = rows[1]
    assert good["recommended_in_order"] == ["Alpha Plan 12", "Beta", "Gamma"]
    assert good["recommended_canonical_in_order"] == ["alphaplan12", "beta", "gamma"]
    # Gamma's category is null, so the type list is shorter than the name list.
    assert good["recommended_plan_types_in_order"] == ["Fixed", "Fixed"]
    assert good["top_recommended_plan_type"] == "Fixed"
    # Two keys map to fixed: the last one in the text wins.
    assert good["raw_prob_fixed"] == 0.25
    assert good["raw_prob_tiered"] == 0.2
    assert good["raw_prob_bundled"] is None
    assert good["expected_points_fixed"] == 0.25 * 30
    assert abs(good["expected_points_tiered"] - 0.2 * 40) < 1e-12
    assert abs(good["expected_points_gap_1_2"] - (8.0 - 7.5)) < 1e-12
    assert good["expected_points_gap_2_3"] is None
    for k in (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13):
        r = rows[k]
        assert r["recommended_in_order"] == [] and r["top_recommended_plan_type"] is None, k
        assert r["raw_prob_fixed"] is None and r["expected_points_gap_1_2"] is None, k
    # A category given as plain text is ignored; the maps still count.
    assert rows[12]["recommended_in_order"] == [] and rows[12]["expected_points_low"] == 3.0


def test_display_labels_and_list_text(spark):
    from callscope.functions.display import (money_label, parse_list_text, pct_label,
                                             plan_types_from_text)
    df = spark.createDataFrame([(12.345, 1234.5), (None, None)], "p double, m double")
    assert [tuple(r) for r in df.select(pct_label("p"), money_label("m")).collect()] == \
        [("12.3%", "$1,234.50"), ("—", "—")]
    texts = ["['Alpha 12', 'Beta, Plus', None]", '["a", "b"]', "[x, nan, y]", "[]"]
    assert _one(spark, parse_list_text, texts) == \
        [["Alpha 12", "Beta, Plus"], ["a", "b"], ["x", "y"], []]
    assert _one(spark, plan_types_from_text, ["['Fixed', 'Low', 'Tiered', 'Bundled']"]) == \
        [["Fixed", "Tiered", "Bundled"]]


def test_candidate_column_is_read_under_declared_name(spark):
    from callscope.sources.tables import conform
    df = spark.createDataFrame([(1, 2, "p", "k", "c")],
                               "call_id long, pitch_order int, product_pitched string, "
                               "canonical_key string, plan_category string")
    df = df.withColumn("call_date", F.current_date())
    out = conform(df, "pitch_events")
    assert out.first().pitch_index == 2
