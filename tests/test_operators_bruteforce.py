"""Operators against brute-force Python versions on small generated call tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Row

from callscope.functions.metrics import share_pct
from callscope.operators import compare

D0 = dt.date(2026, 3, 2)


def _calls(spark, n=300, seed=7):
    """Made-up call rows for the test (random, with nulls and repeated values)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        oc = rnd.choice([None, 0, 0, 1, 2])
        rows.append(Row(
            call_id=i, call_date=D0 + dt.timedelta(days=rnd.randrange(0, 40)),
            order_count=oc, gcv=rnd.choice([0.0, 10.0, 55.5, 120.0]),
            gcv_on_first_pitch=rnd.choice([0.0, 0.0, 30.0]),
            adhered_call=float(rnd.random() < 0.3), slide_call=float(rnd.random() < 0.2),
            all_plans_call=0.0, points=rnd.choice([0.0, 12.5, 30.0]),
            top_recommended_plan_type=rnd.choice(["Fixed", "Tiered", "Bundled", None]),
            # repeated gap values on purpose, to exercise quantile ties
            expected_points_gap_1_2=rnd.choice([None, 1.0, 1.0, 1.0, 2.5, 3.0, 7.25]),
            classification_bucket=rnd.choice(["Adherence", "Slide", "Unclassified"]),
        ))
    schema = ("call_id long, call_date date, order_count long, gcv double, "
              "gcv_on_first_pitch double, adhered_call double, slide_call double, "
              "all_plans_call double, points double, top_recommended_plan_type string, "
              "expected_points_gap_1_2 double, classification_bucket string")
    return spark.createDataFrame(rows, schema), rows


def test_share_counts_missing_as_no(spark):
    df = spark.createDataFrame([(1,), (None,), (0,)], "x int")
    v = df.agg(share_pct(df.x > 0)).collect()[0][0]
    assert abs(v - 100.0 / 3) < 1e-9


def _py_rate(rs, pred):
    return None if not rs else 100.0 * sum(1 for r in rs if pred(r)) / len(rs)


def _py_mean(rs, f):
    v = [f(r) for r in rs if f(r) is not None]
    return None if not v else sum(v) / len(v)


@pytest.mark.parametrize("pre,post", [
    (("2026-03-02", "2026-03-15"), ("2026-03-16", "2026-04-10")),
    (("2026-03-20", "2026-03-05"), ("2026-03-10", "2026-03-25")),  # reversed and overlapping
])
def test_period_compare_overall_bruteforce(spark, pre, post):
    df, rows = _calls(spark)
    out = {(r.behavior, r.metric): r for r in compare.period_compare(df, pre, post).collect()}

    def rng(a, b):
        a, b = sorted([dt.date.fromisoformat(a), dt.date.fromisoformat(b)])
        return [r for r in rows if a <= r.call_date <= b]
    R = {"pre": rng(*pre), "post": rng(*post)}
    for b, flag in (("Adhered", "adhered_call"), ("Slide", "slide_call")):
        for tag in ("pre", "post"):
            S = [r for r in R[tag] if getattr(r, flag) == 1.0]
            want = {
                "mix": 100.0 * len(S) / len(R[tag]),
                "fp_cr": _py_rate(S, lambda r: r.gcv_on_first_pitch > 0),
                "ov_cr": _py_rate(S, lambda r: (r.order_count or 0) > 0),
                "gcv_fp": _py_mean(S, lambda r: r.gcv_on_first_pitch),
                "gcv_call": _py_mean(S, lambda r: r.gcv),
            }
            for m, v in want.items():
                got = getattr(out[(b, m)], tag)
                assert (got is None and v is None) or abs(got - v) < 1e-9, (b, m, tag)


def test_pitch_reports_bruteforce(spark):
    from callscope import jobs
    from callscope.operators.pitching import pitch_count_outcomes, recommendation_hit_position
    import os
    ct = jobs.call_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = ct.collect()
    hits = {r.call_id: r for r in recommendation_hit_position(ct).collect()}
    for r in rows:
        recs = [(x if x else None) for x in (r.recommended_canonical_in_order + [None] * 4)[:4]]
        best, first_pos = None, None
        for pos, key in enumerate(r.pitches_canonical_in_order, start=1):
            ks = [k for k, rec in enumerate(recs, start=1)
                  if key is not None and rec is not None and rec in key]
            if ks:
                best = min(best or 99, ks[0])
                first_pos = first_pos or pos
        assert (hits[r.call_id].hit_slot, hits[r.call_id].hit_pitch_position) == (best, first_pos)
    by_count = {r.pitch_count: r for r in pitch_count_outcomes(ct).collect()}
    for c in {len(r.pitches_in_order) for r in rows}:
        group = [r for r in rows if len(r.pitches_in_order) == c]
        assert by_count[c].calls == len(group)
        want = 100.0 * sum(1 for r in group if (r.order_count or 0) > 0) / len(group)
        assert abs(by_count[c].overall_cr - want) < 1e-9
    assert abs(sum(r.share_pct for r in by_count.values()) - 100.0) < 1e-9


def test_period_starts_and_labels(spark):
    from callscope.functions.dates import period_label, period_start, week_ending_monday
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (dt.date(2026, 3, 2),),
                                (dt.date(2026, 3, 3),)], "d date")
    got = df.select(period_start("d", "week").alias("w"), period_start("d", "month").alias("m"),
                    week_ending_monday("d").alias("e"), period_label("d", "week").alias("lw"),
                    period_label("d", "month").alias("lm")).collect()
    assert [r.w for r in got] == [dt.date(2026, 2, 23), dt.date(2026, 3, 2), dt.date(2026, 3, 2)]
    assert {r.m for r in got} == {dt.date(2026, 3, 1)}
    assert [r.e for r in got] == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 9)]
    assert [r.lw for r in got] == ["Mar 01", "Mar 02", "Mar 03"]
    assert {r.lm for r in got} == {"Mar 2026"}
