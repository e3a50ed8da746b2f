"""Checks of raw tables, key gaps, attrition and the refresh of all reports."""

import csv
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans.catalogue_gaps import nearest_keys
from callscope.plans.feed_checks import IncompleteFeedError
from callscope.plans.store import NoCallTableError
from callscope.sources.schemas import RAW_TABLES
from tests.compare import spark_rows


def test_all_missing_feeds_are_named(spark, tmp_path, sf001):
    for name in RAW_TABLES:
        if name != "order_points":
            table = spark.read.parquet(f"{sf001}/{name}.parquet").limit(3)
            dropped = {"agent_calls": ["center_location"], "plan_orders": ["gcv_v2", "product_id"]}.get(name, [])
            table.drop(*dropped).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(IncompleteFeedError) as e:
        jobs.raw_feed_checks(spark, str(tmp_path))
    assert str(e.value).split(": ")[1].split(", ") == ["agent_calls.center_location", "order_points", "plan_orders.product_id", "plan_orders.gcv_v2"]


def test_rows_without_a_call_are_set_aside(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    checks = {r.table_name: r for r in jobs.raw_feed_checks(spark, tables, f"{tmp_path}/aside").collect()}
    aside = {r.table_name: r["count"] for r in spark.read.parquet(f"{tmp_path}/aside").groupBy("table_name").count().collect()}
    assert len(checks) == 11 and aside == {n: r.unusable_ids for n, r in checks.items() if r.unusable_ids}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_keys_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcé") for _ in range(n))
    plans = sorted({word(rng.randint(0, 12)) for _ in range(25)})
    keys = {word(rng.randint(0, 14)) for _ in range(60)} | {"", "z" * 30, "🙂" * 3, plans[5] + "x" * 20}
    keys |= {p[: len(p) // 2] + "x" + p[len(p) // 2 :] for p in plans}
    frame = lambda values, name: spark.createDataFrame([(v,) for v in sorted(values)], f"{name} string")
    got = {r.key: (r.distance, r.plan_key) for r in nearest_keys(frame(keys, "key"), frame(plans, "plan_key")).collect()}
    assert got == {k: min((edits(k, p), p) for p in plans) for k in keys}
    assert nearest_keys(frame(keys, "key"), frame([], "plan_key")).count() == 0


def test_attrition_ends_in_the_call_table(spark, tmp_path, sf001):
    weekly = jobs.call_attrition(spark, sf001, f"{tmp_path}/outcomes")
    outcomes = spark.read.parquet(f"{tmp_path}/outcomes")
    assert weekly.agg(F.sum("calls")).first()[0] == jobs.call_pitch_lists(spark, sf001).count() == outcomes.count()
    built = jobs.call_table(spark, sf001).select("call_id", (F.col("happy_path") == 1).alias("happy"))
    ends = outcomes.where(~F.col("outcome").isin("no_ranking", "no_recommendation", "no_clean_pitch"))
    assert spark_rows(ends.select("call_id", (F.col("outcome") == "happy_path").alias("happy")), ["call_id", "happy"]) == spark_rows(built, ["call_id", "happy"])


def test_refresh_without_a_stored_table(spark, tmp_path):
    for where in (f"{tmp_path}/nothing", "no_such_table"):
        with pytest.raises(NoCallTableError, match="no stored call table"):
            jobs.report_refresh(spark, "/no/raw/tables", where, f"{tmp_path}/out")
