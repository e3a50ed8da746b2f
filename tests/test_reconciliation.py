"""Two call tables compared column by column."""

import pytest

from callscope import jobs
from callscope.plans.reconciliation import TablesDifferError, changes_by_column, table_changes

SCHEMA = "call_id long, points double, names array<string>, bucket string"


def counts(old, new):
    return {r.column_name: tuple(r)[1:] for r in changes_by_column(table_changes(old, new), new.count()).collect()}


def test_by_hand(spark):
    old = spark.createDataFrame([(1, 1.0, ["a", None], "x"), (2, 2.0, ["a", "b"], None), (3, None, None, "z"), (4, 0.1, [], "y")], SCHEMA)
    new = spark.createDataFrame([(1, 1.0 + 1e-12, ["a", None], "x"), (2, 2.1, ["b", "a"], "n"), (3, 0.0, None, None), (5, None, [], "y")], SCHEMA)
    assert counts(old, new) == {"points": (3, 1, 1, 2, 0, 1), "names": (3, 1, 1, 1, 0, 0), "bucket": (3, 1, 1, 2, 1, 1)}
    assert counts(new, old) == {"points": (3, 1, 1, 2, 1, 0), "names": (3, 1, 1, 1, 0, 0), "bucket": (3, 1, 1, 2, 1, 1)}
    assert set(counts(old, old).values()) == {(4, 0, 0, 0, 0, 0)}
    assert {r.call_id: (r.change, r.columns) for r in table_changes(old, new).collect()} == {
        2: ("changed", ["points", "names", "bucket"]), 3: ("changed", ["points", "bucket"]), 4: ("removed", None), 5: ("added", None)}


def test_tables_that_cannot_be_compared(spark):
    df = spark.createDataFrame([(1, 1.0, [], "x")], SCHEMA)
    with pytest.raises(TablesDifferError, match="bucket, kind"):
        table_changes(df, df.withColumnRenamed("bucket", "kind"))
    with pytest.raises(TablesDifferError, match="call_id repeats in the new table: 1"):
        table_changes(df, df.union(df))


def test_a_longer_window_adds_calls_and_moves_quartiles(spark, sf001, tmp_path):
    got = {r.column_name: r for r in jobs.call_table_compare(spark, sf001, side_path=f"{tmp_path}/changes").collect()}
    one = got["call_date"]
    assert len(got) == 63 and one.only_new > 0 and one.shared_calls > 1000
    changes = {r.change: r["count"] for r in spark.read.parquet(f"{tmp_path}/changes").groupBy("change").count().collect()}
    assert changes["added"] == one.only_new and changes.get("removed", 0) == one.only_old
    assert got["performance_quartile"].changed <= changes["changed"]
