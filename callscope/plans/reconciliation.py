"""Comparisons that should find nothing: of the records of each sale, and of two call tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.plans.components import call_points_gcv


def sales_reconciliation(agent_call_report: DataFrame, plan_orders: DataFrame,
                         order_points: DataFrame) -> DataFrame:
    """Every selling call with what three records say of it, and where they disagree.

    Conversion rests on the agent report, value on the orders and points on the
    submissions, so a sale that one of them lacks bends one metric and not the
    others. issue is the first that applies: 'not_reported', 'no_order',
    'count_differs', 'missing_gcv' (an order without a value), 'missing_points';
    null if all agree.
    """
    reports = agent_call_report.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.min("call_date").alias("call_date"), F.max("order_count").alias("reported_orders"))
    orders = plan_orders.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.count(F.lit(1)).alias("orders"), F.bool_or(F.col("gcv_v2").isNull()).alias("no_gcv"))
    calls = reports.join(orders, "call_id", "full").join(
        call_points_gcv(order_points, plan_orders), "call_id", "full")
    written, reported = F.coalesce("orders", F.lit(0)), F.col("reported_orders")
    sold = F.coalesce(reported > 0, F.lit(False))
    issue = (F.when(~sold, "not_reported").when(written == 0, "no_order")
             .when(reported != written, "count_differs").when(F.col("no_gcv"), "missing_gcv")
             .when(F.col("points").isNull(), "missing_points"))
    return calls.where(sold | (written > 0) | F.col("points").isNotNull()).select(
        "call_id", "call_date", "reported_orders", written.alias("written_orders"), "gcv", "points",
        issue.alias("issue"))


class TablesDifferError(ValueError):
    """Two call tables can't be compared: other columns, or a call listed twice."""


def _matched(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Both tables' rows side by side, as structs old and new."""
    unmatched = sorted(set(old.columns) ^ set(new.columns))
    if unmatched:
        raise TablesDifferError(f"columns that only one table has: {', '.join(unmatched)}")
    for name, df in (("old", old), ("new", new)):
        twice = df.groupBy(key).count().where("count > 1").select(key).head(5)
        if twice:
            raise TablesDifferError(f"{key} repeats in the {name} table: {', '.join(str(r[0]) for r in twice)}")
    sides = [df.select(F.col(key), F.struct(*old.columns).alias(name)) for name, df in (("old", old), ("new", new))]
    return sides[0].join(sides[1], key, "full")


def _differs(name: str, kind: T.DataType) -> Column:
    a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
    if isinstance(kind, T.DoubleType):
        return ~F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), a.eqNullSafe(b))
    return ~a.eqNullSafe(b)


def table_changes(old: DataFrame, new: DataFrame, key: str = "call_id") -> DataFrame:
    """Calls that only one table has or whose values differ: change ('added', 'removed' or
    'changed'), the columns that changed, and the row before and after.

    Null equals null, and numbers with a fraction may differ by a billionth. Fails
    if a call repeats within a table or only one table has a column.
    """
    values = [f for f in old.schema.fields if f.name != key]
    both = _matched(old, new, key)
    shared = F.col("old").isNotNull() & F.col("new").isNotNull()
    columns = F.when(shared, F.array_compact(F.array(*[
        F.when(_differs(f.name, f.dataType), F.lit(f.name)) for f in values])))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        F.size(columns) > 0, "changed")
    return both.select(key, change.alias("change"), columns.alias("columns"), "old", "new").where(
        F.col("change").isNotNull())


def changes_by_column(changes: DataFrame, new_calls: int, key: str = "call_id") -> DataFrame:
    """One row per column: how many calls both tables have, came, went, and changed in it.

    changes: table_changes of both; new_calls: rows of the new table. emptied and
    filled count the changes to and from null.
    """
    values = [c for c in changes.schema["old"].dataType.names if c != key]

    def count(test: Column) -> Column:
        return F.count(F.when(test, 1))

    def counts(name: str) -> Column:
        hit = F.array_contains("columns", name)
        return F.struct(count(hit).alias("changed"), count(hit & F.col(f"new.{name}").isNull()).alias("emptied"),
                        count(hit & F.col(f"old.{name}").isNull()).alias("filled"))

    totals = changes.agg(
        (F.lit(new_calls) - count(F.col("change") == "added")).cast("bigint").alias("shared_calls"),
        count(F.col("change") == "removed").alias("only_old"), count(F.col("change") == "added").alias("only_new"),
        *[counts(c).alias(c) for c in values])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in values])
    return totals.select("shared_calls", "only_old", "only_new", F.explode(rows).alias("r")).select(
        "r.column_name", "shared_calls", "only_old", "only_new", "r.n.*")
