"""Checks of the raw tables before a build.

A build reads eleven tables that other teams deliver. One look at them first
shows a missing column, a feed delivered twice or ids that match no call,
before hours of joins do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources.schemas import RAW_TABLES, REQUIRED_COLUMNS
from callscope.sources.tables import TableSource, with_declared_names

# Column with the call id and column with the date of each table.
CALL_IDS = {"element_views": "callId", "rank_outputs": "correlationId", "plan_master": None}
DATES = {
    "pitch_events": "call_date", "rank_outputs": "_timeStamp", "element_views": "event_ts",
    "agent_calls": "call_start_ts", "frontend_sessions": "session_start_date",
    "qualification_results": "event_ts", "agent_call_report": "call_date",
    "order_points": "submitted_ts", "plan_orders": "order_ts", "plan_master": None,
    "call_records": "call_start_ts",
}

_NOT_THERE = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class IncompleteFeedError(ValueError):
    """Raw tables, or columns that the jobs need, are missing."""


def open_feeds(src: TableSource) -> dict[str, DataFrame]:
    """All raw tables as delivered, or an error that lists every missing table and column."""
    tables, missing = {}, []
    for name in RAW_TABLES:
        try:
            tables[name] = with_declared_names(src.raw(name), name)
        except AnalysisException as e:
            if e.getCondition() not in _NOT_THERE:
                raise
            missing.append(name)
            continue
        needed = dict.fromkeys((*REQUIRED_COLUMNS[name], DATES[name]))
        missing += [f"{name}.{c}" for c in needed if c and c not in tables[name].columns]
    if missing:
        raise IncompleteFeedError(f"missing tables or columns: {', '.join(missing)}")
    return tables


def call_id_of(df: DataFrame, name: str) -> Column:
    """The row's call id as a number; null when there is none or the text isn't one."""
    column = CALL_IDS.get(name, "call_id")
    if column is None:
        return F.lit(None).cast("bigint")
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.when(F.col(column).rlike(r"\A[0-9]+\z"), F.col(column).try_cast("bigint"))
    return F.col(column).cast("bigint")


def _row_hashes(df: DataFrame) -> list[Column]:
    """128 bits that stand for the whole row; a null differs from every value."""
    parts = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)]


def _summary(df: DataFrame, name: str, known: DataFrame) -> DataFrame:
    """The check's row for one table.

    Rows are first counted per call, so the list of known calls meets each
    call once, however often the table has it.
    """
    when = DATES[name]
    day = F.to_date(when) if when else F.lit(None).cast("date")
    first, second = _row_hashes(df)
    per_call = df.select(call_id_of(df, name).alias("call_id"), day.alias("day"),
                         first.alias("h1"), second.alias("h2")).groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("h1", "h2").alias("distinct"),
        F.min("day").alias("first"), F.max("day").alias("last"))
    def of_calls(c):
        return F.coalesce(c, F.lit(0)) if when else F.lit(None).cast("bigint")

    return per_call.join(known, "call_id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.col("n") - F.col("distinct")), F.lit(0)).alias("repeated_rows"),
        of_calls(F.sum(F.when(F.col("call_id").isNull(), F.col("n")))).alias("unusable_ids"),
        of_calls(F.count("call_id")).alias("calls"),
        of_calls(F.count(F.when(F.col("known").isNull(), F.col("call_id"))))
        .alias("unknown_calls"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
    ).select(F.lit(name).alias("table_name"), "*")


def raw_feed_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, repeated rows, rows without a usable call id, calls, calls that
    call_records doesn't know, and the first and last date.

    A repeated row equals an earlier one in all columns. plan_master has neither
    calls nor dates.
    """
    records = tables["call_records"]
    known = records.select(call_id_of(records, "call_records").alias("call_id")).where(
        F.col("call_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    return reduce(DataFrame.unionByName,
                  [_summary(df, name, known) for name, df in tables.items()])


def rows_without_call(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose call id can't be used: table_name and the row as JSON."""
    found = [
        df.where(call_id_of(df, name).isNull()).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                      {"ignoreNullFields": "false"}).alias("row"))
        for name, df in tables.items() if CALL_IDS.get(name, "call_id")]
    return reduce(DataFrame.unionByName, found)
