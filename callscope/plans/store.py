"""Writing, publishing and re-reading the call-level table.

The table is stored as Parquet partitioned by ``call_date``. A build
replaces only the date partitions it writes (dynamic partition
overwrite), so re-running a window leaves other dates untouched, and
readers get partition pruning on date filters plus column pruning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from callscope.sources.schemas import CALL_TABLE_COLUMNS, CALL_TABLE_SCHEMA
from callscope.sources.tables import require_columns

VIEW_NAME = "call_level"


def write_call_table(df: DataFrame, path: str, replace_dates_only: bool = True) -> None:
    """Write the call table at ``path``, partitioned by call_date.

    With ``replace_dates_only`` only the date partitions present in ``df``
    are replaced (dynamic partition overwrite); otherwise ``path`` is
    written as a whole and marked complete with Spark's success marker.

    Rows are rebalanced by date first: adaptive execution groups each date
    into few files of a sensible size and splits a date that holds an
    outsized share of calls across several tasks.
    """
    rows = df.select(*CALL_TABLE_COLUMNS).hint("rebalance", "call_date")
    writer = rows.write.mode("overwrite")
    if replace_dates_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("call_date").parquet(path)


def read_call_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored call table with its declared schema and column order."""
    return spark.read.schema(CALL_TABLE_SCHEMA).parquet(path).select(*CALL_TABLE_COLUMNS)


class NoCallTableError(FileNotFoundError):
    """There is no stored call table where one was expected."""


def stored_call_table(spark: SparkSession, where: str) -> DataFrame:
    """A call table stored earlier, by its published name or its folder."""
    try:
        if where.replace(".", "").isidentifier() and spark.catalog.tableExists(where):
            found = spark.table(where)
        else:
            found = spark.read.parquet(where)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise NoCallTableError(f"no stored call table: {where!r} is neither a published name "
                               "nor a folder with one; build and write it first") from e
    require_columns(found, CALL_TABLE_COLUMNS, where)
    return found.select(*CALL_TABLE_COLUMNS)


def publish(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register the table under a stable name for SQL use."""
    df.createOrReplaceTempView(name)
    return df
