"""Reading the raw input tables with their declared schemas.

A ``TableSource`` resolves a logical table name either to a Parquet
dataset under a root folder or to a catalog table, checks that the
required columns are present, and casts every declared column to its
declared type. Reading is lazy: nothing is scanned until an action runs,
so filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import ROWS_PER_PARTITION
from callscope.sources.schemas import COLUMN_CANDIDATES, RAW_SCHEMAS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """A raw table lacks columns the jobs need."""


def require_columns(df: DataFrame, needed, table: str = "input") -> None:
    """Fail with the list of missing columns (and the available ones)."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table}: missing required columns {missing}; available: {sorted(df.columns)}"
        )


def resolve_column(df: DataFrame, candidates, required: bool = True):
    """First candidate column present in ``df``; None (or an error) if none is."""
    for c in candidates:
        if c in df.columns:
            return c
    if required:
        raise MissingColumnsError(
            f"none of the candidate columns {list(candidates)} present; "
            f"available: {sorted(df.columns)}")
    return None


def with_declared_names(df: DataFrame, name: str) -> DataFrame:
    """Raw table ``name`` with columns delivered under another known name (see
    COLUMN_CANDIDATES) renamed to the declared one."""
    for declared, others in COLUMN_CANDIDATES.get(name, {}).items():
        if declared not in df.columns:
            found = resolve_column(df, others, required=False)
            if found is not None:
                df = df.withColumnRenamed(found, declared)
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns of raw table ``name`` and cast to the declared types.

    Columns are read under their declared names; declared optional columns
    that are absent become typed nulls.
    """
    schema = RAW_SCHEMAS[name]
    df = with_declared_names(df, name)
    require_columns(df, REQUIRED_COLUMNS[name], name)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class TableSource:
    """Where the raw tables live.

    root: folder holding ``<name>.parquet`` datasets; or None to read catalog
        tables by name (``names`` maps logical names to catalog names).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 names: dict[str, str] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.names = dict(names or {})
        self.fmt = fmt
        self._conformed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def raw(self, name: str) -> DataFrame:
        """The table as stored, without conforming."""
        if self.root is None:
            return self.spark.read.table(self.names.get(name, name))
        return self.spark.read.format(self.fmt).load(self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table conformed to its declared schema (resolved once per source)."""
        if name not in self._conformed:
            self._conformed[name] = conform(self.raw(name), name)
        return self._conformed[name]

    def partitions(self, names=("pitch_events", "rank_outputs")) -> int:
        """Shuffle partitions that the largest of these tables needs."""
        return max(self.raw(name).count() for name in names) // ROWS_PER_PARTITION + 1

    def arrived_since(self, name: str, since) -> DataFrame:
        """The rows in files written at or after ``since`` (a datetime); older files aren't scanned."""
        written = F.col("_metadata.file_modification_time")
        return conform(self.raw(name).where(written >= F.lit(since)), name)

    def relisted(self) -> TableSource:
        """The same tables with the files they have now."""
        return TableSource(self.spark, self.root, self.names, self.fmt)

    def __repr__(self) -> str:
        return f"TableSource(root={self.root!r})"
