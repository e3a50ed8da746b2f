"""Keyed upsert sink for Structured Streaming micro-batches.

Each micro-batch (the update-mode rows of a streaming aggregation, i.e. the
complete current value of every key it touched) is written to a folder of its
own under the table's path; the row of a key's latest batch is its current one.
Nothing that was written is ever changed or removed, so a crash at any moment
loses no row: a folder counts once Spark has marked it complete, and a replayed
batch writes the same rows again to another folder. Every few batches, the
current rows are also written as a whole, so readers need only the latest of
those folders and the batches after it. Retention of older folders is left to
the operator.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
_FOLDER = re.compile(r"(batch|whole)-(\d+)-\w+")


def _folder(path: str, kind: str, batch_id: int) -> str:
    return f"{path}/{kind}-{batch_id}-{uuid.uuid4().hex}"


def _complete(spark: SparkSession, path: str) -> list[tuple[str, int, str]]:
    """Kind, batch and path of every folder that was written to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    found = [(m[1], int(m[2]), f"{path}/{m[0]}") for m in map(_FOLDER.fullmatch, names) if m]
    return [f for f in found if fs.exists(hadoop.Path(f[2], "_SUCCESS"))]


def _needed(folders: list[tuple[str, int, str]]) -> list[tuple[str, int, str]]:
    """The latest folder with all rows and the batches after it."""
    whole = max((f for f in folders if f[0] == "whole"), key=lambda f: f[1:], default=None)
    return [f for f in folders if f[0] == "batch" and (whole is None or f[1] > whole[1])] + ([whole] if whole else [])


def read_keyed_table(spark: SparkSession, path: str, key: str = "call_id") -> DataFrame | None:
    """The current row of every key, or None if nothing was written yet."""
    needed = _needed(_complete(spark, path))
    if not needed:
        return None
    rows = spark.read.parquet(*[f[2] for f in needed])
    columns = [c for c in rows.columns if c != BATCH]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
    return latest.select("row.*")


class KeyedUpsert:
    """``foreachBatch`` function that upserts rows by ``key`` into ``path``.

    finish: optional transformation applied to each batch before it is written
        (e.g. turning aggregated state into report columns).
    merge_every: after how many batches all current rows are written as a whole.
    """

    def __init__(self, path: str, key: str = "call_id", merge_every: int = 50,
                 finish: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.key = key
        self.merge_every = merge_every
        self.finish = finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.finish(batch) if self.finish else batch
        self._write(rows, "batch", batch_id)
        spark = batch.sparkSession
        if len(_needed(_complete(spark, self.path))) > self.merge_every:
            self._write(read_keyed_table(spark, self.path, self.key), "whole", batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(_folder(self.path, kind, batch_id))
