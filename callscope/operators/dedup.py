"""Deduplication: one row per key under a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Written as ``row_number() = 1``; Spark plans it with a partial
    window-group limit before the shuffle, so only one candidate row per
    key and map partition crosses the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
