"""Session helpers: where reliable checkpoints and written tables go, and how finely large shuffles are cut."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows of a raw table that make one shuffle partition; a task then sorts some ten thousand calls.
ROWS_PER_PARTITION = 100_000
# Shuffled bytes up to which adaptive execution merges partitions of such a table for one task.
MERGED_BYTES = 8 << 20
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context's checkpoint folder or ``spark.checkpoint.dir``,
    which the cluster names. When neither is set, a folder inside the
    session's warehouse (``spark.sql.warehouse.dir``, shared storage on a
    cluster) is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Jobs run within this shuffle into ``least`` partitions or the session's number, whichever is more.

    A task's share of a large table then stays the same however large the
    table is. Adaptive execution merges partitions only up to MERGED_BYTES.
    """
    before = {name: spark.conf.get(name, None) for name in (*_PARTITIONS, _MERGED)}
    # Without a number of its own, the session has Spark's.
    numbers = before | {_PARTITIONS[0]: spark.conf.get(_PARTITIONS[0])}
    changed = {name: str(least) for name in _PARTITIONS if numbers[name] is not None and int(numbers[name]) < least}
    changed[_MERGED] = str(MERGED_BYTES)
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            if before[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before[name])
