"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import checkpoint_dir


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    With larger_only the neighbours above the node are linked, else those
    below it and the node itself. Alternating the two halves the depth of
    every tree while the components stay the same.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = edges.join(least, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return near.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; edges: long columns a and b. The component is its least node."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = _to_least(_to_least(edges, True), False).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
