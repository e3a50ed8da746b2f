"""Mix sources to target weights, in blocks of equal size.

The mix has a fixed number of blocks of BLOCK words. They go one by one to the
source with the highest quotient target / (2 * blocks so far + 1)
(Sainte-Laguë). A source's blocks are dealt over its shards in the same way, by
the words in each, so every shard has a whole quota of its own. A source has as
many shards as its rows fill, so a rare one is not spread thin. Inside a shard,
the documents stand in a seeded order and the quota is taken from the front; a
quota above all their words takes every document once first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.words import WORD
from callscope.session import checkpoint_dir

BLOCK, SHARD_ROWS = 32, 10_000
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn and
    divide `share` times all words by weight. No target passes `most` times
    the source's size; what is above is divided again among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    sizes = sizes.withColumn("most", most * F.col("source_size"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(after))
    sizes = sizes.withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return sizes.select("source", "source_size", "weight", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level).cast("double").alias("target"))


def apportion(parties: DataFrame, group: str, name: str, votes: str, seats: str) -> DataFrame:
    """Add quota: how many of its group's seats each party gets by highest quotients votes / (2 * seats so far + 1).

    votes and seats are columns, seats alike within a group. Dividing the votes
    by what a seat costs on average and rounding comes close; only the seats
    still missing or given too many are then settled by their quotients. Equal
    quotients go to the first name, null last. Parties without votes get none.
    """
    every = Window.partitionBy(group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(every)), F.lit(0.0))
    near = F.floor(share * F.col(seats) + 0.5)
    rows = parties.withColumns({"_share": share, "_near": near})
    rows = rows.withColumns({"_missing": F.when(F.sum(votes).over(every) > 0, F.col(seats) - F.sum("_near").over(every)).otherwise(0), "_parties": F.count(F.lit(1)).over(every)})
    # As many of a party's next seats, or of its last ones, as can be in question.
    open_ = F.ceil(F.col("_share") * (F.abs("_missing") + F.col("_parties"))) + 1
    number = F.when(F.col("_missing") > 0, F.sequence(F.col("_near") + 1, F.col("_near") + open_)).when(
        (F.col("_missing") < 0) & (F.col("_near") > 0), F.sequence(F.greatest(F.lit(1), F.col("_near") - open_), F.col("_near")))
    asked = rows.where((F.col("_missing") != 0) & (F.col(votes) > 0)).select(group, name, "_missing", F.explode(number).alias("_seat"), F.col(votes).alias("_votes"))
    quotient = F.col("_votes") / (2 * F.col("_seat") - 1)
    best = Window.partitionBy(group).orderBy(F.when(F.col("_missing") > 0, -quotient).otherwise(quotient), F.when(F.col("_missing") > 0, F.col(name)).asc_nulls_last(), F.col(name).desc_nulls_first(), "_seat")
    changed = asked.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= F.abs("_missing")).groupBy(F.col(group).alias("_group"), F.col(name).alias("_name")).agg(F.sum(F.signum("_missing")).cast("long").alias("_more"))
    joined = rows.join(changed, F.col(group).eqNullSafe(F.col("_group")) & F.col(name).eqNullSafe(F.col("_name")), "left")
    return joined.select(*parties.columns, (F.col("_near") + F.coalesce("_more", F.lit(0))).alias("quota"))


def mix_sources(docs: DataFrame, seed: int = 0, block: int = BLOCK, shard_rows: int = SHARD_ROWS, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, source, size (words; null text: 0), source_size, target
    (of the source), taken (words taken, repeats counted) and order_key (a
    hash of doc_id and text) for every row. A document is taken at most `most`
    times. Runs with the same rows and seed agree. Null is a source like any
    other, and rows without doc_id take part. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    slots = -(-docs.count() // shard_rows) or 1
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order_key"),
    ).withColumn("slot", F.pmod("order_key", F.lit(slots)))
    # Rows are counted in as many slots as the largest source could fill; the others join theirs to fuller shards.
    counted = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"), F.count(F.lit(1)).alias("n")).checkpoint()
    shards = F.ceil(F.sum("n").over(Window.partitionBy("source")) / shard_rows)
    counted = counted.withColumn("shard", F.floor(F.col("slot") * shards / slots))
    targets = source_targets(counted.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, share, most)
    targets = targets.withColumns({"mix": F.lit(0), "blocks": F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long")})
    targets = apportion(targets, "mix", "source", "target", "blocks").select(F.col("source").alias("name"), "source_size", "target", F.col("quota").alias("source_quota"))
    cells = counted.groupBy("source", "shard").agg(F.sum("slot_size").alias("shard_size")).join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells = apportion(cells, "source", "shard", "shard_size", "source_quota")
    cells = cells.withColumn("words", F.least(F.col("quota") * block, most * F.col("shard_size"))).withColumnsRenamed({"source": "name", "shard": "cell"})
    slots_of = counted.select("source", "slot", "shard").join(cells, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("cell"))).select("name", F.col("slot").alias("place"), "shard", "shard_size", "source_size", "target", "words")
    rows = rows.join(slots_of, F.col("source").eqNullSafe(F.col("name")) & (F.col("slot") == F.col("place")))
    before = Window.partitionBy("source", "shard").orderBy("order_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    again = F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - again * F.col("shard_size") - F.col("start")))
    return rows.select("doc_id", "source", "size", "source_size", "target", (again * F.col("size") + part).cast("long").alias("taken"), "order_key")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, to the nearest whole, with all its columns."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix_sources(docs, seed).where("taken > 0").groupBy("order_key", F.col("doc_id").alias("id")).agg(F.max(times).alias("times")).where("times > 0")
    rows = docs.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.struct("*").alias("row"))
    rows = rows.join(taken, (F.col("key") == F.col("order_key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
