"""Per-agent scorecard, its summary, histograms and search.

One ``groupBy(agent_name)`` with partial aggregation: an agent (or a
shared queue account) holding a large share of calls is reduced map-side
before the shuffle, so it does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.classify import TIERS, sold
from callscope.functions.dates import in_range
from callscope.functions.display import money_label, number_label, pct_label
from callscope.functions.metrics import share_pct, stack
from callscope.operators.distribution import histogram
from callscope.operators.ordering import numbered

SCORECARD_COLUMNS = ("agent_name", "calls", "diamond_pct", "gold_pct", "silver_pct",
                     "bronze_pct", "first_pitch_cr", "overall_cr", "gcv_per_call",
                     "gcv_per_first_pitch", "points_per_call")


def agent_scorecard(df: DataFrame, date_from=None, date_to=None,
                    pattern: str | None = None) -> DataFrame:
    """One row per agent: calls, tier shares, conversion, value and points per call.

    ``pattern`` keeps agents whose name contains a match of the regular
    expression, ignoring case.
    """
    rows = df.where(in_range("call_date", date_from, date_to) & F.col("agent_name").isNotNull())
    if pattern is not None:
        rows = rows.where(F.col("agent_name").rlike("(?iu)" + pattern))
    return rows.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("calls"),
        *[share_pct(F.col("first_pitch_type") == t).alias(f"{t.lower()}_pct") for t in TIERS],
        share_pct(F.col("gcv_on_first_pitch") > 0).alias("first_pitch_cr"),
        share_pct(sold()).alias("overall_cr"),
        F.avg("gcv").alias("gcv_per_call"),
        F.avg("gcv_on_first_pitch").alias("gcv_per_first_pitch"),
        F.avg("points").alias("points_per_call"),
    )


def _order(by: str, ascending: bool) -> list[Column]:
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    return [key, F.col("agent_name").asc()]


def sort_scorecard(card: DataFrame, by: str = "calls", ascending: bool = False) -> DataFrame:
    """Scorecard ordered by a column, nulls last either way, agent name as tie-break."""
    return card.orderBy(*_order(by, ascending))


def agent_leaderboard(card: DataFrame, by: str = "calls", ascending: bool = False) -> DataFrame:
    """Scorecard with each agent's position by a numeric column, nulls last either way."""
    numeric = [f.name for f in card.schema.fields if isinstance(f.dataType, T.NumericType)]
    if by not in numeric:
        raise ValueError(f"sort_by must be one of {numeric}, got {by!r}")
    return numbered(card, *_order(by, ascending))


def display_leaderboard(board: DataFrame) -> DataFrame:
    """The leaderboard as people read it: 12.3%, $1,234, 5.67, and a dash for a missing value."""
    def label(name: str) -> Column:
        if name.endswith(("_pct", "_cr")):
            return pct_label(name).alias(name)
        if name.startswith("gcv"):
            return money_label(name, 0).alias(name)
        return number_label(name).alias(name) if name.startswith("points") else F.col(name)

    return board.select(*map(label, board.columns))


def scorecard_summary(card: DataFrame) -> DataFrame:
    """Number of agents and unweighted means of agent rates."""
    return card.agg(
        F.count(F.lit(1)).alias("agents"),
        F.avg("diamond_pct").alias("avg_diamond_pct"),
        F.avg("first_pitch_cr").alias("avg_first_pitch_cr"),
        F.avg("gcv_per_call").alias("avg_gcv_per_call"),
    )


def agent_metric_histogram(card: DataFrame, metrics=("diamond_pct", "gcv_per_call"),
                           bins: int = 20) -> DataFrame:
    """Histograms across agents of each metric, bins zero-filled."""
    long = stack(card, [], [(m, [m]) for m in metrics], "metric", ["value"])
    return histogram(long, "value", bins, by="metric")
