"""Confusion matrices: plan type pitched or sold against the top recommended type.

Each matrix is a fixed 4 x 3 grid. All twelve cells are computed as
conditional aggregates of one global aggregation and turned into rows
with ``inline``, so empty cells are present with n = 0 without any join
against a label grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.classify import sold
from callscope.functions.dates import in_range
from callscope.functions.text import MATRIX_TYPES, whole_word_plan_type

ROW_LABELS = MATRIX_TYPES + ("Other",)
COL_LABELS = MATRIX_TYPES


def known_types(types="recommended_plan_types_in_order") -> Column:
    """Elements exactly Fixed, Tiered or Bundled; others removed (positions shift)."""
    c = F.col(types) if isinstance(types, str) else types
    return F.filter(c, lambda t: t.isin(*MATRIX_TYPES))


def _first_pitch_row(L: Column, f: Column) -> Column:
    rest = F.slice(L, F.lit(2), F.greatest(F.size(L), F.lit(0)))
    match = F.get(F.filter(rest, lambda t: t == f), 0)
    tier = F.col("first_pitch_type")
    return (F.when(tier == "Diamond", F.coalesce(F.get(L, 0), f))
            .when(tier == "Gold", F.coalesce(match, F.get(L, 1), f))
            .otherwise(F.lit("Other")))


def _sale_row(L: Column) -> Column:
    tier = F.col("sale_type")
    return (F.when(tier == "Diamond", F.get(L, 0))
            .when(tier == "Gold", F.get(L, 1))
            .otherwise(F.lit("Other")))


def labelled_calls(df: DataFrame, mode: str = "first_pitch",
                   date_from=None, date_to=None) -> DataFrame:
    """Calls kept by a matrix with their row and column labels."""
    rows = df.where(in_range("call_date", date_from, date_to)
                    & F.col("top_recommended_plan_type").isNotNull()
                    & (F.size("recommended_plan_types_in_order") > 0))
    L = known_types()
    if mode == "first_pitch":
        rows = rows.where(F.col("first_pitch_type").isNotNull())
        row = _first_pitch_row(L, whole_word_plan_type("first_pitch_plan_category"))
        tier = F.col("first_pitch_type")
    elif mode == "sale":
        rows = rows.where(sold() & F.col("sale_type").isNotNull())
        row = _sale_row(L)
        tier = F.col("sale_type")
    else:
        raise ValueError("mode must be 'first_pitch' or 'sale'")
    labelled = rows.select("call_id", "order_count", "gcv", tier.alias("tier"),
                           row.alias("row_label"),
                           whole_word_plan_type("top_recommended_plan_type").alias("col_label"))
    return labelled.where(F.col("row_label").isNotNull() & F.col("col_label").isNotNull())


def confusion_matrix(df: DataFrame, mode: str = "first_pitch",
                     date_from=None, date_to=None) -> DataFrame:
    """Dense 4 x 3 matrix: n, conversion %, share of kept calls %, mean value."""
    kept = labelled_calls(df, mode, date_from, date_to)
    aggs = [F.count(F.lit(1)).alias("total")]
    for r in ROW_LABELS:
        for c in COL_LABELS:
            cell = (F.col("row_label") == r) & (F.col("col_label") == c)
            aggs += [F.count(F.when(cell, 1)).alias(f"{r}|{c}|n"),
                     F.count(F.when(cell & sold(), 1)).alias(f"{r}|{c}|sold"),
                     F.sum(F.when(cell, F.col("gcv"))).alias(f"{r}|{c}|gcv")]
    wide = kept.agg(*aggs)
    structs = []
    for r in ROW_LABELS:
        for c in COL_LABELS:
            n = F.col(f"`{r}|{c}|n`")
            structs.append(F.struct(
                F.lit(r).alias("row_label"), F.lit(c).alias("col_label"), n.alias("n"),
                F.try_divide(F.col(f"`{r}|{c}|sold`") * 100.0, n).alias("cr_pct"),
                F.when(n > 0, F.try_divide(n * 100.0, F.col("total"))).alias("share_pct"),
                F.when(n > 0, F.try_divide(F.coalesce(F.col(f"`{r}|{c}|gcv`"), F.lit(0.0)), n))
                .alias("avg_gcv"),
            ))
    return wide.select(F.inline(F.array(*structs)))


def matrix_footer(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per mode: calls kept, Diamond, Gold and 'Other'-row counts."""
    parts = []
    for mode in ("first_pitch", "sale"):
        kept = labelled_calls(df, mode, date_from, date_to)
        parts.append(kept.agg(
            F.lit(mode).alias("mode"),
            F.count(F.lit(1)).alias("total_calls"),
            F.count(F.when(F.col("tier") == "Diamond", 1)).alias("diamond"),
            F.count(F.when(F.col("tier") == "Gold", 1)).alias("gold"),
            F.count(F.when(F.col("row_label") == "Other", 1)).alias("other"),
        ))
    return parts[0].unionByName(parts[1])
