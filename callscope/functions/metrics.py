"""The metric catalogue as aggregate Column builders.

Every metric is a function of a row mask: ``METRICS[name](mask)`` returns
an aggregate over the rows where ``mask`` holds. With ``mask=None`` it
covers all rows of the group. Masks let one aggregation compute the same
metric for several windows (pre / post, WTD / P4WA) in a single scan.

Null rules: a rate counts a missing value as "no" (it stays in the
denominator); a mean skips missing values; an empty set gives null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _within(mask: Column | None, value: Column) -> Column:
    return value if mask is None else F.when(mask, value)


def share_pct(pred: Column, mask: Column | None = None) -> Column:
    """100 x share of rows (under mask) where pred holds; null pred counts as no."""
    hit = F.when(F.coalesce(pred, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.avg(_within(mask, hit)) * F.lit(100.0)


def mean(x, mask: Column | None = None) -> Column:
    return F.avg(_within(mask, _c(x)))


def mean_pct(x, mask: Column | None = None) -> Column:
    return F.avg(_within(mask, _c(x))) * F.lit(100.0)


def count_rows(mask: Column | None = None) -> Column:
    return F.count(_within(mask, F.lit(1)))


def _sold() -> Column:
    return F.col("order_count") > 0


MetricFn = Callable[[Column | None], Column]

# Catalogue of call metrics, by name.
METRICS: dict[str, MetricFn] = {
    "calls": lambda m=None: count_rows(m),
    "overall_cr": lambda m=None: share_pct(_sold(), m),
    "first_pitch_cr": lambda m=None: share_pct(F.col("gcv_on_first_pitch") > 0, m),
    "gcv_per_call": lambda m=None: mean("gcv", m),
    "gcv_per_first_pitch": lambda m=None: mean("gcv_on_first_pitch", m),
    "rpo": lambda m=None: mean(F.when(_sold(), F.col("gcv")), m),
    "points_per_call": lambda m=None: mean("points", m),
    "adherence_rate": lambda m=None: mean_pct("adhered_call", m),
}

CATALOGUE = tuple(METRICS)

# Short names used by period comparisons.
OUTCOMES: dict[str, MetricFn] = {
    "fp_cr": METRICS["first_pitch_cr"],
    "ov_cr": METRICS["overall_cr"],
    "gcv_fp": METRICS["gcv_per_first_pitch"],
    "gcv_call": METRICS["gcv_per_call"],
    "rpo": METRICS["rpo"],
}


def catalogue(names=CATALOGUE, mask: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates for the named metrics, aliased ``prefix + name``."""
    return [METRICS[n](mask).alias(prefix + n) for n in names]


def pct_change(pre, post) -> Column:
    """(post - pre) / |pre| x 100; null when pre is 0 or either is null."""
    pre, post = _c(pre), _c(post)
    return F.when(pre != 0, (post - pre) / F.abs(pre) * F.lit(100.0))


def ratio_change(base, current) -> Column:
    """(current / base - 1) x 100; null when base is 0 or either is null."""
    base, current = _c(base), _c(current)
    return F.when(base != 0, (current / base - F.lit(1.0)) * F.lit(100.0))


def band(change, threshold: float) -> Column:
    """'neutral' within +-threshold, else 'up' / 'down'; null for a missing change."""
    c = _c(change)
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(F.abs(c) < F.lit(threshold), F.lit("neutral"))
            .when(c > 0, F.lit("up"))
            .otherwise(F.lit("down")))


def stack(df, id_cols: list[str], items: list[tuple[str, list[str]]],
          label: str, value_names: list[str]):
    """Turn groups of wide columns into rows.

    items: (label value, [column per value name]) pairs. Returns id_cols +
    label + value_names. Built with one ``inline`` generator (no join).
    """
    structs = [
        F.struct(F.lit(lab).alias(label),
                 *[F.col(c).cast("double").alias(v) for c, v in zip(cols, value_names)])
        for lab, cols in items
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))
