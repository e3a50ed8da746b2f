"""Comparisons between date ranges: pre/post, week-to-date vs. pooled baseline.

Each comparison is one aggregation with conditional (masked) aggregates,
so both ranges come from a single scan even when they overlap; the wide
result is then turned into rows with ``inline``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.classify import sold
from callscope.functions.dates import as_date, in_range, sorted_range
from callscope.functions.metrics import (
    METRICS,
    OUTCOMES,
    band,
    count_rows,
    mean,
    mean_pct,
    pct_change,
    ratio_change,
    share_pct,
    stack,
)

# Agent behaviours and their 0/1 flag columns, by mode.
BEHAVIOURS = {
    "first_pitch": {"Adhered": "adhered_call", "Slide": "slide_call",
                    "All Plans": "all_plans_call"},
    "sale": {"Adhered": "sale_adhered_call", "Slide": "sale_slide_call",
             "All Plans": "sale_all_plans_call"},
}
BEHAVIOUR_METRICS = ("mix", "fp_cr", "ov_cr", "gcv_fp", "gcv_call")


def _ranges(pre, post) -> tuple[Column, Column]:
    a, b = sorted_range(*pre)
    c, d = sorted_range(*post)
    return in_range("call_date", a, b), in_range("call_date", c, d)


def key_metrics_pre_post(df: DataFrame, pre, post, threshold: float = 3.0) -> DataFrame:
    """Five outcome metrics for pre and post, with % change and band."""
    m_pre, m_post = _ranges(pre, post)
    wide = df.agg(*[f(m_pre).alias(f"pre_{n}") for n, f in OUTCOMES.items()],
                  *[f(m_post).alias(f"post_{n}") for n, f in OUTCOMES.items()])
    long = stack(wide, [], [(n, [f"pre_{n}", f"post_{n}"]) for n in OUTCOMES],
                 "metric", ["pre", "post"])
    return long.withColumn("pct_change", pct_change("pre", "post")).withColumn(
        "band", band("pct_change", threshold))


def headline_deltas(df: DataFrame, pre, post) -> DataFrame:
    """Four headline metrics: post value and absolute change from pre."""
    names = ("fp_cr", "ov_cr", "gcv_fp", "gcv_call")
    m_pre, m_post = _ranges(pre, post)
    wide = df.agg(*[OUTCOMES[n](m_pre).alias(f"pre_{n}") for n in names],
                  *[OUTCOMES[n](m_post).alias(f"post_{n}") for n in names])
    long = stack(wide, [], [(n, [f"pre_{n}", f"post_{n}"]) for n in names],
                 "metric", ["pre", "post"])
    return long.select("metric", "post", (F.col("post") - F.col("pre")).alias("delta"))


def _behaviour_aggs(flags: dict[str, str], mask_pre: Column, mask_post: Column) -> list[Column]:
    out = [count_rows(mask_pre).alias("calls_pre"), count_rows(mask_post).alias("calls_post")]
    for tag, m in (("pre", mask_pre), ("post", mask_post)):
        for b, flag in flags.items():
            s = m & F.coalesce(F.col(flag) == 1.0, F.lit(False))
            k = f"{tag}|{b}"
            out += [
                share_pct(F.col(flag) == 1.0, m).alias(f"{k}|mix"),
                share_pct(F.col("gcv_on_first_pitch") > 0, s).alias(f"{k}|fp_cr"),
                share_pct(sold(), s).alias(f"{k}|ov_cr"),
                mean("gcv_on_first_pitch", s).alias(f"{k}|gcv_fp"),
                mean("gcv", s).alias(f"{k}|gcv_call"),
            ]
    return out


def _behaviour_rows(wide: DataFrame, ids: list[str], flags: dict[str, str]) -> DataFrame:
    wide = wide.where((F.col("calls_pre") > 0) & (F.col("calls_post") > 0))
    items = [(f"{b}|{m}", [f"`pre|{b}|{m}`", f"`post|{b}|{m}`"])
             for b in flags for m in BEHAVIOUR_METRICS]
    structs = [
        F.struct(F.lit(lab.split("|")[0]).alias("behavior"),
                 F.lit(lab.split("|")[1]).alias("metric"),
                 F.col(c1).cast("double").alias("pre"), F.col(c2).cast("double").alias("post"))
        for lab, (c1, c2) in items
    ]
    long = wide.select(*ids, F.inline(F.array(*structs)))
    return long.withColumn("pct_change", pct_change("pre", "post"))


def period_compare(df: DataFrame, pre, post, mode: str = "first_pitch",
                   by_rec_type: bool = False) -> DataFrame:
    """Behaviour mix and outcomes, pre against post, overall or per plan type.

    S = calls of the range (and plan type) with the behaviour flag = 1;
    mix = 100 x |S| / calls of the range; outcomes are taken over S.
    Only groups with calls in both ranges appear.
    """
    flags = BEHAVIOURS[mode]
    m_pre, m_post = _ranges(pre, post)
    rows = df.where(m_pre | m_post)
    if by_rec_type:
        rows = rows.where(F.col("top_recommended_plan_type").isNotNull())
        wide = rows.groupBy(F.col("top_recommended_plan_type").alias("rec_type")).agg(
            *_behaviour_aggs(flags, m_pre, m_post))
        return _behaviour_rows(wide, ["rec_type"], flags)
    wide = rows.agg(*_behaviour_aggs(flags, m_pre, m_post))
    return _behaviour_rows(wide, [], flags)


# --- week-to-date against the pooled four prior weeks --------------------------------

def reporting_dates(df: DataFrame, report_date=None) -> dict[str, _dt.date | None]:
    """Standard windows for a report date; reads only the latest call date.

    as_of is the day before the report date, or the latest call date when
    that is earlier.
    """
    report = as_date(report_date) if report_date is not None else _dt.date.today()
    data_max = df.agg(F.max("call_date")).collect()[0][0]
    as_of = report - _dt.timedelta(days=1)
    if data_max is not None and data_max < as_of:
        as_of = data_max
    wtd_start = as_of - _dt.timedelta(days=as_of.weekday())
    return {
        "data_max": data_max,
        "as_of": as_of,
        "wtd_start": wtd_start,
        "mtd_start": as_of.replace(day=1),
        "ytd_start": as_of.replace(month=1, day=1),
        "p4wa_start": wtd_start - _dt.timedelta(days=28),
        "p4wa_end": wtd_start - _dt.timedelta(days=1),
    }


def _wtd_masks(dates) -> tuple[Column, Column]:
    return (in_range("call_date", dates["wtd_start"], dates["as_of"]),
            in_range("call_date", dates["p4wa_start"], dates["p4wa_end"]))


def wtd_vs_p4wa(df: DataFrame, report_date=None, names=tuple(METRICS)) -> DataFrame:
    """Catalogue metrics week-to-date against the pooled four prior weeks."""
    dates = reporting_dates(df, report_date)
    m_wtd, m_base = _wtd_masks(dates)
    wide = df.where(m_wtd | m_base).agg(
        *[METRICS[n](m_wtd).alias(f"w_{n}") for n in names],
        *[METRICS[n](m_base).alias(f"b_{n}") for n in names])
    long = stack(wide, [], [(n, [f"w_{n}", f"b_{n}"]) for n in names],
                 "metric", ["wtd_value", "p4wa_value"])
    return long.select(
        "metric", "wtd_value", "p4wa_value",
        ratio_change("p4wa_value", "wtd_value").alias("pct_delta"),
        F.lit(dates["wtd_start"]).alias("wtd_start"), F.lit(dates["as_of"]).alias("as_of"))


def wtd_rec_mix(df: DataFrame, report_date=None) -> DataFrame:
    """Share of each top plan type week-to-date against the pooled baseline.

    Every non-null type of the table gets a row; null types stay in the
    window totals.
    """
    dates = reporting_dates(df, report_date)
    m_wtd, m_base = _wtd_masks(dates)
    g = df.groupBy(F.col("top_recommended_plan_type")).agg(
        F.count(F.when(m_wtd, 1)).alias("n_w"), F.count(F.when(m_base, 1)).alias("n_b"))
    every = Window.partitionBy()
    g = g.withColumn("t_w", F.sum("n_w").over(every)).withColumn("t_b", F.sum("n_b").over(every))
    out = g.where(F.col("top_recommended_plan_type").isNotNull()).select(
        "top_recommended_plan_type",
        F.try_divide(F.col("n_w") * 100.0, F.col("t_w")).alias("wtd_share"),
        F.try_divide(F.col("n_b") * 100.0, F.col("t_b")).alias("p4wa_share"))
    return out.withColumn("pct_delta", ratio_change("p4wa_share", "wtd_share"))


CONFIDENCE_MEASURES = {
    "avg_prob_fixed": lambda m: mean_pct("raw_prob_fixed", m),
    "avg_prob_tiered": lambda m: mean_pct("raw_prob_tiered", m),
    "avg_prob_bundled": lambda m: mean_pct("raw_prob_bundled", m),
    "avg_gap_1_2": lambda m: mean("expected_points_gap_1_2", m),
}


def wtd_confidence(df: DataFrame, report_date=None) -> DataFrame:
    """Average model probabilities and confidence gap, WTD against the pooled baseline."""
    dates = reporting_dates(df, report_date)
    m_wtd, m_base = _wtd_masks(dates)
    wide = df.where(m_wtd | m_base).agg(
        *[f(m_wtd).alias(f"w_{n}") for n, f in CONFIDENCE_MEASURES.items()],
        *[f(m_base).alias(f"b_{n}") for n, f in CONFIDENCE_MEASURES.items()])
    long = stack(wide, [], [(n, [f"w_{n}", f"b_{n}"]) for n in CONFIDENCE_MEASURES],
                 "measure", ["wtd_value", "p4wa_value"])
    return long.withColumn("pct_delta", ratio_change("p4wa_value", "wtd_value"))


def wtd_bucket_kpis(df: DataFrame, report_date=None,
                    buckets=("Adherence", "Slide")) -> DataFrame:
    """First-pitch conversion and value per call of Adherence and Slide calls, WTD vs. baseline."""
    dates = reporting_dates(df, report_date)
    m_wtd, m_base = _wtd_masks(dates)
    aggs, items = [], []
    for b in buckets:
        in_b = F.col("classification_bucket") == F.lit(b)
        for tag, m in (("w", m_wtd), ("b", m_base)):
            s = m & in_b
            first_cr = share_pct(F.col("gcv_on_first_pitch") > 0, s)
            aggs += [first_cr.alias(f"{tag}|{b}|first_pitch_cr"),
                     mean("gcv", s).alias(f"{tag}|{b}|gcv_per_call")]
        for metric in ("first_pitch_cr", "gcv_per_call"):
            items.append((b, metric))
    wide = df.where(m_wtd | m_base).agg(*aggs)
    structs = [
        F.struct(F.lit(b).alias("bucket"), F.lit(m).alias("metric"),
                 F.col(f"`w|{b}|{m}`").alias("wtd_value"),
                 F.col(f"`b|{b}|{m}`").alias("p4wa_value"))
        for b, m in items
    ]
    long = wide.select(F.inline(F.array(*structs)))
    return long.withColumn("pct_delta", ratio_change("p4wa_value", "wtd_value"))
