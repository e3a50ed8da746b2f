"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Reports read the
call-level table, which is built once per session and folder, written as
Parquet under the session's checkpoint folder and published as the view
``call_level``; every later report reads that stored table (with date
partition pruning) instead of recomputing its lineage.
"""

from __future__ import annotations

import os
import threading
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.classify import sale_adherence_columns
from callscope.operators import (compare, distribution, matrix, mix, outcomes, profile, reports,
                                 scorecard)
from callscope.operators.filters import FilterSet, apply_filters
from callscope.operators.windows import call_date_span, default_period_bounds
from callscope.params import BuildParams
from callscope.plans import components as K
from callscope.plans.call_level import agent_quartiles, build_call_table
from callscope.plans.store import (VIEW_NAME, publish, read_call_table, stored_call_table,
                                   write_call_table)
from callscope.session import ROWS_PER_PARTITION, checkpoint_dir, shuffle_partitions
from callscope.sources.tables import TableSource

_BUILT: dict[tuple, str] = {}
_BUILD_LOCK = threading.Lock()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "callscope", *parts)


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one run of a job."""
    return workspace(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def source(spark: SparkSession, tables_dir: str) -> TableSource:
    return TableSource(spark, tables_dir)


def call_table(spark: SparkSession, tables_dir: str, p: BuildParams = BuildParams(),
               rebuild: bool = False, stored: str | None = None) -> DataFrame:
    """The call table for these raw tables.

    stored: folder of a table that an earlier build wrote, which is read as it
        is. Otherwise the table is built into a fresh folder on first use in
        this application, or again with rebuild.
    """
    if stored is not None:
        return publish(read_call_table(spark, stored))
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), p)
    with _BUILD_LOCK:
        if rebuild or key not in _BUILT:
            path = fresh_workspace(spark, "call_level")
            build_and_write(spark, tables_dir, path, p)
            _BUILT[key] = path
        path = _BUILT[key]
    return publish(read_call_table(spark, path))


def build_and_write(spark: SparkSession, tables_dir: str, path: str,
                    p: BuildParams = BuildParams()) -> DataFrame:
    """Build the call table for the window, write it partitioned by date, publish it."""
    src = source(spark, tables_dir)
    with shuffle_partitions(spark, src.partitions()):
        write_call_table(build_call_table(src, p, materialize=True), path)
    return publish(read_call_table(spark, path))


def _default_pre_post(ct: DataFrame, pre=None, post=None):
    if pre is None or post is None:
        bounds = default_period_bounds(*call_date_span(ct))
        if bounds is None:
            return ("1970-01-01", "1970-01-01"), ("1970-01-01", "1970-01-01")
        pre = pre or bounds[0]
        post = post or bounds[1]
    return pre, post


# --- the call table and its components ---------------------------------------------------

def call_level_build(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    """Build, write and publish the 64-column call table; shows its headline columns."""
    ct = call_table(spark, tables_dir, p, rebuild=True)
    return ct.select("call_id", "call_date", "center_location", "agent_name", "order_count",
                     "performance_quartile", "points", "gcv", "first_pitch",
                     "top_recommended_plan_type", "classification_bucket", "sale_type",
                     "happy_path")


def target_center_lookup(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.target_center_lookup(source(spark, tables_dir).read("agent_calls"), p)


def target_call_flags(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    s = source(spark, tables_dir)
    return K.target_call_flags(s.read("pitch_events"), s.read("frontend_sessions"),
                               s.read("agent_calls"), p)


def latest_objection(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    s = source(spark, tables_dir)
    return K.latest_objection(s.read("frontend_sessions"), s.read("agent_calls"), p)


def failed_qualification_flags(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    s = source(spark, tables_dir)
    return K.failed_qualification_flags(s.read("pitch_events"), s.read("qualification_results"), p)


def call_pitch_lists(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.call_pitch_lists(source(spark, tables_dir).read("pitch_events"), p)


def latest_rank_output(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.latest_rank_output(source(spark, tables_dir).read("rank_outputs"), p)


def call_recommendations(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.call_recommendations(latest_rank_output(spark, tables_dir, p))


def rank_scores(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.rank_scores(latest_rank_output(spark, tables_dir, p))


def view_flags(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.view_flags(source(spark, tables_dir).read("element_views"), p)


def agent_call_attributes(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    s = source(spark, tables_dir)
    return K.agent_call_attributes(s.read("agent_call_report"), s.read("agent_calls"), p)


def call_points_gcv(spark, tables_dir) -> DataFrame:
    s = source(spark, tables_dir)
    return K.call_points_gcv(s.read("order_points"), s.read("plan_orders"))


def plan_canonical_keys(spark, tables_dir) -> DataFrame:
    return K.plan_canonical_keys(source(spark, tables_dir).read("plan_master"))


def plan_points_lookup(spark, tables_dir) -> DataFrame:
    s = source(spark, tables_dir)
    return K.plan_points_lookup(s.read("plan_orders"), s.read("plan_master"),
                                s.read("order_points"))


def first_pitch_plan_points(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    return K.first_pitch_plan_points(call_pitch_lists(spark, tables_dir, p),
                                     plan_points_lookup(spark, tables_dir))


def call_attributes(spark, tables_dir) -> DataFrame:
    return K.call_attributes(source(spark, tables_dir).read("call_records"))


def sold_product(spark, tables_dir) -> DataFrame:
    s = source(spark, tables_dir)
    return K.sold_product(s.read("plan_orders"), s.read("order_points"))


def _columns(spark, tables_dir, cols, p: BuildParams = BuildParams()) -> DataFrame:
    return call_table(spark, tables_dir, p).select("call_id", *cols)


def happy_path_flags(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, ["has_low_rec", "has_payless_pitch", "happy_path"])


def first_pitch_value(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, ["points_on_first_pitch", "gcv_on_first_pitch"])


def agent_quartile(spark, tables_dir) -> DataFrame:
    return agent_quartiles(call_table(spark, tables_dir))


def first_pitch_tier(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, [
        "pitched_top_rec_first", "pitched_slide_rec_first", "pitched_all_plans_first",
        "first_pitch_type", "product_type_adhered"])


def adherence_bucket(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, [
        "adhered_call", "slide_call", "all_plans_call", "plan_adhered", "slide_first",
        "all_plans_first", "all_plans_product_type_adhered", "classification_bucket"])


def pitch_type_list(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, ["pitch_types_in_order"])


def sale_tier(spark, tables_dir) -> DataFrame:
    return _columns(spark, tables_dir, ["sale_type", "sold_plan_name", "sold_partner_name"])


def sale_adherence_flags(spark, tables_dir) -> DataFrame:
    ct = call_table(spark, tables_dir)
    cols = sale_adherence_columns()
    return ct.select("call_id", *[c.alias(n) for n, c in cols.items()])


# --- reports ---------------------------------------------------------------------------

def bucket_compare(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return reports.bucket_compare(call_table(spark, tables_dir), date_from, date_to)


def plan_type_compare(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return reports.plan_type_compare(call_table(spark, tables_dir), date_from, date_to)


def period_compare_by_rec_type(spark, tables_dir, pre=None, post=None,
                               mode: str = "first_pitch") -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    if mode == "sale":
        ct = reports.with_sale_adherence(ct)
    return compare.period_compare(ct, pre, post, mode, by_rec_type=True)


def period_compare_overall(spark, tables_dir, pre=None, post=None,
                           mode: str = "first_pitch") -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    if mode == "sale":
        ct = reports.with_sale_adherence(ct)
    return compare.period_compare(ct, pre, post, mode, by_rec_type=False)


def key_metrics_pre_post(spark, tables_dir, pre=None, post=None) -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    return compare.key_metrics_pre_post(ct, pre, post)


def headline_deltas(spark, tables_dir, pre=None, post=None) -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    return compare.headline_deltas(ct, pre, post)


def confusion_matrix_first_pitch(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return matrix.confusion_matrix(call_table(spark, tables_dir), "first_pitch", date_from, date_to)


def confusion_matrix_sale(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return matrix.confusion_matrix(call_table(spark, tables_dir), "sale", date_from, date_to)


def confusion_matrix_footer(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return matrix.matrix_footer(call_table(spark, tables_dir), date_from, date_to)


def confidence_distribution(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.distribution_summary(call_table(spark, tables_dir),
                                             date_from=date_from, date_to=date_to)


def approx_confidence_distribution(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.distribution_summary(call_table(spark, tables_dir),
                                             date_from=date_from, date_to=date_to, approx=True)


def confidence_bands(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.confidence_bands(call_table(spark, tables_dir),
                                         date_from=date_from, date_to=date_to)


def approx_confidence_bands(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.confidence_bands(call_table(spark, tables_dir),
                                         date_from=date_from, date_to=date_to, approx=True)


def _gap_buckets(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.gap_quantile_buckets(call_table(spark, tables_dir),
                                             date_from=date_from, date_to=date_to)


def gap_quantile_buckets(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return _gap_buckets(spark, tables_dir, date_from, date_to).select(
        "call_id", "gap", "bucket", "bucket_count")


def adherence_by_gap_bucket(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.adherence_by_bucket(_gap_buckets(spark, tables_dir, date_from, date_to))


def outcome_by_gap_bucket(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return distribution.outcome_by_bucket(_gap_buckets(spark, tables_dir, date_from, date_to))


def gap_histogram(spark, tables_dir, date_from=None, date_to=None, bins: int = 40) -> DataFrame:
    return distribution.value_histogram(call_table(spark, tables_dir), bins=bins,
                                        date_from=date_from, date_to=date_to)


def agent_scorecard(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return scorecard.agent_scorecard(call_table(spark, tables_dir), date_from, date_to)


def agent_ranking(spark, tables_dir, by: str = "diamond_pct", ascending: bool = False,
                  date_from=None, date_to=None) -> DataFrame:
    """The agent scorecard, ordered by one of its columns."""
    return scorecard.sort_scorecard(agent_scorecard(spark, tables_dir, date_from, date_to),
                                    by, ascending)


def scorecard_summary(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return scorecard.scorecard_summary(agent_scorecard(spark, tables_dir, date_from, date_to))


def agent_metric_histogram(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return scorecard.agent_metric_histogram(agent_scorecard(spark, tables_dir, date_from, date_to))


def agent_search(spark, tables_dir, pattern: str = "ka", date_from=None, date_to=None) -> DataFrame:
    return scorecard.agent_scorecard(call_table(spark, tables_dir), date_from, date_to,
                                     pattern=pattern)


def filter_options(spark, tables_dir) -> DataFrame:
    return profile.filter_options(call_table(spark, tables_dir))


def apply_filters_job(spark, tables_dir, fs: FilterSet = FilterSet()) -> DataFrame:
    _, filtered = apply_filters(call_table(spark, tables_dir), fs)
    return filtered.select("call_id", "call_date", "center_location", "agent_name",
                           "performance_quartile", "marketing_bucket", "site_serp",
                           "mover_switcher", "top_recommended_plan_type", "happy_path")


def center_weekly_adherence(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return reports.center_weekly_adherence(call_table(spark, tables_dir), date_from, date_to)


def weekly_calls_week_ending_monday(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return reports.weekly_calls_week_ending_monday(call_table(spark, tables_dir),
                                                   date_from, date_to)


def rec_mix_over_time(spark, tables_dir, grain: str = "day", date_from=None,
                      date_to=None) -> DataFrame:
    return mix.share_over_time(call_table(spark, tables_dir), "top_recommended_plan_type",
                               "top_recommended_plan_type", grain, date_from, date_to)


def rec_mix_pivot(spark, tables_dir, grain: str = "week", date_from=None,
                  date_to=None) -> DataFrame:
    long = rec_mix_over_time(spark, tables_dir, grain, date_from, date_to)
    return mix.pivot_periods(long, "top_recommended_plan_type", "pct", "first", decimals=1)


def product_mix_over_time(spark, tables_dir, slot: int = 1, products=(), grain: str = "day",
                          date_from=None, date_to=None) -> DataFrame:
    return mix.slot_product_mix(call_table(spark, tables_dir), slot, products, 10, grain,
                                date_from, date_to)


def mix_pivot_zero_filled(spark, tables_dir, grain: str = "week") -> DataFrame:
    """Slot-1 product shares (cell mean) and sale partner shares (cell sum) as
    value-by-period tables, zero-filled, one decimal, stacked with a 'mix' label."""
    prod = mix.pivot_periods(product_mix_over_time(spark, tables_dir, 1, (), grain),
                             "product", "pct", "avg", fill=0.0, decimals=1)
    sale = mix.pivot_periods(sale_partner_mix_over_time(spark, tables_dir, grain=grain),
                             "group", "pct", "sum", fill=0.0, decimals=1)
    prod = prod.withColumnRenamed("product", "value").withColumn("mix", F.lit("slot1_product"))
    sale = sale.withColumnRenamed("group", "value").withColumn("mix", F.lit("sale_partner"))
    out = prod.unionByName(sale, allowMissingColumns=True)
    periods = [c for c in out.columns if c not in ("mix", "value")]
    return out.select("mix", "value", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c)
                                        for c in sorted(periods)])


def rec_mix_pre_post(spark, tables_dir, pre=None, post=None) -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    return mix.value_mix_pre_post(ct, "top_recommended_plan_type", "top_recommended_plan_type",
                                  pre, post)


def product_mix_pre_post(spark, tables_dir, pre=None, post=None, slot: int = 1) -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    return mix.value_mix_pre_post(ct, F.get(F.col("recommended_in_order"), slot - 1),
                                  "product", pre, post)


def tier_mix_over_time(spark, tables_dir, mode: str = "first_pitch", grain: str = "day",
                       date_from=None, date_to=None) -> DataFrame:
    ct = call_table(spark, tables_dir)
    return mix.share_over_time(ct, reports.tier_column(mode), "tier", grain, date_from, date_to)


def sale_partner_mix_over_time(spark, tables_dir, selected=(), include_other: bool = True,
                               grain: str = "day", date_from=None, date_to=None) -> DataFrame:
    return mix.sale_mix_over_time(call_table(spark, tables_dir), "sold_partner_name", selected,
                                  include_other, 5, grain, date_from, date_to)


def sale_plan_mix_over_time(spark, tables_dir, selected=(), include_other: bool = True,
                            grain: str = "day", date_from=None, date_to=None) -> DataFrame:
    return mix.sale_mix_over_time(call_table(spark, tables_dir), "sold_plan_name", selected,
                                  include_other, 5, grain, date_from, date_to)


def sale_mix_pre_post(spark, tables_dir, dimension: str = "partner", pre=None, post=None,
                      selected=(), include_other: bool = True, date_from=None,
                      date_to=None) -> DataFrame:
    ct = call_table(spark, tables_dir)
    pre, post = _default_pre_post(ct, pre, post)
    col = {"partner": "sold_partner_name", "plan": "sold_plan_name"}[dimension]
    return mix.sale_mix_pre_post(ct, col, pre, post, selected, include_other, 5,
                                 date_from, date_to)


def sale_mix_overall(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return mix.sale_tier_mix(call_table(spark, tables_dir), date_from, date_to)


def metric_catalogue_overall(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    return reports.metric_catalogue(call_table(spark, tables_dir), date_from, date_to)


def metric_by_dimension(spark, tables_dir, dims=("center_location", "marketing_bucket"),
                        date_from=None, date_to=None) -> DataFrame:
    return reports.metric_by_dimension(call_table(spark, tables_dir), dims, date_from, date_to)


def performance_over_time(spark, tables_dir, grain: str = "day", tier=None, date_from=None,
                          date_to=None) -> DataFrame:
    return reports.performance_over_time(call_table(spark, tables_dir), grain, tier,
                                         date_from, date_to)


def adherence_over_time(spark, tables_dir, mode: str = "first_pitch", grain: str = "day",
                        date_from=None, date_to=None) -> DataFrame:
    return reports.adherence_over_time(call_table(spark, tables_dir), grain, mode,
                                       date_from, date_to)


def weekly_tier_rate(spark, tables_dir, mode: str = "first_pitch") -> DataFrame:
    return reports.weekly_tier_rate(call_table(spark, tables_dir), mode)


def wtd_vs_p4wa(spark, tables_dir, report_date=None) -> DataFrame:
    return compare.wtd_vs_p4wa(call_table(spark, tables_dir), report_date)


def wtd_rec_mix(spark, tables_dir, report_date=None) -> DataFrame:
    return compare.wtd_rec_mix(call_table(spark, tables_dir), report_date)


def wtd_confidence(spark, tables_dir, report_date=None) -> DataFrame:
    return compare.wtd_confidence(call_table(spark, tables_dir), report_date)


def wtd_bucket_kpis(spark, tables_dir, report_date=None) -> DataFrame:
    return compare.wtd_bucket_kpis(call_table(spark, tables_dir), report_date)


def time_windows(spark, tables_dir, report_date=None) -> DataFrame:
    from callscope.operators.windows import time_windows as tw
    return tw(call_table(spark, tables_dir), report_date)


def default_periods(spark, tables_dir) -> DataFrame:
    from callscope.operators.windows import default_periods as dp
    return dp(call_table(spark, tables_dir))


def dataset_column_profile(spark, tables_dir) -> DataFrame:
    return profile.column_profile(call_table(spark, tables_dir))


def filter_scope_profile(spark, tables_dir, fs: FilterSet = FilterSet()) -> DataFrame:
    return profile.filter_scope_profile(call_table(spark, tables_dir), fs)


def dataset_value_counts(spark, tables_dir) -> DataFrame:
    return profile.value_counts(call_table(spark, tables_dir))


# --- checks, exports, streaming and incremental runs -----------------------------------

def rank_payload_quarantine(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    """Quarantine unusable ranking payloads into a side table and return its rows."""
    from callscope.plans.quality import write_quarantine
    path = fresh_workspace(spark, "rank_payload_quarantine")
    write_quarantine(source(spark, tables_dir).read("rank_outputs"), path, p)
    return spark.read.parquet(path)


def call_table_checks(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    """Violation counts of the call table's invariants; fails when any is above 0."""
    from callscope.plans.quality import assert_call_table
    return assert_call_table(call_table(spark, tables_dir, p), p)


def report_table_export(spark, tables_dir, sep: str = ",", path: str | None = None,
                        report: str = "agent_scorecard") -> DataFrame:
    """Export a report of this module as delimited text and return the file read back."""
    from callscope.sources.export import export_report, read_report
    table = globals()[report](spark, tables_dir)
    out = path or fresh_workspace(spark, "report_table_export")
    export_report(table, out, sep)
    return read_report(spark, out, table.schema, sep)


def call_level_csv_export(spark, tables_dir, folder: str | None = None,
                          base: str = "call_level_data",
                          max_bytes: int = 9 * 1024 * 1024) -> DataFrame:
    """Export the call table as size-limited CSV shards; one row per shard."""
    from callscope.sources.shards import export_csv_shards
    out = folder or fresh_workspace(spark, "call_level_csv")
    return export_csv_shards(call_table(spark, tables_dir), out, base, max_bytes)


def call_shards_load(spark, tables_dir, folder: str | None = None,
                     base: str = "call_level_data") -> DataFrame:
    """Load the call table from its CSV shards (exporting them first when no folder is given)."""
    from callscope.sources.shards import export_csv_shards, load_csv_shards
    if folder is None:
        folder = fresh_workspace(spark, "call_level_csv")
        export_csv_shards(call_table(spark, tables_dir), folder, base)
    df = load_csv_shards(spark, folder, base)
    return df.select("call_id", "call_date", "agent_name", "order_count", "points",
                     "pitches_in_order", "recommended_in_order", "in_frontend_target",
                     "objection_reason", "happy_path")


def call_level_incremental_merge(spark, tables_dir, path: str | None = None,
                                 step_days: int = 90,
                                 p: BuildParams = BuildParams()) -> DataFrame:
    """Maintain the stored call table with incremental runs covering the window.

    Runs of ``step_days`` days cover the window (plus a margin for late rows).
    """
    import datetime as _dt

    from callscope.functions.dates import as_date
    from callscope.plans.incremental import read_current, run_range
    store = path or fresh_workspace(spark, "call_level_store")
    src = source(spark, tables_dir)
    start = as_date(p.start_date) - _dt.timedelta(days=7)
    end = as_date(p.end_date) + _dt.timedelta(days=14)
    run_range(spark, src, store, start, end, step_days, p)
    return read_current(spark, store).select(
        "call_id", "call_date", "agent_name", "avg_points_on_first_pitch",
        "performance_quartile", "points", "points_on_first_pitch", "happy_path")


def _stream_job(spark, tables_dir, start, name):
    from callscope.streaming.jobs import run_to_end
    return run_to_end(start, spark, tables_dir, fresh_workspace(spark, name))


def view_flags_stream(spark, tables_dir) -> DataFrame:
    from callscope.streaming.jobs import view_flags_stream as start
    return _stream_job(spark, tables_dir, start, "view_flags_stream").select(
        "call_id", *K.VIEW_MODULES)


def pitch_lists_stream(spark, tables_dir) -> DataFrame:
    from callscope.streaming.jobs import pitch_lists_stream as start
    return _stream_job(spark, tables_dir, start, "pitch_lists_stream").select(
        "call_id", "call_date", *K.PITCH_LIST_COLUMNS, "has_payless_pitch")


def sales_stream_upsert(spark, tables_dir) -> DataFrame:
    from callscope.streaming.jobs import sales_stream as start
    return _stream_job(spark, tables_dir, start, "sales_stream").select("call_id", "points", "gcv")


def rank_outputs_stream_latest(spark, tables_dir) -> DataFrame:
    from callscope.streaming.jobs import rank_outputs_stream as start
    out = _stream_job(spark, tables_dir, start, "rank_outputs_stream")
    cols = [c for c in K.parsed_rankings(latest_rank_output(spark, tables_dir)).columns]
    return out.select(*cols)


def adhoc_metric_sql(spark, tables_dir, question: str | None = None,
                     fs: FilterSet = FilterSet(), report_date=None) -> DataFrame:
    """Answer a parameterised SQL question over the call-table scopes."""
    from callscope.operators.adhoc import CENTER_WTD_QUESTION, ask
    return ask(call_table(spark, tables_dir), question or CENTER_WTD_QUESTION, fs, report_date)


def pitch_count_outcomes(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Conversion and value by the number of clean pitches on a call."""
    from callscope.operators.pitching import pitch_count_outcomes as report
    return report(call_table(spark, tables_dir), date_from, date_to)


def recommendation_hit_position(spark, tables_dir) -> DataFrame:
    """Best recommendation slot pitched on each call and the pitch position that hit it."""
    from callscope.operators.pitching import recommendation_hit_position as report
    return report(call_table(spark, tables_dir))


def tier_mix_by_agent_tier(spark, tables_dir, grain: str = "week", date_from=None,
                           date_to=None) -> DataFrame:
    """First-pitch tier shares per agent tier and period."""
    from callscope.operators.pitching import tier_mix_by_agent_tier as report
    return report(call_table(spark, tables_dir), grain, date_from, date_to)


def objection_reason_mix(spark, tables_dir, grain: str = "week", date_from=None,
                         date_to=None) -> DataFrame:
    """Objection reason shares among non-converting target calls per period."""
    from callscope.operators.pitching import objection_reason_mix as report
    return report(call_table(spark, tables_dir), grain, date_from, date_to)


def sale_type_by_marketing_bucket(spark, tables_dir, grain: str = "week", date_from=None,
                                  date_to=None) -> DataFrame:
    """Sold-tier shares per marketing bucket and period."""
    from callscope.operators.pitching import sale_type_by_marketing_bucket as report
    return report(call_table(spark, tables_dir), grain, date_from, date_to)


def agent_adherence_trend(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Weekly adherence per agent against the agent's pooled four prior weeks."""
    from callscope.operators.pitching import agent_adherence_trend as report
    return report(call_table(spark, tables_dir), date_from, date_to)


def center_sale_tier_trend(spark, tables_dir, tier: str = "Diamond", date_from=None,
                           date_to=None) -> DataFrame:
    """Weekly share of a sold tier per center against the center's pooled four prior weeks."""
    from callscope.operators.pitching import center_sale_tier_trend as report
    return report(call_table(spark, tables_dir), tier, date_from, date_to)


def recommendation_coverage(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    """Pitched calls per day and model version, with the share that got usable rankings."""
    from callscope.plans.quality import recommendation_coverage as report
    return report(call_pitch_lists(spark, tables_dir, p), latest_rank_output(spark, tables_dir, p))


# --- outcomes and comparisons --------------------------------------------------------

def pitch_path_steps(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """What agents pitch next after each tier, and what ends a call."""
    return outcomes.pitch_path_steps(call_table(spark, tables_dir), date_from, date_to)


def adherence_effect(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Whether following the top recommendation pays, agent tier and plan type held equal."""
    return outcomes.adherence_effect(call_table(spark, tables_dir), date_from, date_to)


def probability_calibration(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Whether the ranking model's conversion probabilities come true."""
    return outcomes.probability_calibration(call_table(spark, tables_dir), date_from, date_to)


def pitched_vs_sold_tier(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Tier sold, or no sale, by tier of the first pitch, in the order of the tiers."""
    return outcomes.pitched_vs_sold_tier(call_table(spark, tables_dir), date_from, date_to).orderBy("position")


def agent_expected_results(spark, tables_dir, date_from=None, date_to=None) -> DataFrame:
    """Agents against what all agents get on the same kinds of calls."""
    return outcomes.agent_expected_results(call_table(spark, tables_dir), date_from, date_to)


def metric_change_drivers(spark, tables_dir, pre=None, post=None) -> DataFrame:
    """Changed mix of calls against changed results, for two metrics between two ranges."""
    ct = call_table(spark, tables_dir)
    return outcomes.metric_change_drivers(ct, *_default_pre_post(ct, pre, post))


def agent_leaderboard(spark, tables_dir, sort_by: str = "calls", ascending: bool = False,
                      date_from=None, date_to=None, display_path: str | None = None) -> DataFrame:
    """Agents with their position by a scorecard column; also writes a copy for people to read."""
    from callscope.sources.export import export_report
    board = scorecard.agent_leaderboard(agent_scorecard(spark, tables_dir, date_from, date_to),
                                        sort_by, ascending)
    export_report(board, display_path or fresh_workspace(spark, "agent_leaderboard"),
                  order=lambda rows: scorecard.display_leaderboard(rows.orderBy("position")))
    return board


def points_maturity(spark, tables_dir, max_age: int = 28) -> DataFrame:
    """How complete a week's points are by days since the call."""
    from callscope.plans.points import points_maturity as report
    return report(call_table(spark, tables_dir), source(spark, tables_dir).read("order_points"), max_age)


def plan_points_drift(spark, tables_dir, report_date=None) -> DataFrame:
    """Each plan's latest points value against the median of its sales in the four weeks before."""
    from callscope.plans.points import plan_points_drift as report
    s = source(spark, tables_dir)
    return report(s.read("plan_orders"), s.read("plan_master"), s.read("order_points"), report_date)


def catalogue_key_gaps(spark, tables_dir, p: BuildParams = BuildParams()) -> DataFrame:
    """Pitched plan keys that the catalogue doesn't have, with the closest that it has."""
    from callscope.plans.catalogue_gaps import catalogue_key_gaps as report
    s = source(spark, tables_dir)
    return report(s.read("pitch_events"), s.read("plan_master"), p)


def raw_feed_checks(spark, tables_dir, side_path: str | None = None) -> DataFrame:
    """Check all raw tables before a build and set rows without a usable call id aside."""
    from callscope.plans import feed_checks
    tables = feed_checks.open_feeds(source(spark, tables_dir))
    feed_checks.rows_without_call(tables).write.parquet(
        side_path or fresh_workspace(spark, "rows_without_call"))
    return feed_checks.raw_feed_checks(tables)


def call_attrition(spark, tables_dir, path: str | None = None,
                   p: BuildParams = BuildParams()) -> DataFrame:
    """Where pitched calls drop out, per week; each call's outcome is kept in a table at path."""
    from callscope.plans.attrition import attrition_by_week, call_outcomes
    path = path or fresh_workspace(spark, "call_outcomes")
    call_outcomes(source(spark, tables_dir), p).write.parquet(path)
    return attrition_by_week(spark.read.parquet(path))


def report_refresh(spark, tables_dir, stored: str | None = None, folder: str | None = None) -> DataFrame:
    """Compute all exported reports from a stored call table (path or published name).

    Without one, a call table is built and published first.
    """
    from callscope.operators.refresh import refresh_reports
    if stored is None:
        call_table(spark, tables_dir)
        stored = VIEW_NAME
    return refresh_reports(stored_call_table(spark, stored), folder or fresh_workspace(spark, "reports"))


def sales_reconciliation(spark, tables_dir, side_path: str | None = None) -> DataFrame:
    """Agent reports, orders and points of every sale; those that disagree are also set aside."""
    from callscope.plans.reconciliation import sales_reconciliation as report
    s = source(spark, tables_dir)
    sales = report(s.read("agent_call_report"), s.read("plan_orders"), s.read("order_points"))
    sales.where(F.col("issue").isNotNull()).write.parquet(side_path or fresh_workspace(spark, "sales_issues"))
    return sales


def call_table_compare(spark, tables_dir, old: str | None = None, new: str | None = None,
                       side_path: str | None = None, previous_end: str = "2026-06-21") -> DataFrame:
    """Compare a new stored call table with the previous one (paths or published names).

    A table that isn't given is built: the new one with the default window, the old
    one up to previous_end. Added, removed and changed calls go to a side table.
    """
    from callscope.plans import reconciliation
    p = BuildParams()
    before = stored_call_table(spark, old) if old else call_table(spark, tables_dir, replace(p, end_date=previous_end))
    after = stored_call_table(spark, new) if new else call_table(spark, tables_dir, p)
    folder = side_path or fresh_workspace(spark, "call_table_changes")
    calls = after.count()
    with shuffle_partitions(spark, max(calls, before.count()) * 2 // ROWS_PER_PARTITION + 1):
        reconciliation.table_changes(before, after).write.parquet(folder)
    return reconciliation.changes_by_column(spark.read.parquet(folder), calls)


def legacy_shards_import(spark, folder: str, base: str = "call_level_data", renamed=None,
                         path: str | None = None, side_path: str | None = None) -> DataFrame:
    """Store the call history of an earlier export's CSV shards as a call table at path.

    Unreadable rows go to a side table with the reason.
    """
    from callscope.sources.legacy import read_legacy_shards
    calls, aside = read_legacy_shards(spark, folder, base, renamed)
    aside.write.parquet(side_path or fresh_workspace(spark, "unreadable_history"))
    path = path or fresh_workspace(spark, "call_history")
    write_call_table(calls, path)
    return read_call_table(spark, path)
