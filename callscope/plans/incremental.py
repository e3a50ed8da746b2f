"""Daily incremental maintenance of the stored call table.

A run covers a range of dates. The calls it recomputes are every call
with a raw row whose event date or arrival timestamp falls in the range,
or whose file was written since the previous snapshot was begun, so the
next run picks up rows that arrived late for any earlier date. (A raw table
whose files are all rewritten therefore has all its calls recomputed.)
Those calls are rebuilt from all their raw rows, then merged into the
stored table by call_id:

* rows of affected calls are dropped from the stored table,
* the other rows get the current points of the plan they pitched first,
  which any later sale can change, and the tiers that follow from them,
* recomputed calls are inserted (a call that no longer qualifies is simply
  not re-inserted, i.e. deleted),
* agent averages and quartiles, which depend on every call of an agent,
  are recomputed over the merged table.

The result is written as a new snapshot folder (partitioned by call_date)
next to the previous ones; readers take the latest complete snapshot.
Every step is a deterministic function of the raw tables and the current
snapshot, so a run repeated, or stopped and restarted, gives the same
table, and a stopped run never damages the current snapshot. Older
snapshots are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.dates import as_date, in_range
from callscope.params import BuildParams
from callscope.plans import components as K
from callscope.plans.call_level import (
    add_agent_quartiles,
    assemble,
    bounded_broadcast,
    refresh_plan_points,
)
from callscope.plans.store import read_call_table, write_call_table
from callscope.session import checkpoint_dir, shuffle_partitions
from callscope.sources.tables import TableSource

# Per raw table: (call id column, date / timestamp columns that place a row in a run).
ARRIVAL_COLUMNS = {
    "pitch_events": ("call_id", ("call_date", "created_at")),
    "rank_outputs": ("correlationId", ("_timeStamp",)),
    "element_views": ("callId", ("event_ts",)),
    "agent_calls": ("call_id", ("call_start_ts",)),
    "frontend_sessions": ("call_id", ("session_start_date",)),
    "qualification_results": ("call_id", ("event_ts",)),
    "agent_call_report": ("call_id", ("call_date",)),
    "order_points": ("call_id", ("submitted_ts",)),
    "plan_orders": ("call_id", ("order_ts",)),
    "call_records": ("call_id", ("call_start_ts",)),
}


def touched_calls(src: TableSource, lo, hi, since=None) -> DataFrame:
    """Distinct call ids with a raw row dated or arriving in [lo, hi], or in a file written
    at or after ``since``."""
    parts = []
    for name, (id_col, date_cols) in ARRIVAL_COLUMNS.items():
        cond = F.lit(False)
        for c in date_cols:
            cond = cond | F.coalesce(in_range(c, lo, hi), F.lit(False))
        found = [src.read(name).where(cond)]
        if since is not None:
            found.append(src.arrived_since(name, since))
        for df in found:
            ids = df.select(F.col(id_col).cast("string").try_cast("bigint").alias("call_id"))
            parts.append(ids.where(F.col("call_id").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _only(df: DataFrame, ids: DataFrame, id_col: str = "call_id") -> DataFrame:
    if id_col == "call_id":
        return df.join(ids, "call_id", "left_semi")
    key = F.col(id_col).cast("string").try_cast("bigint")
    return df.join(ids.withColumnRenamed("call_id", "_id"), key == F.col("_id"), "left_semi")


def rebuild_calls(src: TableSource, ids: DataFrame, plan_points: DataFrame,
                  p: BuildParams) -> DataFrame:
    """Call-table rows (without quartiles) for the given call ids, from all their raw rows."""
    raw = {n: _only(src.read(n), ids, ARRIVAL_COLUMNS[n][0]) for n in ARRIVAL_COLUMNS}
    agent_calls = raw["agent_calls"]
    pitch_lists = K.call_pitch_lists(raw["pitch_events"], p)
    rankings = K.parsed_rankings(K.latest_rank_output(raw["rank_outputs"], p))
    return assemble(
        pitch_lists, rankings,
        failed_ids=K.failed_qualification_ids(raw["qualification_results"], p),
        views=K.view_flags(raw["element_views"], p),
        agents=K.agent_call_attributes(raw["agent_call_report"], agent_calls, p),
        points_gcv=K.call_points_gcv(raw["order_points"], raw["plan_orders"]),
        objections=K.latest_objection(raw["frontend_sessions"], agent_calls, p),
        plan_points=plan_points,
        attributes=K.call_attributes(raw["call_records"]),
        sales=K.sold_product(raw["plan_orders"], raw["order_points"]),
        p=p, materialize=True,
    )


# A snapshot's number is the time its run began, in milliseconds since 1970.
SNAPSHOT = "snapshot="

# How far the clocks of the driver and of the raw tables' storage may differ.
CLOCK_MARGIN = _dt.timedelta(minutes=10)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm, root


def _snapshots(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """(all snapshot numbers, numbers of complete snapshots) under ``path``."""
    fs, jvm, root = _fs(spark, path)
    if not fs.exists(root):
        return [], []
    every, complete = [], []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT):
            n = int(name[len(SNAPSHOT):])
            every.append(n)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                complete.append(n)
    return sorted(every), sorted(complete)


def snapshot_path(path: str, n: int) -> str:
    return f"{path.rstrip('/')}/{SNAPSHOT}{n:06d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete snapshot of the stored call table (None before the first run)."""
    _, complete = _snapshots(spark, path)
    if not complete:
        return None
    return read_call_table(spark, snapshot_path(path, complete[-1]))


def merge_run(spark: SparkSession, src: TableSource, path: str, lo=None, hi=None,
              p: BuildParams = BuildParams(), run_date=None,
              clock_margin: _dt.timedelta = CLOCK_MARGIN) -> str:
    """One incremental run over [lo, hi] (default: the day before ``run_date``).

    Writes the merged table as a new snapshot and returns its folder. A
    snapshot only counts once Spark's committer has marked it complete, so
    a run stopped midway leaves the previous snapshot current, and the
    rerun writes a fresh one.
    """
    if lo is None or hi is None:
        day = as_date(run_date) if run_date is not None else _dt.date.today()
        lo = hi = day - _dt.timedelta(days=1)
    checkpoint_dir(spark)
    every, complete = _snapshots(spark, path)
    begun = max([int(_time.time() * 1000), *(n + 1 for n in every[-1:])])
    since = None
    if complete:
        since = _dt.datetime.fromtimestamp(complete[-1] / 1000, _dt.timezone.utc) - clock_margin
    src = src.relisted()
    with shuffle_partitions(spark, src.partitions()):
        ids = touched_calls(src, lo, hi, since).checkpoint(eager=True)
        plan_points = bounded_broadcast(K.plan_points_lookup(
            src.read("plan_orders"), src.read("plan_master"), src.read("order_points")).checkpoint())
        fresh = rebuild_calls(src, ids, plan_points, p).checkpoint()
        if complete:
            stored = read_call_table(spark, snapshot_path(path, complete[-1]))
            kept = stored.drop("performance_quartile", "avg_points_on_first_pitch").join(
                ids, "call_id", "left_anti")
            base = refresh_plan_points(kept, plan_points, p).unionByName(fresh)
        else:
            base = fresh
        merged = add_agent_quartiles(base, check_size=True)
        target = snapshot_path(path, begun)
        write_call_table(merged, target, replace_dates_only=False)
    return target


def run_range(spark: SparkSession, src: TableSource, path: str, start, end, step_days: int,
              p: BuildParams = BuildParams()) -> None:
    """Consecutive runs of ``step_days`` days covering [start, end]."""
    lo, end = as_date(start), as_date(end)
    while lo <= end:
        hi = min(lo + _dt.timedelta(days=step_days - 1), end)
        merge_run(spark, src, path, lo, hi, p)
        lo = hi + _dt.timedelta(days=1)
