"""The call-level table: one row per pitched, recommended call of the window.

``build_call_table`` composes the components into the 64-column table.
Every component is keyed by ``call_id``; Spark hash-partitions each input
once on that key and keeps the partitioning through the chain of joins.
The two lookups keyed otherwise (plan key, agent name) are bounded by the
plan catalogue and by the number of agents; their row counts are checked
and, under a fixed bound, they are broadcast, so the call rows are never
reshuffled by those skewed keys.

The agent quartiles are computed over the call rows themselves. To avoid
running the whole lineage twice, the agent-less table is materialised
first (reliable checkpoint in the session's checkpoint folder) when
``materialize`` is set. The calls are then also materialised between the
joins, since all joins in one stage would hold a task's memory together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import classify as C
from callscope.params import BuildParams
from callscope.plans import components as K
from callscope.session import checkpoint_dir
from callscope.sources.schemas import CALL_TABLE_COLUMNS, CALL_TABLE_SCHEMA
from callscope.sources.tables import TableSource

# Lookups with at most this many rows are broadcast to every task; larger
# ones are joined by shuffling both sides (adaptive execution may still
# broadcast them from their measured size).
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, bound_from: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast when its row count (or that of the table
    that bounds it) is at most BROADCAST_MAX_ROWS; otherwise unchanged."""
    rows = (bound_from if bound_from is not None else small).count()
    return F.broadcast(small) if rows <= BROADCAST_MAX_ROWS else small


def agent_quartiles(calls: DataFrame) -> DataFrame:
    """Average first-pitch points per agent and its performance quartile (1 = best).

    The window has no partition key, but its input is one row per agent,
    which is small and bounded by the workforce, not by the call volume.
    """
    agents = calls.where(F.col("agent_name").isNotNull()).groupBy("agent_name").agg(
        F.avg("points_on_first_pitch").alias("avg_points_on_first_pitch"))
    w = Window.orderBy(F.col("avg_points_on_first_pitch").desc_nulls_last(),
                       F.col("agent_name").asc())
    return agents.withColumn("performance_quartile", F.ntile(4).over(w))


def assemble(pitch_lists: DataFrame, rankings: DataFrame, *, failed_ids: DataFrame,
             views: DataFrame, agents: DataFrame, points_gcv: DataFrame,
             objections: DataFrame, plan_points: DataFrame, attributes: DataFrame,
             sales: DataFrame, p: BuildParams = BuildParams(),
             materialize: bool = False) -> DataFrame:
    """Join the per-call components and derive the classification columns.

    ``objections`` has one row per call with a qualifying front-end session
    (window and target center), so it also gives in_frontend_target.
    Returns every call-table column except the agent quartile pair. With
    ``materialize`` a few joins at a time are run and checkpointed.
    """
    def held(joined: DataFrame) -> DataFrame:
        return joined.checkpoint(eager=True) if materialize else joined

    calls = pitch_lists.where(F.size("pitches_in_order") > 0).join(
        rankings.where(F.size("recommended_in_order") > 0), "call_id", "inner")
    calls = held(calls)
    calls = K.flag_join(calls, failed_ids, "failed_qualification")
    target = objections.withColumn("in_frontend_target", F.lit(True))
    calls = held(
        calls.join(target, "call_id", "left")
        .withColumn("in_frontend_target", F.coalesce("in_frontend_target", F.lit(False)))
        .join(views, "call_id", "left")
    )
    calls = held(calls.join(agents, "call_id", "left").join(points_gcv, "call_id", "left"))
    calls = (
        calls.join(attributes, "call_id", "left")
        .join(sales, "call_id", "left")
        .join(plan_points, F.col("first_pitch_canonical") == F.col("plan_canonical_key"), "left")
        .drop("plan_canonical_key")
    )
    calls = calls.withColumns({
        "points": F.coalesce("points", F.lit(0.0)),
        "gcv": F.coalesce("gcv", F.lit(0.0)),
        **{n: F.coalesce(n, F.lit(False)) for n in K.VIEW_MODULES},
    })
    calls = calls.withColumns(C.first_pitch_tier_columns(p.silver_threshold))
    calls = calls.withColumns(C.adherence_columns())
    calls = calls.withColumns({
        "pitch_types_in_order": C.pitch_types_column(p.silver_threshold),
        "sale_type": C.sale_type_column(p.silver_threshold),
        "has_low_rec": C.has_low_rec_column(),
        **C.first_pitch_value_columns(),
    })
    calls = calls.withColumn("happy_path", C.happy_path_column())
    return calls.select(*[c for c in CALL_TABLE_COLUMNS
                          if c not in ("performance_quartile", "avg_points_on_first_pitch")])


def refresh_plan_points(calls: DataFrame, plan_points: DataFrame,
                        p: BuildParams = BuildParams()) -> DataFrame:
    """Call-table rows with the current points of their first pitched plan, and the tiers
    that follow from them. A plan's points come from its latest sale, so a new sale changes
    them for every call that pitched the plan."""
    calls = calls.drop("first_pitch_plan_points").join(
        plan_points, F.col("first_pitch_canonical") == F.col("plan_canonical_key"), "left",
    ).drop("plan_canonical_key")
    return calls.withColumns({
        "first_pitch_type": C.first_pitch_tier_columns(p.silver_threshold)["first_pitch_type"],
        "pitch_types_in_order": C.pitch_types_column(p.silver_threshold),
    })


def add_agent_quartiles(calls: DataFrame, check_size: bool = False) -> DataFrame:
    """Attach each call's agent average and quartile; the final column layout.

    The agent table has one row per agent. With ``check_size`` (for a
    materialised input) its row count is checked and a small table is
    broadcast, so the calls are not shuffled by agent name, whose values
    are skewed (a shared queue account takes many calls).
    """
    q = agent_quartiles(calls)
    if check_size:
        q = bounded_broadcast(q)
    out = calls.join(q, "agent_name", "left")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in CALL_TABLE_SCHEMA.fields])


def build_call_table(src: TableSource, p: BuildParams = BuildParams(),
                     materialize: bool = False) -> DataFrame:
    """The 64-column call-level table for the window in ``p``."""
    if materialize:
        checkpoint_dir(src.spark)
    pitch_events = src.read("pitch_events")
    agent_calls = src.read("agent_calls")
    order_points = src.read("order_points")
    plan_orders = src.read("plan_orders")

    pitch_lists = K.call_pitch_lists(pitch_events, p)
    rankings = K.parsed_rankings(K.latest_rank_output(src.read("rank_outputs"), p))
    plan_master = src.read("plan_master")
    # one row per plan key at most, so the catalogue's size bounds the lookup
    lookup = bounded_broadcast(K.plan_points_lookup(plan_orders, plan_master, order_points),
                               bound_from=plan_master)
    base = assemble(
        pitch_lists, rankings,
        failed_ids=K.failed_qualification_ids(src.read("qualification_results"), p),
        views=K.view_flags(src.read("element_views"), p),
        agents=K.agent_call_attributes(src.read("agent_call_report"), agent_calls, p),
        points_gcv=K.call_points_gcv(order_points, plan_orders),
        objections=K.latest_objection(src.read("frontend_sessions"), agent_calls, p),
        plan_points=lookup,
        attributes=K.call_attributes(src.read("call_records")),
        sales=K.sold_product(plan_orders, order_points),
        p=p, materialize=materialize,
    )
    if materialize:
        base = base.checkpoint(eager=True)
    return add_agent_quartiles(base, check_size=materialize)
