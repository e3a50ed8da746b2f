"""Declared schemas of the raw input tables and of the call-level table.

Raw tables are read with these column types; a table lacking a required
column fails the run with the list of missing columns. The call-level
table has a fixed 64-column layout that every writer and reader shares.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()
_AS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs: only the columns the jobs use, with the types they are read as.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "pitch_events": _struct(
        ("call_id", _L), ("call_date", _DT), ("pitch_index", _I),
        ("product_pitched", _S), ("canonical_key", _S), ("plan_category", _S),
        ("created_at", _TS),
    ),
    "rank_outputs": _struct(
        ("correlationId", _S), ("_timeStamp", _TS), ("modelFieldName", _S),
        ("outputValueString", _S),
    ),
    "element_views": _struct(
        ("view_id", _L), ("callId", _L), ("moduleName", _S), ("event_ts", _TS),
    ),
    "agent_calls": _struct(
        ("call_id", _L), ("center_location", _S), ("agent_login", _S),
        ("call_start_ts", _TS),
    ),
    "frontend_sessions": _struct(
        ("session_id", _S), ("call_id", _L), ("session_start_date", _TS),
        ("objection_reason", _S),
    ),
    "qualification_results": _struct(
        ("qual_id", _L), ("call_id", _L), ("providerName", _S), ("response", _S),
        ("event_ts", _TS),
    ),
    "agent_call_report": _struct(
        ("call_id", _L), ("agent_name", _S), ("agent_tier", _S),
        ("order_count", _L), ("call_date", _DT),
    ),
    "order_points": _struct(
        ("call_id", _L), ("points", _S), ("submitted_ts", _TS),
    ),
    "plan_orders": _struct(
        ("order_id", _L), ("call_id", _L), ("product_id", _L), ("product_name", _S),
        ("supplier_name", _S), ("gcv_v2", _D), ("order_ts", _TS),
    ),
    "plan_master": _struct(
        ("plan_id", _L), ("plan_name", _S), ("supplier_name", _S),
        ("plan_type", _S), ("term_months", _I),
    ),
    "call_records": _struct(
        ("call_id", _L), ("call_start_ts", _TS), ("web_session_id", _S),
        ("ivr_split_name", _S), ("mover_switcher", _S), ("talk_time_minutes", _D),
    ),
}

# Columns without which a raw table cannot be used at all.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pitch_events": ("call_id", "call_date", "pitch_index", "product_pitched",
                     "canonical_key", "plan_category"),
    "rank_outputs": ("correlationId", "_timeStamp", "modelFieldName", "outputValueString"),
    "element_views": ("callId", "moduleName", "event_ts"),
    "agent_calls": ("call_id", "center_location"),
    "frontend_sessions": ("call_id", "session_start_date", "objection_reason"),
    "qualification_results": ("call_id", "providerName", "response", "event_ts"),
    "agent_call_report": ("call_id", "agent_name", "agent_tier", "order_count"),
    "order_points": ("call_id", "points"),
    "plan_orders": ("call_id", "product_id", "product_name", "gcv_v2"),
    "plan_master": ("plan_id", "plan_name", "supplier_name"),
    "call_records": ("call_id", "web_session_id", "ivr_split_name", "mover_switcher",
                     "talk_time_minutes"),
}

# Other names under which some warehouses deliver a declared column; the
# first one present is read under the declared name.
COLUMN_CANDIDATES: dict[str, dict[str, tuple[str, ...]]] = {
    "pitch_events": {"pitch_index": ("pitch_order", "turn_index", "index")},
    "plan_orders": {"supplier_name": ("partner_name", "brand_name")},
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The call-level table, in its published column order.
CALL_TABLE_SCHEMA: T.StructType = _struct(
    ("call_id", _L), ("center_location", _S), ("agent_name", _S), ("agent_tier", _S),
    ("performance_quartile", _I), ("avg_points_on_first_pitch", _D),
    ("call_date", _DT), ("order_count", _L), ("order_rate", _D), ("points", _D),
    ("points_on_first_pitch", _D), ("gcv", _D), ("gcv_on_first_pitch", _D),
    ("objection_reason", _S), ("site_serp", _S), ("marketing_bucket", _S),
    ("mover_switcher", _S), ("talk_time_minutes", _D),
    ("pitches_in_order", _AS), ("pitches_canonical_in_order", _AS),
    ("pitches_plan_category_in_order", _AS),
    ("first_pitch", _S), ("first_pitch_canonical", _S), ("first_pitch_plan_category", _S),
    ("recommended_in_order", _AS), ("recommended_canonical_in_order", _AS),
    ("recommended_plan_types_in_order", _AS), ("top_recommended_plan_type", _S),
    ("raw_prob_fixed", _D), ("raw_prob_tiered", _D), ("raw_prob_bundled", _D),
    ("raw_prob_low", _D),
    ("expected_points_fixed", _D), ("expected_points_tiered", _D),
    ("expected_points_bundled", _D), ("expected_points_low", _D),
    ("expected_points_gap_1_2", _D), ("expected_points_gap_2_3", _D),
    ("has_top_rec_pitch_view", _B), ("has_slide_recs_pitch_view", _B),
    ("has_all_plans_pitch_view", _B),
    ("pitched_top_rec_first", _B), ("pitched_slide_rec_first", _B),
    ("pitched_all_plans_first", _B),
    ("product_type_adhered", _B), ("plan_adhered", _B), ("slide_first", _B),
    ("all_plans_first", _B), ("all_plans_product_type_adhered", _B),
    ("adhered_call", _D), ("slide_call", _D), ("all_plans_call", _D),
    ("classification_bucket", _S),
    ("first_pitch_type", _S), ("pitch_types_in_order", _AS),
    ("sale_type", _S), ("sold_plan_name", _S), ("sold_partner_name", _S),
    ("first_pitch_plan_points", _D),
    ("in_frontend_target", _B), ("failed_qualification", _B),
    ("has_payless_pitch", _B), ("has_low_rec", _B), ("happy_path", _I),
)

CALL_TABLE_COLUMNS: tuple[str, ...] = tuple(f.name for f in CALL_TABLE_SCHEMA.fields)
