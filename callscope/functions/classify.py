"""Rule-based classification of calls as column expressions.

These rules work on a frame that already carries a call's pitch lists,
recommendation lists, view flags, order facts and sold product. They are
pure column expressions (no joins), so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.text import noterm

TIERS = ("Diamond", "Gold", "Silver", "Bronze")
BUCKETS = ("Adherence", "Slide", "All Plans", "Unclassified")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rec_key(k: int, keys="recommended_canonical_in_order") -> Column:
    """Recommendation key in slot k (1-based); null when absent or empty."""
    v = F.get(_c(keys), k - 1)
    return F.when(v != F.lit(""), v)


def _hit(pitch: Column, rec: Column) -> Column:
    """The recommendation key occurs in the pitch key (never null)."""
    return F.coalesce(pitch.isNotNull() & rec.isNotNull() & (F.instr(pitch, rec) > 0), F.lit(False))


def _tier(pitch: Column, recs: list[Column], points: Column, silver: float) -> Column:
    return (
        F.when(pitch.isNull(), F.lit(None).cast("string"))
        .when(_hit(pitch, recs[0]), F.lit("Diamond"))
        .when(_hit(pitch, recs[1]) | _hit(pitch, recs[2]) | _hit(pitch, recs[3]), F.lit("Gold"))
        .when(F.coalesce(points >= F.lit(silver), F.lit(False)), F.lit("Silver"))
        .otherwise(F.lit("Bronze"))
    )


def first_pitch_tier_columns(silver: float = 25.0) -> dict[str, Column]:
    """Which slot the first clean pitch matched, its tier and the type match."""
    f = F.col("first_pitch_canonical")
    recs = [rec_key(k) for k in (1, 2, 3, 4)]
    hits = [_hit(f, r) for r in recs]
    any_slide = hits[1] | hits[2] | hits[3]
    return {
        "pitched_top_rec_first": hits[0],
        "pitched_slide_rec_first": f.isNotNull() & recs[0].isNotNull() & ~hits[0] & any_slide,
        "pitched_all_plans_first": f.isNotNull() & ~(hits[0] | any_slide),
        "first_pitch_type": _tier(f, recs, F.col("first_pitch_plan_points"), silver),
        "product_type_adhered": F.coalesce(
            F.col("first_pitch_plan_category") == F.col("top_recommended_plan_type"), F.lit(False)),
    }


def pitch_types_column(silver: float = 25.0) -> Column:
    """Tier of every clean pitch; the first pitch's plan points decide Silver for all."""
    recs = [rec_key(k) for k in (1, 2, 3, 4)]
    return F.transform(
        F.col("pitches_canonical_in_order"),
        lambda k: _tier(k, recs, F.col("first_pitch_plan_points"), silver),
    )


def _flag(b: Column) -> Column:
    return F.when(F.coalesce(b, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def bucket_of(adhered: Column, slide: Column, all_plans: Column) -> Column:
    return (F.when(adhered == 1.0, F.lit("Adherence"))
            .when(slide == 1.0, F.lit("Slide"))
            .when(all_plans == 1.0, F.lit("All Plans"))
            .otherwise(F.lit("Unclassified")))


def adherence_columns() -> dict[str, Column]:
    """Adherence, slide and all-plans calls from first pitch and screen views.

    Expects the pitched_* flags and the three view flags (null = not shown).
    """
    adhered = _flag(F.col("pitched_top_rec_first") & F.col("has_top_rec_pitch_view"))
    slide = _flag(F.col("pitched_slide_rec_first") & F.col("has_slide_recs_pitch_view"))
    all_plans = _flag(F.col("has_all_plans_pitch_view") & (adhered == 0.0) & (slide == 0.0))
    return {
        "adhered_call": adhered,
        "slide_call": slide,
        "all_plans_call": all_plans,
        "plan_adhered": adhered == 1.0,
        "slide_first": F.col("pitched_slide_rec_first"),
        "all_plans_first": F.col("pitched_all_plans_first"),
        "all_plans_product_type_adhered": all_plans == 1.0,
        "classification_bucket": bucket_of(adhered, slide, all_plans),
    }


def sold(order_count="order_count") -> Column:
    """The call wrote at least one order (null counts as no)."""
    return F.coalesce(_c(order_count) > 0, F.lit(False))


def sale_type_column(silver: float = 25.0) -> Column:
    """Tier of the plan sold, by exact match of its no-term name to recommendation names."""
    s = F.col("sold_product_canon_noterm")
    recs = [noterm(F.get(F.col("recommended_in_order"), k)) for k in range(4)]

    def eq(r):
        return F.coalesce(s == r, F.lit(False))

    no_sale = F.col("order_count").isNull() | (F.col("order_count") == 0) | s.isNull()
    return (
        F.when(no_sale, F.lit(None).cast("string"))
        .when(eq(recs[0]), F.lit("Diamond"))
        .when(eq(recs[1]) | eq(recs[2]) | eq(recs[3]), F.lit("Gold"))
        .when(F.coalesce(F.col("sold_product_points") >= F.lit(silver), F.lit(False)),
              F.lit("Silver"))
        .otherwise(F.lit("Bronze"))
    )


def has_low_rec_column() -> Column:
    return F.coalesce(
        F.exists("recommended_plan_types_in_order",
                 lambda t: F.lower(F.trim(t)) == F.lit("low")),
        F.lit(False))


def happy_path_column() -> Column:
    """1 when the call is in the target population and passes every exclusion."""
    ok = (F.col("in_frontend_target") & ~F.col("failed_qualification")
          & ~F.col("has_payless_pitch") & ~F.col("has_low_rec"))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def first_pitch_value_columns() -> dict[str, Column]:
    """Points and value credited to the first pitch of single-pitch selling calls."""
    credited = sold() & (F.size("pitches_in_order") == 1)
    return {
        "points_on_first_pitch": F.when(credited, F.col("points")).otherwise(F.lit(0.0)),
        "gcv_on_first_pitch": F.when(credited, F.col("gcv")).otherwise(F.lit(0.0)),
    }


def sale_adherence_columns() -> dict[str, Column]:
    """Adherence judged on the plan sold instead of the first pitch."""
    is_sold = sold()
    top = F.coalesce(F.col("has_top_rec_pitch_view"), F.lit(False))
    slide_v = F.coalesce(F.col("has_slide_recs_pitch_view"), F.lit(False))
    all_v = F.coalesce(F.col("has_all_plans_pitch_view"), F.lit(False))
    adhered = _flag(is_sold & (F.col("sale_type") == "Diamond") & top)
    slide = _flag(is_sold & (F.col("sale_type") == "Gold") & slide_v)
    all_plans = _flag(all_v & (adhered == 0.0) & (slide == 0.0))
    return {
        "sale_adhered_call": adhered,
        "sale_slide_call": slide,
        "sale_all_plans_call": all_plans,
        "sale_classification_bucket": bucket_of(adhered, slide, all_plans),
        "agent_tier_display": F.when(is_sold & F.col("sale_type").isin(*TIERS), F.col("sale_type")),
    }
