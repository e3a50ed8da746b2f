"""Parsing of the recommendation-ranking payload (JSON text) with from_json.

Payload shape::

    {"data": [{"product_category_1": {"product_category": str,
                                      "product_1": {"product_name": str},
                                      "product_2": {"product_name": str}},
               ... "product_category_4": {...},
               "raw_probabilities": {key: number | numeric text | null},
               "points_weights": {key: number}}],
     "model_version": str}

Parsing is JVM-side and permissive: a malformed payload gives nulls, and a
wrong-typed member nulls only itself. The first entry of ``data`` is taken
as raw JSON text and parsed on its own, so that odd later entries cannot
spoil it. Probability and weight maps are read as text maps so that quoted
numbers parse too and key order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.text import plan_type_family, standard_plan_type, to_number

# Strict JSON: no single-quoted strings (the parser allows them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_NAME = T.StructType([T.StructField("product_name", T.StringType())])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("product_category", T.StringType()),
    T.StructField("product_1", _NAME),
    T.StructField("product_2", _NAME),
])
ROOT_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])
ENTRY_SCHEMA = T.StructType(
    [T.StructField(f"product_category_{i}", CATEGORY_SCHEMA) for i in (1, 2, 3, 4)]
    + [
        T.StructField("raw_probabilities", T.MapType(T.StringType(), T.StringType())),
        T.StructField("points_weights", T.MapType(T.StringType(), T.StringType())),
    ]
)
_ANY_ARRAY = T.ArrayType(T.StringType())
_LAST = "end of payload"

SCORE_TYPES = ("fixed", "tiered", "bundled", "low")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_json_value(payload) -> Column:
    """True when the text is exactly one complete JSON value (any kind).

    The text is parsed as the first of two members of an array. Text after the
    value adds members, breaks the array or closes it before the second one.
    """
    array = F.from_json(F.concat(F.lit("["), _c(payload), F.lit(f',"{_LAST}"]')), _ANY_ARRAY, JSON_OPTIONS)
    return F.coalesce((F.size(array) == 2) & (F.get(array, 1) == _LAST), F.lit(False))


def _starts_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def data_items(payload) -> Column:
    """The ``data`` array of a JSON object payload, each element as raw JSON text."""
    return F.from_json(_c(payload), ROOT_SCHEMA, JSON_OPTIONS)["data"]


def payload_problem(payload) -> Column:
    """Why a ranking payload cannot yield a recommendation entry, or null if it can.

    'missing' (null or blank), 'not_json', 'no_data' (not an object, or data
    absent / not an array / empty), 'bad_entry' (first element null or not
    an object).
    """
    p = _c(payload)
    items = data_items(p)
    first = F.get(items, 0)
    return (
        F.when(p.isNull() | p.rlike(r"^(?U)\s*$"), F.lit("missing"))
        .when(~is_json_value(p), F.lit("not_json"))
        .when(~_starts_object(p) | items.isNull() | (F.size(items) == 0), F.lit("no_data"))
        .when(first.isNull() | ~_starts_object(first), F.lit("bad_entry"))
    )


def with_entry(df, payload: str = "payload", name: str = "_entry"):
    """``df`` plus the parsed first entry of its payload column.

    The parsed entry is the row of a generator: filters on what is derived
    from it are not pushed below a generator, so each payload is parsed once.
    """
    staged = df.withColumns({
        "_valid": is_json_value(payload),
        "_first": F.get(data_items(payload), 0),
    })
    ok = F.col("_valid") & _starts_object(F.col("_first"))
    entry = F.when(ok, F.from_json("_first", ENTRY_SCHEMA, JSON_OPTIONS)).alias(name)
    return staged.select(*df.columns, F.inline(F.array(F.struct(entry))))


def recommendation_columns(entry) -> list[Column]:
    """Recommended names, canonical keys, standardised types and top type.

    Names in order: category 1 products 1 and 2, category 2 product 1,
    category 3 product 1; null or empty names are dropped. Types are the
    categories of the kept names with nulls dropped (the list may be shorter).
    """
    e = _c(entry)
    slots = [(1, "product_1"), (1, "product_2"), (2, "product_1"), (3, "product_1")]
    pairs = F.array(*[
        F.struct(
            e[f"product_category_{i}"][p]["product_name"].alias("name"),
            e[f"product_category_{i}"]["product_category"].alias("category"),
        )
        for i, p in slots
    ])
    kept = F.filter(pairs, lambda x: x["name"].isNotNull() & (x["name"] != F.lit("")))
    names = F.coalesce(F.transform(kept, lambda x: x["name"]), F.array().cast("array<string>"))
    types = F.coalesce(
        F.transform(
            F.filter(F.transform(kept, lambda x: x["category"]), lambda t: t.isNotNull()),
            lambda t: standard_plan_type(t),
        ),
        F.array().cast("array<string>"),
    )
    canon = F.transform(names, lambda x: F.regexp_replace(F.lower(F.trim(x)), r"[\s\-]+", ""))
    top = standard_plan_type(e["product_category_1"]["product_category"])
    return [
        names.alias("recommended_in_order"),
        canon.alias("recommended_canonical_in_order"),
        types.alias("recommended_plan_types_in_order"),
        top.alias("top_recommended_plan_type"),
    ]


def _last_values(m: Column) -> dict[str, Column]:
    """Per plan type, the number under the map's last key of that type; the keys are read once."""
    kinds = F.reverse(F.transform(F.transform(F.map_keys(m), lambda k: F.lower(F.trim(k))), plan_type_family))
    values = F.reverse(F.map_values(m))
    return {t: to_number(F.get(values, (F.array_position(kinds, t) - 1).cast("int"))) for t in SCORE_TYPES}


def score_columns(entry) -> list[Column]:
    """Probabilities, expected points per plan type and the top-score gaps."""
    e = _c(entry)
    probs, weights = _last_values(e["raw_probabilities"]), _last_values(e["points_weights"])
    expected = {t: probs[t] * weights[t] for t in SCORE_TYPES}
    ranked = F.sort_array(
        F.filter(F.array(*[expected[t] for t in SCORE_TYPES]), lambda x: x.isNotNull()),
        asc=False,
    )
    return (
        [probs[t].alias(f"raw_prob_{t}") for t in SCORE_TYPES]
        + [expected[t].alias(f"expected_points_{t}") for t in SCORE_TYPES]
        + [
            (F.get(ranked, 0) - F.get(ranked, 1)).alias("expected_points_gap_1_2"),
            (F.get(ranked, 1) - F.get(ranked, 2)).alias("expected_points_gap_2_3"),
        ]
    )
