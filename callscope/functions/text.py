"""Text normalisation rules as Spark column expressions.

All rules are built from JVM-side string functions so they stay inside
whole-stage code generation; none needs a Python UDF.

Whitespace in the regular expressions below is Java's ``\\s``: space, tab,
CR, LF, FF and VT only. Other Unicode spaces (such as U+00A0) are not
whitespace for these rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def canonical_key(x) -> Column:
    """Lower-case, trim outer spaces, then remove every hyphen and whitespace."""
    return F.regexp_replace(F.lower(F.trim(_c(x))), r"[\s\-]+", "")


def plan_canonical_key(supplier, plan) -> Column:
    """Canonical supplier-plus-plan key; a null supplier contributes nothing."""
    return canonical_key(F.concat_ws("", _c(supplier), _c(plan)))


def noterm(x) -> Column:
    """Plan name without term, as used to match sold plans to recommendations.

    lower + trim; keep only a-z, 0-9 and whitespace; collapse whitespace runs
    to one space; then drop a trailing ' prepay', then ' plan', then ' <digits>'.
    No final trim.
    """
    s = F.regexp_replace(F.lower(F.trim(_c(x))), r"[^a-z0-9\s]", "")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.regexp_replace(s, r"\s+prepay$", "")
    s = F.regexp_replace(s, r"\s+plan$", "")
    return F.regexp_replace(s, r"\s+\d+$", "")


def is_unknown_key(x) -> Column:
    """A pitch key that carries no product: null, or 'unknown' in any case/padding."""
    c = _c(x)
    return c.isNull() | (F.lower(F.trim(c)) == F.lit("unknown"))


# Plan-type families recognised by substring, checked in this order.
PLAN_TYPE_RULES = (("fixed", "Fixed"), ("tier", "Tiered"), ("bund", "Bundled"), ("low", "Low"))


def standard_plan_type(x) -> Column:
    """Standardised plan type of a raw category.

    null stays null; lower/trimmed text containing fixed / tier / bund / low
    gives Fixed / Tiered / Bundled / Low (first match wins); anything else
    gives its first whitespace-separated word, capitalised.
    """
    c = _c(x)
    s = F.lower(F.trim(c))
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for needle, label in PLAN_TYPE_RULES:
        out = out.when(s.contains(needle), F.lit(label))
    return out.otherwise(F.initcap(F.get(F.split(s, r"\s+"), 0)))


def plan_type_family(s: Column) -> Column:
    """Plan-type family ('fixed', 'tiered', 'bundled', 'low') of lower-cased text, or null."""
    (needle, label), *others = PLAN_TYPE_RULES
    out = F.when(s.contains(needle), F.lit(label.lower()))
    for needle, label in others:
        out = out.when(s.contains(needle), F.lit(label.lower()))
    return out


# Plan types shown in confusion matrices, checked in this order.
MATRIX_TYPES = ("Fixed", "Tiered", "Bundled")


def whole_word_plan_type(x) -> Column:
    """'Fixed', 'Tiered' or 'Bundled' when the trimmed text holds that whole word
    (any case), checked in that order; otherwise null."""
    s = F.trim(_c(x))
    out = None
    for label in MATRIX_TYPES:
        cond = s.rlike(rf"(?i)\b{label}\b")
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


# Text that stands for a missing label in sale-mix reports.
MISSING_LABELS = ("", "none", "nan", "null")


def clean_label(x, max_len: int = 100) -> Column:
    """Trimmed label; null/empty/none/nan/null (any case) become '(Unknown)'; cut to max_len."""
    s = F.trim(_c(x))
    missing = s.isNull() | F.lower(s).isin(*MISSING_LABELS)
    return F.substring(F.when(missing, F.lit("(Unknown)")).otherwise(s), 1, max_len)


def to_number(x) -> Column:
    """Text read as a decimal number after trimming outer spaces; all else, also nan and 12d, gives null."""
    text = F.trim(_c(x).cast("string"))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
