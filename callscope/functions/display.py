"""Display helpers: number labels and list text written by older exports.

Numbers stay numeric in every report; these turn them into labels only at
the very end (for an export meant for people), and read list columns that
an older text export printed as Python-style lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # shown for a missing value


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pct_label(x, decimals: int = 1) -> Column:
    """'12.3%' (missing -> em dash)."""
    c = _c(x)
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.format_string(f"%.{decimals}f%%", c))


def money_label(x, decimals: int = 2) -> Column:
    """'$1,234.50' (missing -> em dash)."""
    c = _c(x)
    return F.when(c.isNull(), F.lit(DASH)).otherwise(
        F.concat(F.lit("$"), F.format_number(c, decimals)))


def number_label(x, decimals: int = 2) -> Column:
    """'1234.50' (missing -> em dash)."""
    c = _c(x)
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.format_string(f"%.{decimals}f", c))


# Tokens that stand for an empty list element in printed lists.
EMPTY_TOKENS = ("none", "nan", "null", "")


def parse_list_text(x) -> Column:
    """Elements of a list printed as text, e.g. "['a', 'b']" or "[a, b]".

    Quoted items keep their inner text; bare items are trimmed; None, nan,
    null and empty items are dropped. A JSON array parses the same way.
    """
    s = F.regexp_replace(F.trim(_c(x)), r"^\[|\]$", "")
    items = F.regexp_extract_all(s, F.lit(r"""'([^']*)'|"([^"]*)"|([^,'"]+)"""), 0)
    cleaned = F.transform(items, lambda t: F.regexp_replace(F.trim(t), r"""^['"]|['"]$""", ""))
    return F.filter(cleaned, lambda t: ~F.lower(F.trim(t)).isin(*EMPTY_TOKENS))


def plan_types_from_text(x) -> Column:
    """The words Fixed, Tiered or Bundled found in list text, in order (others vanish)."""
    return F.regexp_extract_all(_c(x), F.lit(r"\b(Fixed|Tiered|Bundled)\b"), 1)
