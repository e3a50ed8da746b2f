"""Calendar rules: windows, periods and week labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_date(value) -> _dt.date | None:
    """ISO text, date or datetime as a date (None stays None)."""
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value)[:10])


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def in_range(x, lo=None, hi=None) -> Column:
    """Inclusive calendar-date test; a missing bound is open.

    Written as a plain comparison on the date so the optimizer can turn it
    into a range filter on the stored column and push it into the scan.
    """
    d = F.to_date(_c(x))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (d >= date_lit(lo))
    if hi is not None:
        cond = cond & (d <= date_lit(hi))
    return cond


def sorted_range(a, b) -> tuple[_dt.date, _dt.date]:
    """A (start, end) pair read in calendar order, even when given reversed."""
    a, b = as_date(a), as_date(b)
    return (a, b) if a <= b else (b, a)


def week_start(x) -> Column:
    """Monday on or before the date."""
    return F.to_date(F.date_trunc("week", _c(x)))


def period_start(x, grain: str = "day") -> Column:
    """First day of the day, Monday-start week or month containing the date."""
    if grain == "day":
        return F.to_date(_c(x))
    if grain == "week":
        return week_start(x)
    if grain == "month":
        return F.trunc(F.to_date(_c(x)), "month")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def week_ending_monday(x) -> Column:
    """The Monday that ends the Tuesday-to-Monday week holding the date."""
    return F.next_day(F.date_sub(F.to_date(_c(x)), 1), "Mon")


def period_label(x, grain: str = "day") -> Column:
    """Display label of a period start: 'Mar 02' for days and weeks, 'Mar 2026' for months.

    Labels are for display only; reports sort and pivot on the period start
    itself, so labels of different years never collide.
    """
    pattern = "MMM yyyy" if grain == "month" else "MMM dd"
    return F.date_format(F.to_date(_c(x)), pattern)
