"""Ad-hoc questions as parameterised SQL over three scopes of the call table.

Scopes, registered as temporary views:
  calls           the whole call table,
  calls_nodate    the dashboard selection without its date range,
  calls_filtered  the full dashboard selection.

The standard reporting windows (as_of, wtd_start, mtd_start, ytd_start,
p4wa_start, p4wa_end, data_max) are passed as named parameters, so a
question reads ``WHERE call_date BETWEEN :wtd_start AND :as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from callscope.operators.compare import reporting_dates
from callscope.operators.filters import FilterSet, apply_filters

SCOPES = ("calls", "calls_nodate", "calls_filtered")

# Example question: conversion and value per center, week-to-date against
# the pooled four prior weeks, over the selection without its date range.
CENTER_WTD_QUESTION = """
SELECT center_location,
       CASE WHEN call_date >= :wtd_start THEN 'wtd' ELSE 'p4wa' END AS window,
       COUNT(*) AS calls,
       100D * AVG(CASE WHEN order_count > 0 THEN 1D ELSE 0D END) AS overall_cr,
       AVG(gcv) AS gcv_per_call
FROM calls_nodate
WHERE call_date BETWEEN :p4wa_start AND :as_of
  AND center_location IS NOT NULL
GROUP BY 1, 2
"""


def register_scopes(table: DataFrame, fs: FilterSet = FilterSet()) -> None:
    nodate, filtered = apply_filters(table, fs)
    table.createOrReplaceTempView("calls")
    nodate.createOrReplaceTempView("calls_nodate")
    filtered.createOrReplaceTempView("calls_filtered")


def ask(table: DataFrame, question: str, fs: FilterSet = FilterSet(), report_date=None,
        **params) -> DataFrame:
    """Run a SQL question over the scopes with the window bounds as named parameters."""
    register_scopes(table, fs)
    args = {k: v for k, v in reporting_dates(table, report_date).items() if v is not None}
    args.update(params)
    used = {k: v for k, v in args.items() if f":{k}" in question}
    return table.sparkSession.sql(question, args=used)
