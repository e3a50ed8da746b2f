"""Call table and reports against DuckDB statements, on sf0.01 and the odd tables."""

import os

import pytest

from callscope import jobs
from callscope.plans.reference_sql import call_table_sql, report_body, report_names
from tests.compare import diff, duck, duck_rows, same, spark_rows

FOLDERS = ["sf0.01", "odd"]


def _tables(folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    return tables


def _duck_with_call_table(tables):
    con = duck(tables)
    con.execute(f"CREATE TEMP TABLE call_level AS {call_table_sql()}")
    return con


_CONS = {}


def _con(tables):
    if tables not in _CONS:
        _CONS[tables] = _duck_with_call_table(tables)
    return _CONS[tables]


@pytest.mark.parametrize("folder", FOLDERS)
def test_call_table_matches_sql(spark, folder):
    tables = _tables(folder)
    ct = jobs.call_table(spark, tables)
    got = spark_rows(ct, ct.columns)
    want = duck_rows(_con(tables), "SELECT * FROM call_level", ct.columns)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", report_names())
def test_report_matches_sql(spark, name, folder):
    tables = _tables(folder)
    fn = jobs.apply_filters_job if name == "apply_filters" else getattr(jobs, name)
    df = fn(spark, tables)
    got = spark_rows(df, df.columns)
    want = duck_rows(_con(tables), report_body(name), df.columns)
    assert same(got, want), diff(got, want)
