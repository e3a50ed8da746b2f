"""Component queries against their DuckDB statements, on sf0.01 and the odd tables."""

import os

import pytest

from callscope import jobs
from callscope.plans.reference_sql import component_names, reference_sql
from tests.compare import diff, duck, duck_rows, same, spark_rows

NAMES = component_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_component_matches_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(tables), reference_sql(name), cols)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["view_flags_stream", "sales_stream_upsert",
                                  "rank_outputs_stream_latest"])
def test_stream_final_state_matches_sql(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, tables)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(tables), reference_sql(name), df.columns)
    assert same(got, want), diff(got, want)
