"""Reports whose output is open-ended: pivots, profile, ad-hoc SQL, approximate summaries."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.operators.adhoc import ask


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def call_table(spark, sf0001):
    return jobs.call_table(spark, sf0001)


def test_column_profile_bruteforce(spark, call_table):
    prof = {r.column_name: r for r in jobs.dataset_column_profile(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()}
    rows = [r.asDict() for r in call_table.collect()]
    assert list(prof) == call_table.columns or set(prof) == set(call_table.columns)
    for f in call_table.schema.fields:
        p = prof[f.name]
        values = [r[f.name] for r in rows if r[f.name] is not None]
        assert p.row_count == len(rows) and p.non_null_count == len(values)
        assert p.data_type == f.dataType.simpleString()
        if values:
            texts = {json.dumps(v, ensure_ascii=False, separators=(",", ":"))
                     if isinstance(v, list) else None for v in values}
            assert p.sample_value is not None
            if isinstance(values[0], list):
                assert p.sample_value in texts
        else:
            assert p.sample_value is None


def test_adhoc_sql_scopes_and_parameters(spark, call_table):
    got = ask(call_table, "SELECT count(*) AS n FROM calls WHERE call_date <= :as_of").first().n
    assert got == call_table.count()
    filtered = ask(call_table, "SELECT count(*) AS n FROM calls_filtered").first().n
    nodate = ask(call_table, "SELECT count(*) AS n FROM calls_nodate").first().n
    assert filtered <= nodate <= call_table.count()
    one = ask(call_table, "SELECT count(*) AS n FROM calls WHERE call_date BETWEEN :lo AND :hi",
              lo="2026-03-01", hi="2026-03-31").first().n
    want = call_table.where(F.col("call_date").between("2026-03-01", "2026-03-31")).count()
    assert one == want
