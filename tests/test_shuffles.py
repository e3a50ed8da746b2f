"""Shuffles of a build are cut by the size of its raw tables."""

import pytest

from callscope.jobs import source
from callscope.plans.call_level import build_call_table
from callscope.session import shuffle_partitions
from callscope.sources import tables

NAME = "spark.sql.shuffle.partitions"


def test_partitions_grow_with_the_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PARTITION", 100)
    for name, rows in (("pitch_events", 250), ("rank_outputs", 1999)):
        spark.range(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert source(spark, str(tmp_path)).partitions() == 20


def test_more_partitions_only_within(spark):
    before = spark.conf.get(NAME)
    with pytest.raises(KeyError), shuffle_partitions(spark, 37):
        assert spark.conf.get(NAME) == "37"
        with shuffle_partitions(spark, 2):
            assert spark.conf.get(NAME) == "37"
        raise KeyError
    assert spark.conf.get(NAME) == before


def test_own_number_of_spark_is_raised_and_merging_bounded(spark):
    session = spark.newSession()
    names = NAME, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.unset(NAME)
    before = [session.conf.get(n) for n in names]
    with shuffle_partitions(session, 1234):
        assert [session.conf.get(n) for n in names] == ["1234", str(8 << 20)]
    assert [session.conf.get(n) for n in names] == before


def test_build_runs_few_joins_at_a_time(spark, sf001, monkeypatch):
    """Each join on call ids holds memory of its own for as long as its stage runs."""
    joins, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def counted(df, eager=True):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", counted)
    build_call_table(source(spark, sf001), materialize=True)
    assert len(joins) > 1 and max(joins) <= 6, joins
