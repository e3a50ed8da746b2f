"""Writers, readers, streaming upserts and incremental runs on the smallest tables."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.params import BuildParams
from callscope.plans.incremental import ARRIVAL_COLUMNS, merge_run, read_current, run_range
from callscope.plans.quality import CallTableCheckError, assert_call_table, call_table_checks
from callscope.sources.schemas import RAW_TABLES
from callscope.streaming import jobs as stream_jobs
from callscope.streaming.upsert import KeyedUpsert, read_keyed_table
from tests.compare import diff, spark_rows


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def call_table(spark, sf0001):
    return jobs.call_table(spark, sf0001)


def test_checks_pass_and_catch_violations(spark, call_table):
    assert {r.violations for r in assert_call_table(call_table).collect()} == {0}
    # deliberately corrupted copy of the call table, made up for the test
    broken = call_table.unionByName(call_table.limit(2)).withColumn(
        "classification_bucket",
        F.when(F.col("call_id") == F.lit(call_table.first().call_id), F.lit("Other"))
        .otherwise(F.col("classification_bucket")))
    got = {r.check: r.violations for r in call_table_checks(broken).collect()}
    assert got["duplicate_call_id"] == 4 and got["bucket_value"] >= 1
    with pytest.raises(CallTableCheckError):
        assert_call_table(broken)


def test_quarantine_reasons(spark, sf0001):
    q = jobs.rank_payload_quarantine(spark, sf0001)
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "missing", "not_json", "no_data", "bad_entry"}
    kept = jobs.call_recommendations(spark, sf0001)
    bad_ids = {int(r.correlationId) for r in q.collect() if r.correlationId.strip().isdigit()}
    latest = {r.call_id: r.payload for r in jobs.latest_rank_output(spark, sf0001).collect()}
    # a call whose latest payload was quarantined has no recommendations
    for r in kept.collect():
        if r.call_id in bad_ids and latest[r.call_id] is not None and r.recommended_in_order:
            assert latest[r.call_id].lstrip().startswith("{")


def _copy_as_parts(src_file, folder, parts):
    """Split one Parquet table into several files, as arriving batches."""
    import pyarrow.parquet as pq
    t = pq.read_table(src_file)
    os.makedirs(folder)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_restart_equals_batch(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="stream-tables-")
    _copy_as_parts(os.path.join(sf0001, "pitch_events.parquet"),
                   os.path.join(tables, "pitch_events.parquet"), 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    # the first run reads one file per micro-batch and is stopped early;
    # the restart resumes from the checkpoint and reads the rest
    rows = stream_jobs.K.pitch_rows(stream_jobs.read_stream(spark, tables, "pitch_events", 1))
    agg = rows.groupBy("call_id").agg(*stream_jobs.K.pitch_list_aggregates())
    q = stream_jobs.start_upsert(agg, out, ck, finish=stream_jobs.K.finish_pitch_lists,
                                 available_now=False, processing_time="1 second")
    while len(q.recentProgress) < 2 or not any(p["numInputRows"] for p in q.recentProgress):
        q.awaitTermination(1)
    q.stop()
    q = stream_jobs.pitch_lists_stream(spark, tables, out, ck, available_now=True)
    q.awaitTermination()
    got = read_keyed_table(spark, out)
    want = jobs.call_pitch_lists(spark, sf0001)
    cols = want.columns
    assert spark_rows(got.select(*cols), cols) == spark_rows(want, cols), \
        diff(spark_rows(got.select(*cols), cols), spark_rows(want, cols))


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_upsert_replay_is_harmless(spark, merge_every):
    # made-up keyed rows for the test
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    sink = KeyedUpsert(path, "call_id", merge_every)
    b1 = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "call_id long, v double")
    b2 = spark.createDataFrame([(2, 20.0), (4, 4.0)], "call_id long, v double")
    b3 = spark.createDataFrame([(2, None)], "call_id long, v double")
    assert read_keyed_table(spark, path) is None
    sink(b1, 0)
    sink(b2, 1)
    sink(b2, 1)
    got = sorted(tuple(r) for r in read_keyed_table(spark, path).select("call_id", "v").collect())
    assert got == [(1, 1.0), (2, 20.0), (3, 3.0), (4, 4.0)]
    sink(b3, 2)
    assert [r.v for r in read_keyed_table(spark, path).where("call_id = 2").collect()] == [None]


@pytest.mark.parametrize("merge_every", [1, 50])
def test_crash_during_a_write_loses_no_row(spark, merge_every, monkeypatch):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    sink = KeyedUpsert(path, "call_id", merge_every)
    b1 = spark.createDataFrame([(1, 1.0), (2, 2.0)], "call_id long, v double")
    b2 = spark.createDataFrame([(2, 20.0), (3, 3.0)], "call_id long, v double")
    sink(b1, 0)
    write = KeyedUpsert._write

    def stopped(self, rows, kind, batch_id):
        """Write the files, then stop before Spark marks them complete."""
        before = set(os.listdir(path))
        write(self, rows, kind, batch_id)
        os.remove(f"{path}/{(set(os.listdir(path)) - before).pop()}/_SUCCESS")
        raise InterruptedError

    monkeypatch.setattr(KeyedUpsert, "_write", stopped)
    with pytest.raises(InterruptedError):
        sink(b2, 1)
    assert sorted(map(tuple, read_keyed_table(spark, path).collect())) == [(1, 1.0), (2, 2.0)]
    monkeypatch.undo()
    sink(b2, 1)
    assert sorted(map(tuple, read_keyed_table(spark, path).collect())) == [(1, 1.0), (2, 20.0), (3, 3.0)]


def test_incremental_runs_equal_full_build(spark, sf0001, call_table):
    store = tempfile.mkdtemp(prefix="store-")
    src = jobs.source(spark, sf0001)
    p = BuildParams()
    run_range(spark, src, store, "2026-02-09", "2026-07-12", 80, p)
    first = read_current(spark, store)
    # repeating the last run changes nothing
    merge_run(spark, src, store, "2026-05-01", "2026-07-12", p)
    again = read_current(spark, store)
    cols = call_table.columns
    want = spark_rows(call_table, cols)
    assert spark_rows(first, cols) == want
    assert spark_rows(again, cols) == want
    assert again.select("call_id").distinct().count() == again.count()


def test_incremental_runs_follow_arriving_rows(spark, sf0001, call_table):
    """Raw tables that grow between two runs, also by rows for dates of the first run."""
    late = F.pmod(F.xxhash64("call"), F.lit(5)) == 0
    raw, store = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="store-")

    def deliver(first: bool) -> None:
        for name in RAW_TABLES:
            df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
            if name in ARRIVAL_COLUMNS:
                id_col, (date_col, *_) = ARRIVAL_COLUMNS[name]
                early = F.coalesce(F.to_date(date_col) < "2026-06-01", F.lit(True))
                here = df.withColumn("call", F.col(id_col).cast("string"))
                now = early & F.coalesce(~late, F.lit(True))
                df = here.where(now if first else ~now).drop("call")
            elif not first:
                continue
            df.write.mode("append").parquet(os.path.join(raw, f"{name}.parquet"))

    exact = {"clock_margin": datetime.timedelta(0)}
    deliver(True)
    merge_run(spark, jobs.source(spark, raw), store, "2026-02-09", "2026-05-31", **exact)
    before = read_current(spark, store)
    deliver(False)
    merge_run(spark, jobs.source(spark, raw), store, "2026-06-01", "2026-07-12", **exact)
    after, cols = read_current(spark, store), call_table.columns
    assert 0 < before.count() < after.count()
    got, want = spark_rows(after, cols), spark_rows(call_table, cols)
    assert got == want, diff(got, want)


def test_missing_required_columns_are_listed(spark, sf0001):
    from callscope.sources.tables import MissingColumnsError, conform
    df = spark.read.parquet(os.path.join(sf0001, "plan_orders.parquet")).drop("gcv_v2", "call_id")
    with pytest.raises(MissingColumnsError, match=r"\['call_id', 'gcv_v2'\]"):
        conform(df, "plan_orders")


@pytest.mark.parametrize("stream_job,batch_job", [
    ("view_flags_stream", "view_flags"),
    ("sales_stream_upsert", "call_points_gcv"),
    ("rank_outputs_stream_latest", "rank_scores"),
])
def test_streams_equal_batch(spark, stream_job, batch_job):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = getattr(jobs, stream_job)(spark, tables)
    want = getattr(jobs, batch_job)(spark, tables)
    cols = want.columns
    a, b = spark_rows(got.select(*cols), cols), spark_rows(want, cols)
    assert a == b, diff(a, b)


def test_report_export_round_trip(spark, sf0001):
    card = jobs.agent_scorecard(spark, sf0001)
    for sep in (",", "tab"):
        out = tempfile.mkdtemp(prefix="report-") + "/card"
        back = jobs.report_table_export(spark, sf0001, sep=sep, path=out)
        files = [f for f in os.listdir(out) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(out, files[0])) as fh:
            assert fh.readline().rstrip("\n").split("," if sep == "," else "\t") == card.columns
        assert spark_rows(back, card.columns) == spark_rows(card, card.columns)
