"""Streaming jobs that keep per-call results current as raw rows arrive.

Each job is a streaming aggregation on ``call_id`` in update mode, written
with ``foreachBatch`` into a keyed upsert table (see ``upsert``). There is
no watermark: rows may arrive days late and none may be dropped, so the
per-call state is kept for every call (use the RocksDB state store
provider for large state). Progress lives in the checkpoint location, so
a restarted query resumes from the last committed micro-batch, and the
upsert makes a replayed batch harmless.

When every row has been read, each output equals its batch counterpart
over the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callscope.params import BuildParams
from callscope.plans import components as K
from callscope.sources.schemas import RAW_SCHEMAS
from callscope.sources.tables import conform
from callscope.streaming.upsert import KeyedUpsert, read_keyed_table


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` under ``tables_dir`` as a stream of arriving Parquet files.

    The table may be one file or a folder of files named ``<name>.parquet``;
    a one-character glob lets the file source accept either.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("basePath", tables_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(os.path.join(tables_dir, f"{name}.parque[t]"))
    return conform(df, name)


def start_upsert(aggregated: DataFrame, output_path: str, checkpoint_path: str,
                 finish=None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start writing an update-mode aggregation into a keyed upsert table."""
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(KeyedUpsert(output_path, "call_id", finish=finish))
              .option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def view_flags_stream(spark, tables_dir, output_path, checkpoint_path,
                      p: BuildParams = BuildParams(), **kw) -> StreamingQuery:
    """Per-call screen-view flags, updated as view events arrive."""
    rows = K.view_rows(read_stream(spark, tables_dir, "element_views"), p)
    agg = rows.groupBy("call_id").agg(*K.view_aggregates())
    return start_upsert(agg, output_path, checkpoint_path, **kw)


def pitch_lists_stream(spark, tables_dir, output_path, checkpoint_path,
                       p: BuildParams = BuildParams(), **kw) -> StreamingQuery:
    """Per-call ordered pitch lists; a late pitch row re-orders its call's lists."""
    rows = K.pitch_rows(read_stream(spark, tables_dir, "pitch_events"), p)
    agg = rows.groupBy("call_id").agg(*K.pitch_list_aggregates())
    return start_upsert(agg, output_path, checkpoint_path, finish=K.finish_pitch_lists, **kw)


def sales_stream(spark, tables_dir, output_path, checkpoint_path, **kw) -> StreamingQuery:
    """Per-call points and contract value totals from two arriving streams."""
    rows = K.points_gcv_rows(read_stream(spark, tables_dir, "order_points"),
                             read_stream(spark, tables_dir, "plan_orders"))
    agg = rows.groupBy("call_id").agg(*K.points_gcv_aggregates())
    return start_upsert(agg, output_path, checkpoint_path, **kw)


def _parsed_ranking(batch: DataFrame) -> DataFrame:
    return K.parsed_rankings(batch)


def rank_outputs_stream(spark, tables_dir, output_path, checkpoint_path,
                        p: BuildParams = BuildParams(), **kw) -> StreamingQuery:
    """Latest parsed ranking per call; a later output supersedes the stored one."""
    rows = K.rank_rows(read_stream(spark, tables_dir, "rank_outputs"), p)
    agg = rows.groupBy("call_id").agg(*K.latest_rank_aggregates())
    return start_upsert(agg, output_path, checkpoint_path, finish=_parsed_ranking, **kw)


def run_to_end(start, spark: SparkSession, tables_dir: str, workdir: str, *args,
               **kwargs) -> DataFrame:
    """Run a streaming job over everything available, then read its output table."""
    out = os.path.join(workdir, "output")
    q = start(spark, tables_dir, out, os.path.join(workdir, "checkpoint"), *args, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_keyed_table(spark, out)
