"""Streaming unique-sender count: one running estimate of the distinct
senders since the start, in a fixed-size sketch that never resets.

The state is a single HyperLogLog sketch (2^12 slots) held by Spark's state
store, so it survives restarts through the checkpoint and does not grow with
the input. Each trigger writes the current estimate to
``output/batch_id=N/attempt=A``; a replayed batch writes the same estimate
under a new attempt, so nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators.sketches import SKETCH_LG_K
from skiff.session import ensure_utc
from skiff.sources.feeds import parse_click_lines
from skiff.sources.tables import stream_table
from skiff.streaming.runner import list_names, run_available_now, run_dirs, start_stream


def _clicks(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Clicks of the folder's log, or of a stream of ``lines`` (received_at, value). A trigger
    takes all new files unless told otherwise: each one runs a task for every partition of
    the state, however little is new."""
    ensure_utc(spark)
    return parse_click_lines(stream_table(spark, data_dir, "click_lines", files_per_trigger) if lines is None else lines)


def sender_sketch(clicks: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Global running estimate of distinct non-null senders."""
    return (clicks.where(F.col("sender").isNotNull())
            .agg(F.hll_sketch_agg("sender", lg_k).alias("sketch"))
            .select(F.hll_sketch_estimate("sketch").alias("estimate")))


def unique_sender_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         files_per_trigger: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The latest running estimate of distinct senders (0 before any). A stream of
    ``lines`` (received_at, value) takes the place of the folder's stored ones."""
    clicks = _clicks(spark, data_dir, files_per_trigger, lines)
    dirs = run_dirs(spark, "unique_sender_stream", run_dir)

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{dirs.output}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (sender_sketch(clicks).writeStream.outputMode("complete").foreachBatch(report)
              .option("checkpointLocation", dirs.checkpoint))
    run_available_now(writer)
    if not [n for n in list_names(spark, dirs.output) if n.startswith("batch_id=")]:
        return spark.createDataFrame([(0,)], "estimate long")
    reports = spark.read.parquet(dirs.output)
    return reports.agg(F.coalesce(F.max_by("estimate", "batch_id"), F.lit(0)).cast("long").alias("estimate"))


def _latest_reports(spark: SparkSession, output: str) -> DataFrame | None:
    if not [n for n in list_names(spark, output) if n.startswith("batch_id=")]:
        return None
    reports = spark.read.parquet(output)
    last = reports.agg(F.max("batch_id").alias("batch_id"))
    return reports.join(last, "batch_id").drop("batch_id", "attempt").dropDuplicates()


def sender_sketch_per_query(clicks: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Running estimate of distinct non-null senders per non-null query."""
    return (clicks.where(F.col("sender").isNotNull() & F.col("query").isNotNull())
            .groupBy("query").agg(F.hll_sketch_agg("sender", lg_k).alias("sketch"))
            .select("query", F.hll_sketch_estimate("sketch").alias("estimate")))


def distinct_senders_per_query_stream(spark: SparkSession, data_dir: str,
                                      run_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The latest running estimate of distinct senders for each query, one
    fixed-size sketch per query in the state store."""
    clicks = _clicks(spark, data_dir, files_per_trigger)
    dirs = run_dirs(spark, "distinct_senders_per_query_stream", run_dir)

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{dirs.output}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (sender_sketch_per_query(clicks).writeStream.outputMode("complete").foreachBatch(report)
              .option("checkpointLocation", dirs.checkpoint))
    run_available_now(writer)
    latest = _latest_reports(spark, dirs.output)
    if latest is None:
        return spark.createDataFrame([], "query string, estimate long")
    return latest.select("query", F.col("estimate").cast("long").alias("estimate"))


def start_unique_sender_stream(spark: SparkSession, data_dir: str, run_dir: str,
                               processing_time: str = "1 second", lines: DataFrame | None = None):
    """Run the unique-sender count until stopped, writing the running
    estimate to ``run_dir/output/batch_id=N`` after each trigger."""
    clicks = _clicks(spark, data_dir, lines=lines)
    dirs = run_dirs(spark, "unique_sender_stream", run_dir)

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{dirs.output}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (sender_sketch(clicks).writeStream.outputMode("complete").foreachBatch(report)
              .option("checkpointLocation", dirs.checkpoint))
    return start_stream(writer, processing_time)
