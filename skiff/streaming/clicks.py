"""A click table kept from a click log while it is being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiff.session import ensure_utc
from skiff.sources.feeds import parse_click_lines
from skiff.sources.growing_log import SPLIT_BYTES, read_growing_log
from skiff.streaming.runner import batches, run_available_now, run_dirs, write_batch

CLICKS = "byte_offset long, ts timestamp, sender string, query string"


def ingest_click_log(spark: SparkSession, log: str, run_dir: str | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All clicks of the file ``log`` so far, one row per whole line. With the same
    ``run_dir`` a later run appends only what was written since, also after a crash."""
    ensure_utc(spark)
    dirs = run_dirs(spark, "ingest_click_log", run_dir)
    clicks = parse_click_lines(read_growing_log(spark, log, split_bytes), keep="byte_offset")
    run_available_now(clicks.writeStream.foreachBatch(lambda batch, number: write_batch(batch, dirs.output, number))
                      .option("checkpointLocation", dirs.checkpoint))
    return batches(spark, dirs.output, CLICKS)
