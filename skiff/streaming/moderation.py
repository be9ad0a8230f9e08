"""Streaming chat moderation: a stateless filter over the incoming lines.

The blocked-term filter is built once at start by a Spark aggregate over the
lexicon; each micro-batch then probes it inside the JVM. Passing lines are
appended to a parquet sink whose file log, with the checkpoint, makes the
output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators.moderation import clean_lines, daily_filter_quality
from skiff.plans.moderation import blocked_filter, blocked_terms
from skiff.session import cut_lineage, ensure_utc
from skiff.sources.tables import stream_table
from skiff.streaming.runner import batches, run_available_now, run_dirs, start_stream, write_batch


def _moderation_writer(spark: SparkSession, data_dir: str, run_dir: str | None,
                       files_per_trigger: int = 1, lines: DataFrame | None = None):
    ensure_utc(spark)
    bloom = blocked_filter(spark, data_dir)
    if lines is None:
        lines = stream_table(spark, data_dir, "message_lines", files_per_trigger)
    lines = lines.select("received_at", "value")
    dirs = run_dirs(spark, "message_moderation_stream", run_dir)
    writer = (clean_lines(lines, bloom).writeStream.format("parquet").outputMode("append")
              .option("path", dirs.output).option("checkpointLocation", dirs.checkpoint))
    return writer, dirs, lines.schema


def start_message_moderation(spark: SparkSession, data_dir: str, run_dir: str,
                             processing_time: str = "1 second", lines: DataFrame | None = None):
    """Run the moderation stream until stopped; passing lines are appended to
    ``run_dir/output``. ``lines`` as in ``message_moderation_stream``."""
    writer, *_ = _moderation_writer(spark, data_dir, run_dir, lines=lines)
    return start_stream(writer, processing_time)


def message_moderation_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              files_per_trigger: int = 1, lines: DataFrame | None = None) -> DataFrame:
    """Pass on, unchanged, incoming chat lines with no token hitting the
    filter; returns every line passed so far. A stream of ``lines``
    (received_at, value) takes the place of the folder's stored ones."""
    writer, dirs, schema = _moderation_writer(spark, data_dir, run_dir, files_per_trigger, lines)
    run_available_now(writer)
    return spark.read.schema(schema).parquet(dirs.output)


def moderation_stream_quality(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              lines: DataFrame | None = None) -> DataFrame:
    """How the filter does on each day of the feed: lines, passed, dropped, and
    drops that an exact blocked term confirms.

    Each trigger appends the counts of its lines once; a day that several
    triggers share gets their sum. The filter and its terms are those at start.
    ``lines`` as in ``message_moderation_stream``."""
    ensure_utc(spark)
    bloom, terms = blocked_filter(spark, data_dir), cut_lineage(blocked_terms(spark, data_dir))
    dirs = run_dirs(spark, "moderation_stream_quality", run_dir)
    lines = stream_table(spark, data_dir, "message_lines") if lines is None else lines

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_filter_quality(batch, terms, bloom), dirs.output, batch_id)

    run_available_now(lines.writeStream.foreachBatch(count).option("checkpointLocation", dirs.checkpoint))
    counts = ("lines", "passed", "dropped", "confirmed")
    found = batches(spark, dirs.output, "day date, " + ", ".join(f"{c} long" for c in counts))
    return found.groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
