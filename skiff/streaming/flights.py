"""Route counts over monthly flight files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiff.operators.flights import route_counts
from skiff.session import ensure_utc
from skiff.sources.flights import parse_flight_lines
from skiff.sources.tables import read_table, stream_table
from skiff.streaming.runner import batches, run_available_now, run_dirs, write_batch

ROUTES = ("file_name string, depart_airport string, arrival_airport string, "
          "depart_count long, arrival_count long, total long")


def stream_route_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Flight counts of every route out of listed airports for each monthly file,
    given out once the file has arrived.

    The lines of a monthly file arrive together. A micro-batch takes all that has
    arrived, counts each of its files and appends the counts; with the same
    ``run_dir`` a later run goes on with the files that are new."""
    ensure_utc(spark)
    dirs = run_dirs(spark, "stream_route_counts", run_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        airports = read_table(batch.sparkSession, data_dir, "airports")
        write_batch(route_counts(parse_flight_lines(batch), airports, ("file_name",)), dirs.output, batch_id)

    lines = stream_table(spark, data_dir, "ontime_lines", max_files_per_trigger=None)
    run_available_now(lines.writeStream.foreachBatch(count).option("checkpointLocation", dirs.checkpoint))
    return batches(spark, dirs.output, ROUTES)
