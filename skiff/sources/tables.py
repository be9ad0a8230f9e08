"""Batch and streaming access to the parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _zoned(df: DataFrame) -> DataFrame:
    """Zone-less timestamps become UTC instants (session zone is UTC)."""
    cols = [F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` as a batch DataFrame."""
    return _zoned(spark.read.parquet(table_path(data_dir, name)))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """A table read as a file stream: new files in its folder are new input.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name. Without ``max_files_per_trigger`` a micro-batch takes all
    new files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return _zoned(df)


def read_line_stream(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """Unbounded text lines as ``(value)``: ``socket`` (host, port) as the live
    feeds deliver them, or ``text`` (path) for files dropped in a folder."""
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_live_lines(spark: SparkSession, fmt: str = "socket", arrival: Column | None = None, **options) -> DataFrame:
    """Live text lines with the arrival time that the stream jobs need, as
    ``(received_at, value)``: by default the time of the micro-batch that takes a
    line in. ``arrival`` can take it from elsewhere, such as a file's name in
    ``_metadata.file_path``. Only line feeds end the lines of files."""
    if fmt == "text":
        options = {"lineSep": "\n", **options}
    received_at = F.current_timestamp() if arrival is None else arrival
    return read_line_stream(spark, fmt, **options).select(received_at.alias("received_at"), "value")
