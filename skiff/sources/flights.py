"""Monthly on-time flight files: positional parsing into typed flight rows.

Each input row is one text line of a pipe-delimited file, with its file name
and line number. Line 1 of a file is a header. A data line must have exactly
32 fields; fields 2 to 5 are unnamed and dropped, the other 28 are bound by
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.numbers import blank_to_null, parse_truncated_int, strip_ws
from skiff.functions.text import split_once
from skiff.session import cut_lineage, lookup_side, run_folder

RAW_FIELDS = 32
DROPPED_POSITIONS = (2, 3, 4, 5)

# The 28 kept fields, in file order (raw positions 0-1 and 6-31).
FLIGHT_FIELDS = [
    "carrier", "flightnum",
    "depart_airport", "arrival_airport", "date_flight", "DOW_flight",
    "OAG_depart_time", "CRS_depart_time", "gate_depart_time",
    "OAG_arrival_time", "CRS_arrival_time", "gate_arrival",
    "OAG_diff_gh", "OAG_diff_jk", "elapsed_time", "gate_to_gate",
    "depart_delay", "arrival_delay", "elapse_time_diff",
    "wheels_off", "wheels_on", "tailnum", "cancel_code",
    "min_late_E", "min_late_F", "min_late_G", "min_late_H", "min_late_I",
]
INT_FIELDS = ("depart_delay", "arrival_delay")
KEPT_POSITIONS = [i for i in range(RAW_FIELDS) if i not in DROPPED_POSITIONS]


def split_fields(lines: DataFrame, header: bool = True) -> DataFrame:
    """Add ``fields`` (every ``|``-separated field) and ``status``: ``header``,
    ``accepted`` or ``rejected`` (other than 32 fields)."""
    with_fields = lines.select("*", split_once(F.split(F.col("line"), r"\|", -1)).alias("fields"))
    is_header = (F.col("line_no") == 1) if header else F.lit(False)
    status = (F.when(is_header, "header")
              .when(F.size(F.col("fields")) == RAW_FIELDS, "accepted")
              .otherwise("rejected"))
    return with_fields.withColumn("status", status)


def typed_columns(fields: str = "fields"):
    """The 28 typed flight columns from the raw field array."""
    cols = []
    for name, pos in zip(FLIGHT_FIELDS, KEPT_POSITIONS):
        raw = F.get(F.col(fields), pos)
        if name in INT_FIELDS:
            cols.append(parse_truncated_int(raw).alias(name))
        else:
            cols.append(blank_to_null(strip_ws(raw)).alias(name))
    return cols


def parse_flight_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Typed flights, one per accepted line, keyed by (file_name, line_no).
    Repeated lines stay: each is a row of its own."""
    split = split_fields(lines, header).filter(F.col("status") == "accepted")
    return split.select("file_name", "line_no", *typed_columns())


def rejected_flight_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Lines set aside by the parser, with file name, line number and text."""
    return (split_fields(lines, header).filter(F.col("status") == "rejected")
            .select("file_name", "line_no", "line"))


def read_flight_files(spark, paths) -> DataFrame:
    """Raw monthly files as (file_name, line_no, line), line_no counting from
    1 in each file. Only line feeds end lines.

    Spark may split a large file across tasks. The text is read once, into a
    table of a new folder that also keeps each line's split and an id growing
    in read order. A line's number is its id counted from the first one of its
    split, plus the lines of the file's earlier splits. These come from a small
    table of one row per split, so no text is shuffled."""
    from pyspark.sql import Window

    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark gives it encoded
    folder = run_folder(spark, "flight_lines")
    spark.read.text(paths, lineSep="\n").select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line")).write.parquet(folder)
    raw = spark.read.parquet(folder)
    splits = raw.groupBy("file_name", "split_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = cut_lineage(splits.select(
        "file_name", "split_start",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_offset")))
    return (raw.join(lookup_side(offsets), ["file_name", "split_start"])
            .select("file_name", (F.col("_order") + F.col("_offset")).alias("line_no"), "line"))
