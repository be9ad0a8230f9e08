"""Every story keeps its row, and no single value ends a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skiff.functions.numbers import parse_double
from skiff.functions.times import parse_utc_datetime
from skiff.operators import flights, prices
from skiff.plans import prices as plans
from skiff.sources.words import read_corpus_files
from skiff.streaming import prices as streams


def test_odd_numbers_and_times_are_null(spark):
    row = spark.createDataFrame([("1e999", "1.5\n", "2024-01-02 03:04:05\r")], "a string, b string, c string").select(
        parse_double(F.col("a")), parse_double(F.col("b")), parse_utc_datetime(F.col("c"))).first()
    assert list(row) == [None, None, None]


def test_huge_delays_and_prices_do_not_end_a_job(spark):
    delays = spark.createDataFrame([(2_000_000_000, 2_000_000_000), (1, 2)], "depart_delay int, arrival_delay int")
    assert [r.total_delay for r in flights.with_total_delay(delays).collect()] == [None, 3]


def test_large_closes_stay_in_sums_and_means(spark, scratch_dir):
    # Made-up bars with closes that a broken feed may send.
    bars = [("09:30:00", 2e12), ("09:31:00", 5), ("09:32:00", 1e300), ("10:00:00", 7)]
    rows = [(f"2024-01-02 {time}", f"QRTZ\t2024-01-02 {time}\t1\t1\t1\t{close}\t1") for time, close in bars[:2] + bars[3:]]
    spark.createDataFrame(rows, "received_at string, value string").selectExpr("cast(received_at as timestamp) received_at", "value").write.parquet(
        f"{scratch_dir}/tick_lines.parquet")
    assert [r.close_sum for r in plans.window_close_sum(spark, scratch_dir).orderBy("window_start").collect()] == [2e12 + 5, 7]
    assert [r.close_sum for r in streams.stream_window_close_sum(spark, scratch_dir).collect()] == [2e12 + 5]
    day = plans.moving_average_signals(spark, scratch_dir).first()
    assert (day.fast, day.slow, day.signal) == ((2e12 + 12) / 3, (2e12 + 12) / 3, "hold")
    huge = spark.createDataFrame([("A", f"2024-01-02 {time}", float(close)) for time, close in bars], "symbol string, datetime string, close double")
    assert prices.window_close_sum(huge.withColumn("datetime", F.col("datetime").cast("timestamp"))).agg(F.max("close_sum")).first()[0] == 1e300


def test_story_files_with_spaces_keep_their_text(spark, tmp_path):
    folder = tmp_path / "my stories"
    folder.mkdir()
    (folder / "MY STORY").write_text("one")
    (folder / "EMPTY").write_text("")
    assert dict(read_corpus_files(spark, str(folder)).collect()) == {"MY STORY": "one", "EMPTY": ""}
