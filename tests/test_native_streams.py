"""Spark's built-in watermark path and the general helpers."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
from pyspark.sql import functions as F

from skiff.operators import common
from skiff.sources.feeds import parse_tick_lines
from skiff.sources.tables import stream_table
from skiff.streaming import native
from skiff.streaming.runner import run_available_now


def _write_files(spark, folder, batches):
    # made-up price bars whose closes are powers of two
    for i, bars in enumerate(batches):
        rows = [(dt.datetime(2024, 1, 2, 12) + dt.timedelta(seconds=i), f"QRTZ\t2024-01-02 {t}:00\t1\t1\t1\t{v}\t1")
                for t, v in bars]
        pdf = pd.DataFrame(rows, columns=["received_at", "value"])
        spark.createDataFrame(pdf).coalesce(1).write.mode("append").parquet(f"{folder}/tick_lines.parquet")
        time.sleep(1.1)


def test_builtin_watermark_trails_by_one_batch(spark, scratch_dir):
    batches = [[("09:00", 1), ("09:05", 2)], [("10:00", 4)], [("09:06", 8), ("10:01", 16)],
               [("09:07", 32), ("09:55", 64)], [("12:00", 128)]]
    data = f"{scratch_dir}/feed"
    _write_files(spark, data, batches)
    ticks = parse_tick_lines(stream_table(spark, data, "tick_lines"))
    sums = native.window_close_sum(native.with_lateness(ticks))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    run_available_now(native.write_stream(sums, "parquet", ck, out))
    got = {r.window_start.strftime("%H:%M"): r.close_sum for r in spark.read.parquet(out).collect()}
    assert got == {"09:00": 11.0, "09:50": 64.0, "10:00": 20.0}


def test_observed_total_rides_along_another_action(spark):
    df = common.from_records(spark, [(i,) for i in range(1, 6)], "value int")
    count, total = common.observed_total(df, "value", lambda d: d.count())
    assert (count, total) == (5, 15)
    assert common.column_total(df, "value").first().total == 15


def test_union_preview_and_positions(spark):
    a = spark.createDataFrame([(1, "x", "y")], "a int, b string, c string")
    both = common.union_all(a, a)
    assert both.count() == 2 and common.preview(both, 1).count() == 1
    assert common.drop_positions(a, [1], ["first", "last"]).columns == ["first", "last"]


def test_for_each_row_runs_on_every_partition(spark, scratch_dir):
    df = spark.range(0, 100, numPartitions=4)
    folder = scratch_dir

    def touch(rows):
        n = sum(1 for _ in rows)
        with open(os.path.join(folder, f"part-{os.getpid()}-{id(rows)}-{n}"), "w") as fh:
            fh.write(str(n))

    common.for_each_row(df, touch)
    written = [int(open(os.path.join(folder, f)).read()) for f in os.listdir(folder) if f.startswith("part-")]
    assert sum(written) == 100


def test_socket_line_stream_is_declared_without_a_listener(spark):
    from skiff.sources.tables import read_line_stream

    lines = read_line_stream(spark, "socket", host="localhost", port=9999)
    assert lines.isStreaming and lines.columns == ["value"]
