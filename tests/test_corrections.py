"""Window sums that late bars correct, in one run and over several."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skiff.sources.tables import read_table
from skiff.streaming import corrections
from skiff.streaming.runner import RunDirs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_sums_equal_the_rule(spark, folder):
    data = f"{data_root()}/{folder}"
    found = corrections.corrected_window_sums(spark, data).collect()
    assert_same_rows(found, duck(data).execute(corrections.CORRECTED_WINDOW_SUMS_SQL).fetchall())


def test_restarts_count_no_tick_twice(spark, sf0001, scratch_dir):
    ticks = read_table(spark, sf0001, "tick_lines")
    cuts = [None, "2024-01-12 15:07", "2024-02-01 16:31", None]
    folder = os.path.join(scratch_dir, "tick_lines.parquet")
    for start, end in zip(cuts, cuts[1:]):
        part = ticks.where((F.lit(start is None) | (F.col("received_at") >= F.lit(start))) & (F.lit(end is None) | (F.col("received_at") < F.lit(end))))
        part.coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second run finds nothing new
            found = corrections.corrected_window_sums(spark, scratch_dir, run_dir=f"{scratch_dir}/run").collect()
    assert_same_rows(found, duck(sf0001).execute(corrections.CORRECTED_WINDOW_SUMS_SQL).fetchall())


def test_late_bars_give_corrections(spark, scratch_dir):
    # Made-up bars: (minute of arrival, time, close), a batch for each list.
    arrivals = [[(1, "09:00", "1.5"), (2, "09:05", "2"), (3, "09:30", "4")], [(4, "09:31", "1"), (5, "09:01", "8"), (6, "09:12", "3")],
                [(7, "09:02", ""), (8, "10:30", "1"), (9, "09:13", "2e12")]]
    folder = os.path.join(scratch_dir, "tick_lines.parquet")
    for batch in arrivals:
        rows = [(f"2024-01-02 12:{m:02}:00", f"QRTZ\t2024-01-02 {t}:00\t1\t1\t1\t{close}\t1") for m, t, close in batch]
        lines = spark.createDataFrame(rows, "received_at string, value string")
        lines.withColumn("received_at", F.to_timestamp("received_at")).coalesce(1).write.mode("append").parquet(folder)
        latest = corrections.corrected_window_sums(spark, scratch_dir, run_dir=f"{scratch_dir}/run")
    sums = {f"{r.window_start:%H:%M}": (r.first_sum, r.close_sum, r.late_ticks) for r in latest.collect()}
    assert sums == {"09:00": (3.5, 11.5, 2), "09:10": (None, 2e12 + 3, 2), "09:30": (5.0, 5.0, 0)}
    given = corrections.CorrectedSums().given_out(spark, RunDirs(f"{scratch_dir}/run")).collect()
    assert sorted((r.batch_id, f"{r.window_start:%H:%M}", r.close_sum) for r in given) == [
        (1, "09:00", 11.5), (1, "09:10", 3.0), (2, "09:00", 11.5), (2, "09:10", 2e12 + 3), (2, "09:30", 5.0)]
