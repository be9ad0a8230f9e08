"""Jobs that take in new input bit by bit: flight loads, route counts, filter counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skiff.operators import moderation, prices
from skiff.plans.flights import current_flights, load_flight_files
from skiff.plans.moderation import blocked_filter, blocked_terms
from skiff.sources.tables import read_table
from skiff.streaming.flights import stream_route_counts


def test_late_and_repeated_loads_keep_the_latest_report(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "ontime_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    load_flight_files(lines, f"{scratch_dir}/once")
    for name in [*reversed(names), names[0]]:
        load_flight_files(lines.where(F.col("file_name") == name), f"{scratch_dir}/stepwise")
    once, stepwise = (sorted(map(str, current_flights(spark, f"{scratch_dir}/{s}").collect())) for s in ("once", "stepwise"))
    assert once and once == stepwise


def test_route_counts_of_each_file_are_given_out_once(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "ontime_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    read_table(spark, sf0001, "airports").write.parquet(f"{scratch_dir}/airports.parquet")
    found = []
    for name in names:
        lines.where(F.col("file_name") == name).write.mode("append").parquet(f"{scratch_dir}/ontime_lines.parquet")
        found.append(stream_route_counts(spark, scratch_dir, os.path.join(scratch_dir, "run")).collect())
    assert {r.file_name for r in found[0]} == set(names[:1])
    assert sorted(map(str, found[-1])) == sorted(map(str, stream_route_counts(spark, sf0001).collect()))


def test_filter_counts_agree_for_small_and_large_term_lists(spark, sf0001, monkeypatch):
    lines, terms = read_table(spark, sf0001, "message_lines"), blocked_terms(spark, sf0001)
    count = lambda: sorted(moderation.daily_filter_quality(lines, terms, blocked_filter(spark, sf0001)).collect())
    inline = count()
    monkeypatch.setattr(moderation, "INLINE_TERM_LIMIT", 0)
    assert inline == count() and sum(r.confirmed for r in inline) > 0


def test_backtest_by_hand(spark):
    # Made-up prices: bought at 10, held to 20, sold there; B divides by 0; C is never held.
    rows = [("A", 1, "hold", 5.0), ("A", 2, "buy", 10.0), ("A", 3, "hold", 16.0), ("A", 4, "sell", 20.0), ("A", 5, "buy", 1.0),
            ("B", 1, "buy", 0.0), ("B", 2, "buy", 3.0), ("C", 1, "sell", 4.0)]
    days = spark.createDataFrame(rows, "symbol string, day int, signal string, price double")
    found = sorted(map(tuple, prices.backtest(days.drop("price"), days.drop("signal")).collect()))
    assert found == [("A", 1, 5, 3, 1.0, -0.8), ("B", 1, 2, 1, None, None), ("C", 1, 1, 0, 0.0, 0.0)]
