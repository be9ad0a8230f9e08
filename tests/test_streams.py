"""Streaming jobs: the per-row lateness rule, independence from how the feed
is batched, resume from a checkpoint, and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skiff.plans import clicks, moderation
from skiff.sources.feeds import parse_tick_lines
from skiff.sources.tables import read_table
from skiff.streaming import moderation as moderation_stream
from skiff.streaming import prices as streams
from skiff.streaming import unique_senders
from skiff.streaming.runner import list_names
from tests.brute import DAY, TEN_MIN, windows_with_lateness
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _tick_rows(spark, data_dir, symbols=None, need_close=False):
    t = parse_tick_lines(read_table(spark, data_dir, "tick_lines")).where(
        F.col("symbol").isNotNull() & F.col("datetime").isNotNull())
    if symbols:
        t = t.where(F.col("symbol").isin(list(symbols)))
    if need_close:
        t = t.where(F.col("close").isNotNull())
    return [(r.received_at, r.symbol, r.datetime, None if r.close is None else round(r.close * 100))
            for r in t.collect()]


def _close_sum_expectation(rows):
    out = []
    for (sym, start), vals in windows_with_lateness(rows, TEN_MIN, TEN_MIN).items():
        cents = [v for _, v in vals if v is not None]
        out.append((sym, start, start + TEN_MIN, sum(cents) / 100.0 if cents else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_close_sums_follow_the_per_row_rule(spark, folder):
    data = f"{data_root()}/{folder}"
    got = streams.stream_window_close_sum(spark, data).collect()
    assert_same_rows(got, _close_sum_expectation(_tick_rows(spark, data)))


def test_signal_lines_follow_the_per_row_rule_on_odd_rows(spark, odd):
    rows = _tick_rows(spark, odd, symbols=("QRTZ", "MELD"))
    expected = []
    for sym, start, _end, total in _close_sum_expectation(rows):
        expected.append((f"({start:%Y-%m-%d %H:%M:%S} hold {sym})",))
    got = streams.price_signal_stream(spark, odd).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moving_average_windows_follow_the_per_row_rule(spark, folder):
    sf001 = f"{data_root()}/{folder}"
    rows = _tick_rows(spark, sf001, need_close=True)
    expected = []
    for (sym, start), vals in windows_with_lateness(rows, 40 * DAY, DAY).items():
        end = start + 40 * DAY
        fast = [v for t, v in vals if t >= end - 10 * DAY]
        slow = [v for _, v in vals]
        expected.append((sym, start, end, sum(fast) / len(fast) / 100 if fast else None,
                         sum(slow) / len(slow) / 100))
    got = streams.stream_moving_averages(spark, sf001).collect()
    assert_same_rows(got, expected)


def test_result_does_not_depend_on_batching_or_restarts(spark, sf001, scratch_dir):
    whole = streams.price_signal_stream(spark, sf001).collect()
    data = f"{scratch_dir}/feed"
    df = read_table(spark, sf001, "tick_lines").orderBy("received_at").toPandas()
    run = f"{scratch_dir}/run"
    cut = len(df) // 3
    for lo, hi in [(0, cut), (cut, 2 * cut), (2 * cut, len(df))]:
        spark.createDataFrame(df.iloc[lo:hi]).coalesce(1).write.mode("append").parquet(
            f"{data}/tick_lines.parquet")
        resumed = streams.price_signal_stream(spark, data, run_dir=run)
    assert sorted(r.formatted_output for r in resumed.collect()) == sorted(r.formatted_output for r in whole)
    again = streams.price_signal_stream(spark, data, run_dir=run).collect()
    assert sorted(r.formatted_output for r in again) == sorted(r.formatted_output for r in whole)


def test_late_rows_are_dropped_row_by_row(spark, scratch_dir):
    # made-up price bars whose closes are powers of two, so each sum shows
    # which rows counted
    bars = [("09:00", 1), ("09:05", 2), ("10:00", 4), ("09:06", 8), ("10:01", 16),
            ("09:07", 32), ("09:55", 64), ("12:00", 128)]
    base = dt.datetime(2024, 1, 2)
    rows = [(base + dt.timedelta(seconds=i), f"QRTZ\t2024-01-02 {t}:00\t1\t1\t1\t{v}\t1")
            for i, (t, v) in enumerate(bars)]
    data = f"{scratch_dir}/feed"
    spark.createDataFrame(pd.DataFrame(rows, columns=["received_at", "value"])).coalesce(1) \
        .write.parquet(f"{data}/tick_lines.parquet")
    got = {r.window_start.strftime("%H:%M"): r.close_sum
           for r in streams.stream_window_close_sum(spark, data).collect()}
    assert got == {"09:00": 3.0, "09:50": 64.0, "10:00": 20.0}


def test_moderation_stream_equals_batch(spark, sf001):
    stream = moderation_stream.message_moderation_stream(spark, sf001).collect()
    batch = moderation.clean_message_lines(spark, sf001).collect()
    assert_same_rows(stream, batch)


def test_unique_sender_stream_within_bound(spark, sf001):
    est = unique_senders.unique_sender_stream(spark, sf001).first().estimate
    true = clicks.parse_click_lines(spark, sf001).where("sender is not null") \
        .select("sender").distinct().count()
    assert abs(est - true) <= 0.1 * true


def _feed_in_parts(spark, src_dir, table, dest, parts=3):
    """Yield after appending each arrival-ordered part of ``table`` to
    ``dest/table.parquet``."""
    df = read_table(spark, src_dir, table).orderBy("received_at").toPandas()
    for i in range(parts):
        chunk = df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts]
        spark.createDataFrame(chunk, read_table(spark, src_dir, table).schema).coalesce(1) \
            .write.mode("append").parquet(f"{dest}/{table}.parquet")
        yield i


def test_moderation_stream_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    data, run = f"{scratch_dir}/feed", f"{scratch_dir}/run"
    read_table(spark, sf001, "lexicon_lines").write.parquet(f"{data}/lexicon_lines.parquet")
    for _ in _feed_in_parts(spark, sf001, "message_lines", data):
        resumed = moderation_stream.message_moderation_stream(spark, data, run_dir=run)
    assert_same_rows(resumed.collect(), moderation.clean_message_lines(spark, sf001).collect())


def test_unique_sender_stream_resumes_without_losing_senders(spark, sf001, scratch_dir):
    data, run = f"{scratch_dir}/feed", f"{scratch_dir}/run"
    for _ in _feed_in_parts(spark, sf001, "click_lines", data):
        est = unique_senders.unique_sender_stream(spark, data, run_dir=run).first().estimate
    true = clicks.parse_click_lines(spark, sf001).where("sender is not null") \
        .select("sender").distinct().count()
    fresh = unique_senders.unique_sender_stream(spark, data).first().estimate
    assert abs(est - true) <= 0.1 * true and est == fresh


def test_late_bar_counts_match_the_row_rule(spark, sf001):
    from skiff.plans import prices

    rows = _tick_rows(spark, sf001)
    kept = windows_with_lateness(rows, TEN_MIN, TEN_MIN)
    counted = {}
    for (sym, _), vals in kept.items():
        counted[sym] = counted.get(sym, 0) + len(vals)
    # windows still open at the end are not in ``kept``; count them as on time
    totals, late = {}, {}
    for r in prices.late_bar_counts(spark, sf001).collect():
        totals[r.symbol], late[r.symbol] = r.bars, r.late_bars
    assert sum(totals.values()) == len(rows)
    for sym, n in counted.items():
        assert totals[sym] - late[sym] >= n


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_random_feeds_match_the_row_rule_however_batched(spark, data):
    # made-up bars: event minutes drift forward with some late arrivals, and
    # arrival seconds are coarse so some rows arrive at the same instant
    n = data.draw(st.integers(min_value=1, max_value=40))
    minutes = data.draw(st.lists(st.integers(min_value=0, max_value=90), min_size=n, max_size=n))
    arrivals = sorted(data.draw(st.lists(st.integers(min_value=0, max_value=20), min_size=n, max_size=n)))
    closes = data.draw(st.lists(st.sampled_from(["1.25", "2", "nan", "0.5"]), min_size=n, max_size=n))
    symbols = data.draw(st.lists(st.sampled_from(["QRTZ", "MELD"]), min_size=n, max_size=n))
    parts = data.draw(st.integers(min_value=1, max_value=4))
    base = dt.datetime(2024, 1, 2, 9, 0)
    rows = [(dt.datetime(2024, 2, 1) + dt.timedelta(seconds=a),
             f"{s}\t{base + dt.timedelta(minutes=m):%Y-%m-%d %H:%M:%S}\t1\t1\t1\t{c}\t1")
            for m, a, c, s in zip(minutes, arrivals, closes, symbols)]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cuts = sorted(set([0, n] + data.draw(st.lists(st.integers(min_value=0, max_value=n), max_size=parts))))
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            spark.createDataFrame(pd.DataFrame(rows[lo:hi], columns=["received_at", "value"])) \
                .coalesce(1).write.mode("append").parquet(f"{scratch}/feed/tick_lines.parquet")
            time.sleep(0.05)  # files are taken in modification-time order
    got = streams.stream_window_close_sum(spark, f"{scratch}/feed").collect()
    assert_same_rows(got, _close_sum_expectation(_tick_rows(spark, f"{scratch}/feed")))


def test_per_query_sender_stream_within_bound(spark, sf001):
    got = {r.query: r.estimate for r in unique_senders.distinct_senders_per_query_stream(spark, sf001).collect()}
    exact = {r.query: r.n for r in clicks.parse_click_lines(spark, sf001)
             .where("sender is not null and query is not null")
             .groupBy("query").agg(F.countDistinct("sender").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[q] - exact[q]) <= 0.1 * exact[q] for q in exact)


def test_one_trigger_counts_the_senders_of_all_new_files(spark, scratch_dir):
    # Made-up click lines in four files.
    for i in range(4):
        lines = [(dt.datetime(2024, 3, 1), f"At 2024-03-01 00:00:00, sender s{i}{n}  said: q{n % 2}") for n in range(6)]
        spark.createDataFrame(lines, "received_at timestamp, value string").coalesce(1) \
            .write.mode("append").parquet(f"{scratch_dir}/click_lines.parquet")
    found = unique_senders.distinct_senders_per_query_stream(spark, scratch_dir, f"{scratch_dir}/run")
    assert sorted(map(tuple, found.collect())) == [("q0", 12), ("q1", 12)]
    assert [n for n in list_names(spark, f"{scratch_dir}/run/output") if n.startswith("batch_id=")] == ["batch_id=0"]
    one_by_one = unique_senders.distinct_senders_per_query_stream(spark, scratch_dir, files_per_trigger=1)
    assert sorted(map(tuple, one_by_one.collect())) == [("q0", 12), ("q1", 12)]


def test_long_running_start_then_stop(spark, sf001, scratch_dir):
    run = f"{scratch_dir}/run"
    query = moderation_stream.start_message_moderation(spark, sf001, run, "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{run}/output").collect()
    assert_same_rows(got, moderation.clean_message_lines(spark, sf001).collect())
    signals = streams.start_price_signal_stream(spark, sf001, f"{scratch_dir}/prices", "1 second")
    try:
        signals.processAllAvailable()
    finally:
        signals.stop()
    once = streams.price_signal_stream(spark, sf001).collect()
    resumed = streams.price_signal_stream(spark, sf001, run_dir=f"{scratch_dir}/prices").collect()
    assert sorted(once) == sorted(resumed)


def test_files_per_trigger_does_not_change_results(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/feed"
    df = read_table(spark, sf001, "tick_lines").orderBy("received_at").toPandas()
    for i in range(4):
        spark.createDataFrame(df.iloc[i * len(df) // 4:(i + 1) * len(df) // 4]).coalesce(1) \
            .write.mode("append").parquet(f"{data}/tick_lines.parquet")
        time.sleep(0.05)  # files are taken in modification-time order
    one = streams.stream_moving_averages(spark, data, files_per_trigger=1).collect()
    many = streams.stream_moving_averages(spark, data, files_per_trigger=3).collect()
    assert_same_rows(one, many)


def test_close_sums_follow_arrival_order_not_file_order(spark, sf001, scratch_dir):
    """Files written in reverse arrival order, and a tie in two files, change nothing."""
    ticks = spark.read.parquet(f"{sf001}/tick_lines.parquet").orderBy("received_at").limit(4000).toPandas()
    spark.createDataFrame(ticks).coalesce(1).write.parquet(f"{scratch_dir}/one/tick_lines.parquet")
    size = len(ticks) // 4
    for i in reversed(range(4)):
        part = ticks.iloc[i * size:(i + 1) * size if i < 3 else None]
        spark.createDataFrame(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/four/tick_lines.parquet")
    for job in (streams.stream_window_close_sum, streams.stream_moving_averages):
        one, four = (sorted(map(str, job(spark, f"{scratch_dir}/{name}").collect())) for name in ("one", "four"))
        assert one == four and (one or job is streams.stream_moving_averages)
