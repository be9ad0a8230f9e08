"""Streaming price jobs over the replayed price-bar feed (``tick_lines``).

Rows count in the order of ``received_at``. By default a micro-batch takes all
files that are there, in whatever order they were written. With
``files_per_trigger`` it takes so many; the result is the same if files arrive in
order, and rows that come after later ones are set aside in ``out_of_order``.

All use the exact per-row lateness rule of ``event_windows`` with a
10-minute delay: 10-minute tumbling close sums, the reciprocal indicator and
its signal lines, and 40-day windows sliding daily with their last-10-day
means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import prices as px
from skiff.session import ensure_utc
from skiff.sources.feeds import parse_tick_lines
from skiff.sources.tables import read_table, stream_table
from skiff.streaming.event_windows import MICROS_PER_DAY, MICROS_PER_MINUTE, WindowedStream
from skiff.streaming.runner import run_dirs

DELAY_US = 10 * MICROS_PER_MINUTE
TUMBLE_US = 10 * MICROS_PER_MINUTE
SLOW_US = 40 * MICROS_PER_DAY
FAST_US = 10 * MICROS_PER_DAY


def _rows(ticks: DataFrame, symbols=None, need_close: bool = False) -> DataFrame:
    rows = px.valid_ticks(ticks, need_close=need_close)
    if symbols:
        rows = px.filter_symbols(rows, symbols)
    return rows.select("received_at", "symbol", "datetime", "close")


def price_feed(spark: SparkSession, data_dir: str, symbols=None, need_close: bool = False,
               files_per_trigger: int | None = None, lines: DataFrame | None = None):
    """The ticks that a job needs, as a stream and as the rows stored so far."""
    ensure_utc(spark)
    if lines is None:
        feed, stored = stream_table(spark, data_dir, "tick_lines", files_per_trigger), read_table(spark, data_dir, "tick_lines")
    else:
        feed, stored = lines, spark.createDataFrame([], lines.schema)
    stream = _rows(parse_tick_lines(feed), symbols, need_close)
    static = _rows(parse_tick_lines(stored), symbols, need_close)
    return stream, static


CLOSE_SUMS = {"cents": lambda: F.sum(px.cents(F.col("close"))), "beyond": lambda: F.sum(px.beyond_cents(F.col("close"))),
              "n": lambda: F.count("close")}


def close_sum_windows(finish) -> WindowedStream:
    """10-minute tumbling windows summing close in cents per symbol."""
    return WindowedStream(keys=["symbol"], size_us=TUMBLE_US, slide_us=TUMBLE_US,
                          delay_us=DELAY_US, sums=CLOSE_SUMS, finish=finish,
                          measures={"close_cents": lambda: F.sum("cents"), "beyond": lambda: F.sum("beyond")})


def _close_sums(closed: DataFrame) -> DataFrame:
    return closed.select("symbol", "window_start", "window_end",
                         px.price_sum(F.col("close_cents"), F.col("beyond")).alias("close_sum"))


def _joined_indicators(closed: DataFrame) -> DataFrame:
    """The fast and slow indicators, two aggregates of one formula, joined
    on symbol and window."""
    sums = _close_sums(closed)
    fast = px.reciprocal_indicator(sums).withColumnRenamed("indicator", "fast")
    slow = px.reciprocal_indicator(sums).withColumnRenamed("indicator", "slow")
    return fast.join(slow, ["symbol", "window_start", "window_end"])


def _reciprocal_lines(closed: DataFrame) -> DataFrame:
    ind = _joined_indicators(closed)
    signal = px.trade_signal(px.compare(F.col("fast"), F.col("slow")), above="sell")
    return ind.select(px.format_signal(F.col("window_start"), signal, F.col("symbol"))
                      .alias("formatted_output"))


def stream_window_close_sum(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Closed 10-minute close sums per symbol, each window emitted once."""
    stream, static = price_feed(spark, data_dir, files_per_trigger=files_per_trigger)
    dirs = run_dirs(spark, "stream_window_close_sum", run_dir)
    return close_sum_windows(_close_sums).run(spark, stream, static, dirs)


def stream_indicator_join(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Fast and slow reciprocal indicators of QRTZ and MELD per closed window."""
    stream, static = price_feed(spark, data_dir, px.WATCHED_SYMBOLS,
                             files_per_trigger=files_per_trigger)
    dirs = run_dirs(spark, "stream_indicator_join", run_dir)
    return close_sum_windows(_joined_indicators).run(spark, stream, static, dirs)


def price_signal_stream(spark: SparkSession, data_dir: str | None, run_dir: str | None = None,
                        files_per_trigger: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """One ``(window start, signal, symbol)`` line per closed 10-minute
    window of QRTZ and MELD, from the reciprocal indicator. A stream of
    ``lines`` (received_at, value) takes the place of the folder's stored ones."""
    stream, static = price_feed(spark, data_dir, px.WATCHED_SYMBOLS,
                             files_per_trigger=files_per_trigger, lines=lines)
    dirs = run_dirs(spark, "price_signal_stream", run_dir)
    return close_sum_windows(_reciprocal_lines).run(spark, stream, static, dirs)


def _fast_part(name: str):
    """A column's value on the last days of a window, else null (windows begin and
    end with a day, and so does each sum)."""
    return F.when(F.col("last_start_us") >= F.col("window_end_us") - F.lit(FAST_US), F.col(name))


def moving_average_windows(finish) -> WindowedStream:
    """40-day windows sliding daily: sums and counts of close for the whole
    window (slow) and for its last 10 days (fast)."""
    measures = {
        "slow_cents": lambda: F.sum("cents"),
        "slow_beyond": lambda: F.sum("beyond"),
        "slow_n": lambda: F.sum("n"),
        "fast_cents": lambda: F.sum(_fast_part("cents")),
        "fast_beyond": lambda: F.sum(_fast_part("beyond")),
        "fast_n": lambda: F.coalesce(F.sum(_fast_part("n")), F.lit(0)),
    }
    return WindowedStream(keys=["symbol"], size_us=SLOW_US, slide_us=MICROS_PER_DAY,
                          delay_us=DELAY_US, sums=CLOSE_SUMS, measures=measures, finish=finish)


def _means(closed: DataFrame) -> DataFrame:
    return closed.select("symbol", "window_start", "window_end", px.mean_price("fast").alias("fast"), px.mean_price("slow").alias("slow"))


def _average_lines(closed: DataFrame) -> DataFrame:
    comparison = px.compare_means()
    label = F.col("window_end") - F.expr("INTERVAL 1 DAY")
    return closed.select(px.format_signal(label, px.trade_signal(comparison, above="buy"),
                                          F.col("symbol")).alias("formatted_output"))


def stream_moving_averages(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Closed 40-day windows per symbol with their mean close and the mean
    close of their last 10 days."""
    stream, static = price_feed(spark, data_dir, need_close=True, files_per_trigger=files_per_trigger)
    dirs = run_dirs(spark, "stream_moving_averages", run_dir)
    return moving_average_windows(_means).run(spark, stream, static, dirs)


def moving_average_signal_stream(spark: SparkSession, data_dir: str,
                                 run_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """One signal line per closed 40-day window of QRTZ and MELD, labelled
    with the window's last day."""
    stream, static = price_feed(spark, data_dir, px.WATCHED_SYMBOLS, need_close=True,
                             files_per_trigger=files_per_trigger)
    dirs = run_dirs(spark, "moving_average_signal_stream", run_dir)
    return moving_average_windows(_average_lines).run(spark, stream, static, dirs)


def start_price_signal_stream(spark: SparkSession, data_dir: str | None, run_dir: str,
                              processing_time: str = "1 second", lines: DataFrame | None = None):
    """Run the reciprocal-indicator signal stream until stopped; closed
    windows' lines land under ``run_dir/output``."""
    stream, _ = price_feed(spark, data_dir, px.WATCHED_SYMBOLS, lines=lines)
    return close_sum_windows(_reciprocal_lines).start(stream, run_dirs(spark, "price_signal_stream", run_dir),
                                                      processing_time)


def start_moving_average_signal_stream(spark: SparkSession, data_dir: str | None, run_dir: str,
                                       processing_time: str = "1 second", lines: DataFrame | None = None):
    """Run the moving-average signal stream until stopped."""
    stream, _ = price_feed(spark, data_dir, px.WATCHED_SYMBOLS, need_close=True, lines=lines)
    dirs = run_dirs(spark, "moving_average_signal_stream", run_dir)
    return moving_average_windows(_average_lines).start(stream, dirs, processing_time)
