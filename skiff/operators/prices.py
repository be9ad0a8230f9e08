"""Price-bar transforms: windowed close sums, the reciprocal indicator,
true moving averages, signals and their text form.

Prices have at most two decimals, so sums are taken in integer cents: exact,
and the same whatever the order or partitioning of the input. Averages are
compared as fractions (sum_a * n_b versus sum_b * n_a), so floating-point
rounding never decides a signal. Numbers too large for exact cents, as a broken
feed may send, are summed beside them as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.session import lookup_side

WATCHED_SYMBOLS = ("QRTZ", "MELD")
WINDOW = "10 minutes"
INDICATOR_SCALE = 1000.0
PRICE_LIMIT = 1e12


def cents(c: Column) -> Column:
    """A price with at most two decimals as exact integer cents; null for numbers
    of ``PRICE_LIMIT`` and more, which ``beyond_cents`` gives."""
    return F.when(F.abs(c) < PRICE_LIMIT, F.round(c * 100).cast("long"))


def beyond_cents(c: Column) -> Column:
    """A number that ``cents`` leaves out, else null."""
    return F.when(F.abs(c) >= PRICE_LIMIT, c)


def price_sum(c: Column, beyond: Column) -> Column:
    """The sum of prices, from their sums in cents and beyond them."""
    exact = c / 100.0
    return F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)


def valid_ticks(ticks: DataFrame, need_close: bool = False) -> DataFrame:
    cond = F.col("symbol").isNotNull() & F.col("datetime").isNotNull()
    if need_close:
        cond = cond & F.col("close").isNotNull()
    return ticks.where(cond)


def filter_symbols(ticks: DataFrame, symbols=WATCHED_SYMBOLS) -> DataFrame:
    return ticks.where(F.col("symbol").isin(list(symbols)))


def window_close_sum(ticks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Sum of close per symbol and tumbling window (null when all closes are
    null); repeated bars count each time."""
    w = F.window("datetime", size)
    return (valid_ticks(ticks).groupBy("symbol", w.alias("w"))
            .agg(F.sum(cents(F.col("close"))).alias("close_cents"), F.sum(beyond_cents(F.col("close"))).alias("beyond"))
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    price_sum(F.col("close_cents"), F.col("beyond")).alias("close_sum")))


def reciprocal(close_sum: Column, scale: float = INDICATOR_SCALE) -> Column:
    """``scale / close_sum``; null when the sum is null or 0."""
    return F.when(close_sum != 0, F.lit(scale) / close_sum)


def reciprocal_indicator(sums: DataFrame, scale: float = INDICATOR_SCALE) -> DataFrame:
    return sums.select("symbol", "window_start", "window_end",
                       reciprocal(F.col("close_sum"), scale).alias("indicator"))


def compare(fast: Column, slow: Column) -> Column:
    """``10MA_Above``, ``10MA_Below`` or ``Equal`` (nulls included)."""
    return (F.when(fast > slow, "10MA_Above").when(fast < slow, "10MA_Below").otherwise("Equal"))


def compare_means() -> Column:
    """Exact comparison of the fast and the slow mean, from the columns that
    ``daily_moving_averages`` returns; means beyond exact cents compare as they are."""
    part = lambda name: F.col(name).cast("decimal(38,0)")
    a, b = part("fast_cents") * part("slow_n"), part("slow_cents") * part("fast_n")
    large = compare(mean_price("fast"), mean_price("slow"))
    exact = F.when(a > b, "10MA_Above").when(a < b, "10MA_Below").otherwise("Equal")
    known = (F.col("fast_n") > 0) & (F.col("slow_n") > 0)
    return (F.when(~known, "Equal").when(F.col("fast_beyond").isNotNull() | F.col("slow_beyond").isNotNull(), large)
            .otherwise(exact))


def mean_price(span: str) -> Column:
    """The mean close of a span, ``fast`` or ``slow``; null without a close."""
    n = F.col(f"{span}_n")
    exact = F.try_divide(F.col(f"{span}_cents"), n) / 100.0
    return F.when(F.col(f"{span}_beyond").isNull(), exact).otherwise(
        F.try_divide(price_sum(F.col(f"{span}_cents"), F.col(f"{span}_beyond")), n))


def trade_signal(comparison: Column, above: str) -> Column:
    """``above`` (buy or sell) for 10MA_Above, the other one for 10MA_Below,
    hold for Equal."""
    below = "sell" if above == "buy" else "buy"
    return (F.when(comparison == "10MA_Above", above)
            .when(comparison == "10MA_Below", below).otherwise("hold"))


def reciprocal_signals(indicators: DataFrame) -> DataFrame:
    """Signals from the reciprocal indicator, whose fast and slow forms share
    one formula (so every row compares equal). A higher reciprocal means a
    lower price, so "above" sells."""
    out = indicators.select("symbol", "window_start", F.col("indicator").alias("fast"),
                            F.col("indicator").alias("slow"))
    out = out.withColumn("comparison", compare(F.col("fast"), F.col("slow")))
    return out.withColumn("signal", trade_signal(F.col("comparison"), above="sell"))


def align_symbols(indicators: DataFrame, symbols=WATCHED_SYMBOLS) -> DataFrame:
    """Both symbols' fast and slow indicators on one row per window, for
    windows where every symbol has a row."""
    rows = filter_symbols(indicators, symbols)
    aggs = []
    for s in symbols:
        name = s.lower()
        value = F.max(F.when(F.col("symbol") == s, F.col("indicator")))
        aggs += [value.alias(f"{name}_fast"), value.alias(f"{name}_slow"),
                 F.count(F.when(F.col("symbol") == s, 1)).alias(f"__{name}_rows")]
    grouped = rows.groupBy("window_start", "window_end").agg(*aggs)
    present = None
    for s in symbols:
        c = F.col(f"__{s.lower()}_rows") > 0
        present = c if present is None else present & c
    keep = [c for c in grouped.columns if not c.startswith("__")]
    return grouped.where(present).select(*keep)


def daily_moving_averages(ticks: DataFrame, fast_days: int = 10, slow_days: int = 40) -> DataFrame:
    """Trailing ``fast_days`` and ``slow_days`` mean close per symbol and day
    with ticks. Ticks are first summed per (symbol, day), so the window
    function sorts one row per symbol and day."""
    daily = (valid_ticks(ticks, need_close=True)
             .groupBy("symbol", F.to_date("datetime").alias("day"))
             .agg(F.sum(cents(F.col("close"))).alias("cents"), F.sum(beyond_cents(F.col("close"))).alias("beyond"),
                  F.count(F.lit(1)).alias("n"))
             .withColumn("d", F.unix_date("day")))
    return _trailing_sums(daily, "d", fast_days, slow_days)


def _trailing_sums(daily: DataFrame, number: str, fast_days: int, slow_days: int) -> DataFrame:
    """Sums of cents, beyond and n over the fast and the slow span ending with each
    day, days being counted by ``number``."""
    by_day = Window.partitionBy("symbol").orderBy(number)
    spans = {"fast": by_day.rangeBetween(-(fast_days - 1), 0), "slow": by_day.rangeBetween(-(slow_days - 1), 0)}
    return daily.select("symbol", "day", *[F.sum(name).over(span).alias(f"{key}_{name}")
                                           for key, span in spans.items() for name in ("cents", "beyond", "n")])


def moving_average_signals(averages: DataFrame) -> DataFrame:
    """Buy when the fast mean is above the slow one, sell when below, hold
    when equal, compared exactly."""
    comparison = compare_means()
    return averages.select(
        "symbol", "day",
        mean_price("fast").alias("fast"),
        mean_price("slow").alias("slow"),
        comparison.alias("comparison"),
        trade_signal(comparison, above="buy").alias("signal"))


def format_signal(label: Column, signal: Column, symbol: Column) -> Column:
    """``(<yyyy-MM-dd HH:mm:ss> <signal> <symbol>)``."""
    return F.concat(F.lit("("), F.date_format(label, "yyyy-MM-dd HH:mm:ss"), F.lit(" "),
                    signal, F.lit(" "), symbol, F.lit(")"))


def late_bar_counts(ticks: DataFrame, size_us: int, delay_us: int) -> DataFrame:
    """Per symbol: bars, and bars that arrive too late for their tumbling
    window (it ends at or before the delay behind the largest event time
    received strictly earlier), as a feed-quality report."""
    from skiff.streaming.event_windows import arrival_watermarks

    rows = arrival_watermarks(valid_ticks(ticks).select("received_at", "symbol", "datetime"),
                              "datetime", "received_at", delay_us)
    window_end = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us)) + F.lit(size_us)
    late = window_end <= F.col("_wm")
    return (rows.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), F.count(F.when(late, 1)).alias("late_bars"))
            .withColumn("late_share", F.try_divide(F.col("late_bars"), F.col("bars"))))


def closing_prices(ticks: DataFrame) -> DataFrame:
    """Close of the last bar of each symbol and day: the largest datetime, then
    the latest to arrive, then the largest close."""
    last = F.max(F.struct("datetime", "received_at", "close"))
    return (valid_ticks(ticks, need_close=True).groupBy("symbol", F.to_date("datetime").alias("day"))
            .agg(last.alias("last")).select("symbol", "day", F.col("last.close").alias("price")))


def backtest(signals: DataFrame, prices: DataFrame) -> DataFrame:
    """Return of following each symbol's daily signals, and of holding it.

    After a day's signal the symbol is held (buy), not held (sell) or as before
    (hold; at first not held). trades counts the changes. A held day's factor is
    the next day's price over its own. Divisions by 0 give null."""
    by_day = Window.partitionBy("symbol").orderBy("day")
    told = F.when(F.col("signal") != "hold", F.col("signal") == "buy")
    days = signals.join(prices, ["symbol", "day"]).select(
        "symbol", "day", "price", F.coalesce(F.last(told, ignorenulls=True).over(by_day), F.lit(False)).alias("held"),
        F.lead("price").over(by_day).alias("next"))
    days = days.withColumn("trade", F.col("held") != F.lag("held", 1, False).over(by_day))
    earning = F.col("held") & F.col("next").isNotNull()
    growth = F.coalesce(F.product(F.when(earning, F.try_divide("next", "price"))), F.lit(1.0))
    return days.groupBy("symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_if("trade").alias("trades"),
        F.when(F.count_if(earning & (F.col("price") == 0)) == 0, growth - 1).alias("strategy_return"),
        (F.try_divide(F.max_by("price", "day"), F.min_by("price", "day")) - 1).alias("holding_return"))


def moving_average_crossings(ticks: DataFrame, calendar: DataFrame, fast_days: int = 10, slow_days: int = 40) -> DataFrame:
    """Days on which a symbol's fast mean close passes its slow one, as buys (now
    above) and sells (now below).

    Days are the trading days of ``calendar`` (day), with or without ticks, from the
    symbol's first tick to its last; ticks on other days don't count. Days with no
    close in the fast span, or with equal means, are passed over: a crossing is judged
    against the last day before them. Ticks are summed per symbol and day first, so all
    later steps see at most one row per symbol and trading day."""
    days = lookup_side(calendar.select("day", F.row_number().over(Window.orderBy("day")).alias("number")))
    sums = (valid_ticks(ticks, need_close=True).groupBy("symbol", F.to_date("datetime").alias("day"))
            .agg(F.sum(cents(F.col("close"))).alias("cents"), F.sum(beyond_cents(F.col("close"))).alias("beyond"),
                 F.count(F.lit(1)).alias("n")).join(days, "day").drop("day"))
    following = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    steps = F.sequence(F.lit(0), F.coalesce(following - F.col("number") - 1, F.lit(0)))
    own = F.col("step") == 0
    filled = sums.withColumn("steps", steps).withColumn("step", F.explode("steps")).select(
        "symbol", (F.col("number") + F.col("step")).alias("number"),
        *[F.when(own, F.col(name)).alias(name) for name in ("cents", "beyond")], F.when(own, F.col("n")).otherwise(0).alias("n"))
    means = _trailing_sums(filled.join(days, "number"), "number", fast_days, slow_days)
    told = means.select("symbol", "day", mean_price("fast").alias("fast"), mean_price("slow").alias("slow"),
                        compare_means().alias("comparison")).where("comparison != 'Equal'")
    before = F.lag("comparison").over(Window.partitionBy("symbol").orderBy("day"))
    return (told.withColumn("before", before).where("comparison != before")
            .select("symbol", "day", "fast", "slow", trade_signal(F.col("comparison"), above="buy").alias("signal")))


def due_bars(calendar: DataFrame, minutes: int = 15) -> DataFrame:
    """The bars that a calendar (day, opens_at, closes_at) calls for: each one's start,
    its number, and the starts of the bars before and after it."""
    starts = F.sequence("opens_at", F.expr("closes_at - interval 1 microsecond"), F.expr(f"interval {minutes} minutes"))
    bars = calendar.where("opens_at < closes_at").select(F.explode(starts).alias("bar")).distinct()
    in_order = Window.orderBy("bar")
    return bars.select("bar", F.row_number().over(in_order).alias("number"),
                       F.lag("bar").over(in_order).alias("before"), F.lead("bar").over(in_order).alias("after"))


def missing_bars(ticks: DataFrame, calendar: DataFrame, minutes: int = 15) -> DataFrame:
    """Gaps in each symbol's bars, as ranges to fetch again: the first and last missing
    bar and how many are missing. A bar has arrived with a non-null close; only bars due
    between a symbol's first and last arrived bar can be missing.

    Arrived bars are numbered by the calendar and compared with the one before, so
    missing bars are counted without being built."""
    due = lookup_side(due_bars(calendar, minutes))
    arrived = (valid_ticks(ticks, need_close=True).select("symbol", F.col("datetime").alias("bar")).distinct().join(due, "bar"))
    in_order = Window.partitionBy("symbol").orderBy("number")
    gaps = arrived.select("symbol", F.lag("after").over(in_order).alias("first_bar"), F.col("before").alias("last_bar"),
                          (F.col("number") - F.lag("number").over(in_order) - 1).cast("long").alias("bars"))
    return gaps.where("bars > 0")
