"""Price jobs in batch over the replayed price-bar feed (``tick_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiff.operators import prices as px
from skiff.session import ensure_utc
from skiff.sources.feeds import parse_tick_lines as parse_lines
from skiff.sources.tables import read_table


def _ticks(spark, data_dir):
    ensure_utc(spark)
    return parse_lines(read_table(spark, data_dir, "tick_lines"))


def parse_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-bar lines as typed ticks."""
    return _ticks(spark, data_dir)


def window_close_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of close per symbol and 10-minute window."""
    return px.window_close_sum(_ticks(spark, data_dir))


def reciprocal_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 / close sum per symbol and 10-minute window."""
    return px.reciprocal_indicator(window_close_sum(spark, data_dir))


def reciprocal_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy, sell or hold per symbol and window from the reciprocal indicator."""
    return px.reciprocal_signals(reciprocal_indicator(spark, data_dir))


def align_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """QRTZ and MELD indicators side by side per 10-minute window."""
    return px.align_symbols(reciprocal_indicator(spark, data_dir))


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 10-day and 40-day mean close per symbol and day."""
    avgs = px.daily_moving_averages(_ticks(spark, data_dir))
    return px.moving_average_signals(avgs).select("symbol", "day", "fast", "slow")


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy, sell or hold per symbol and day from the two moving averages."""
    return px.moving_average_signals(px.daily_moving_averages(_ticks(spark, data_dir)))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# batch price jobs return; tests compare each job with it.

DECIMAL_SQL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

PARSED_TICKS_SQL = f"""
f AS (SELECT received_at, string_split(value, '\t') AS p FROM tick_lines),
ticks AS (
  SELECT received_at, nullif(p[1], '') AS symbol,
    CASE WHEN regexp_full_match(coalesce(p[2], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_CAST(p[2] AS TIMESTAMP) END AS datetime,
    CASE WHEN regexp_full_match(coalesce(p[3], ''), {DECIMAL_SQL}) THEN TRY_CAST(p[3] AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(coalesce(p[4], ''), {DECIMAL_SQL}) THEN TRY_CAST(p[4] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(coalesce(p[5], ''), {DECIMAL_SQL}) THEN TRY_CAST(p[5] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(coalesce(p[6], ''), {DECIMAL_SQL}) THEN TRY_CAST(p[6] AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(coalesce(p[7], ''), {DECIMAL_SQL}) THEN TRY_CAST(p[7] AS DOUBLE) END AS volume
  FROM f
),
sums AS (
  SELECT symbol, to_timestamp(floor(epoch(datetime) / 600) * 600)::TIMESTAMP AS window_start,
         to_timestamp(floor(epoch(datetime) / 600) * 600 + 600)::TIMESTAMP AS window_end,
         sum(round(close * 100)::BIGINT) / 100.0 AS close_sum
  FROM ticks WHERE symbol IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2, 3
),
ind AS (
  SELECT symbol, window_start, window_end,
         CASE WHEN close_sum <> 0 THEN 1000.0 / close_sum END AS indicator FROM sums
),
daily AS (
  SELECT symbol, CAST(datetime AS DATE) AS day, sum(round(close * 100)::BIGINT) AS c, count(*) AS n
  FROM ticks WHERE symbol IS NOT NULL AND datetime IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2
),
avgs AS (
  SELECT symbol, day,
    sum(c) OVER w10 AS fc, sum(n) OVER w10 AS fn, sum(c) OVER w40 AS sc, sum(n) OVER w40 AS sn
  FROM daily
  WINDOW w10 AS (PARTITION BY symbol ORDER BY day RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW),
         w40 AS (PARTITION BY symbol ORDER BY day RANGE BETWEEN INTERVAL 39 DAYS PRECEDING AND CURRENT ROW)
)
"""

PARSE_TICK_LINES_SQL = f"WITH {PARSED_TICKS_SQL} SELECT * FROM ticks"

WINDOW_CLOSE_SUM_SQL = f"WITH {PARSED_TICKS_SQL} SELECT * FROM sums"

RECIPROCAL_INDICATOR_SQL = f"WITH {PARSED_TICKS_SQL} SELECT * FROM ind"

RECIPROCAL_SIGNALS_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT symbol, window_start, indicator AS fast, indicator AS slow,
  CASE WHEN indicator > indicator THEN '10MA_Above' WHEN indicator < indicator THEN '10MA_Below'
       ELSE 'Equal' END AS comparison,
  CASE WHEN indicator > indicator THEN 'sell' WHEN indicator < indicator THEN 'buy' ELSE 'hold' END AS signal
FROM ind
"""

ALIGN_SYMBOLS_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT q.window_start, q.window_end, q.indicator AS qrtz_fast, q.indicator AS qrtz_slow,
       m.indicator AS meld_fast, m.indicator AS meld_slow
FROM ind q JOIN ind m ON q.window_start = m.window_start
WHERE q.symbol = 'QRTZ' AND m.symbol = 'MELD'
"""

DAILY_MOVING_AVERAGES_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT symbol, day, fc / fn / 100.0 AS fast, sc / sn / 100.0 AS slow FROM avgs
"""

MOVING_AVERAGE_SIGNALS_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT symbol, day, fc / fn / 100.0 AS fast, sc / sn / 100.0 AS slow,
  CASE WHEN fc::HUGEINT * sn > sc::HUGEINT * fn THEN '10MA_Above'
       WHEN fc::HUGEINT * sn < sc::HUGEINT * fn THEN '10MA_Below' ELSE 'Equal' END AS comparison,
  CASE WHEN fc::HUGEINT * sn > sc::HUGEINT * fn THEN 'buy'
       WHEN fc::HUGEINT * sn < sc::HUGEINT * fn THEN 'sell' ELSE 'hold' END AS signal
FROM avgs
"""


def late_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bars received and bars too late for their 10-minute window
    under a 10-minute delay, in arrival order."""
    ten_minutes = 10 * 60 * 1_000_000
    return px.late_bar_counts(_ticks(spark, data_dir), ten_minutes, ten_minutes)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: return of following its moving-average signals, against
    simply holding it."""
    return px.backtest(moving_average_signals(spark, data_dir), px.closing_prices(_ticks(spark, data_dir)))


SIGNAL_BACKTEST_SQL = f"""
WITH signals AS ({MOVING_AVERAGE_SIGNALS_SQL}),
{PARSED_TICKS_SQL},
closes AS (
  SELECT symbol, CAST(datetime AS DATE) AS day, close AS price FROM ticks
  WHERE symbol IS NOT NULL AND datetime IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(datetime AS DATE)
                             ORDER BY datetime DESC, received_at DESC, close DESC) = 1
),
held AS (
  SELECT symbol, day, price, lead(price) OVER w AS next,
         coalesce(last_value(CASE signal WHEN 'buy' THEN true WHEN 'sell' THEN false END IGNORE NULLS) OVER w, false) AS held
  FROM signals JOIN closes USING (symbol, day) WINDOW w AS (PARTITION BY symbol ORDER BY day)
),
days AS (SELECT *, held <> lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY day) AS trade FROM held)
SELECT symbol, min(day), max(day), count(*) FILTER (WHERE trade),
  CASE WHEN count(*) FILTER (WHERE held AND next IS NOT NULL AND price = 0) = 0
       THEN coalesce(product(next / price) FILTER (WHERE held AND next IS NOT NULL), 1) - 1 END,
  arg_max(price, day) / nullif(arg_min(price, day), 0) - 1
FROM days GROUP BY symbol
"""


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a symbol's 10-day mean close crosses its 40-day mean, in trading days."""
    return px.moving_average_crossings(_ticks(spark, data_dir), read_table(spark, data_dir, "trading_days"))


MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH {PARSED_TICKS_SQL},
days AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM trading_days),
counted AS (
  SELECT symbol, k, sum(round(close * 100)::BIGINT) AS c, count(*) AS n FROM ticks JOIN days ON CAST(datetime AS DATE) = day
  WHERE symbol IS NOT NULL AND close IS NOT NULL GROUP BY ALL
),
spans AS (SELECT symbol, min(k) AS a, max(k) AS b FROM counted GROUP BY ALL),
means AS (
  SELECT symbol, day, sum(c) FILTER (t.k > d.k - 10) AS fc, sum(n) FILTER (t.k > d.k - 10) AS fn, sum(c) AS sc, sum(n) AS sn
  FROM spans JOIN days d ON d.k BETWEEN a AND b JOIN counted t USING (symbol) WHERE t.k BETWEEN d.k - 39 AND d.k GROUP BY ALL
),
sides AS (SELECT *, sign(fc::HUGEINT * sn - sc::HUGEINT * fn) AS side FROM means WHERE fn > 0 AND fc::HUGEINT * sn <> sc::HUGEINT * fn)
SELECT symbol, day, fc / fn / 100.0, sc / sn / 100.0, CASE WHEN side > 0 THEN 'buy' ELSE 'sell' END
FROM sides QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY day)
"""


def missing_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of 15-minute bars that the trading calendar calls for and that never arrived."""
    return px.missing_bars(_ticks(spark, data_dir), read_table(spark, data_dir, "trading_days"))


MISSING_PRICE_BARS_SQL = f"""
WITH {PARSED_TICKS_SQL},
due AS (
  SELECT DISTINCT bar FROM (SELECT unnest(range(opens_at::TIMESTAMP, closes_at::TIMESTAMP, INTERVAL 15 MINUTE)) AS bar FROM trading_days)
),
arrived AS (SELECT DISTINCT symbol, bar FROM ticks JOIN due ON datetime = bar WHERE symbol IS NOT NULL AND close IS NOT NULL),
spans AS (SELECT symbol, min(bar) AS a, max(bar) AS b FROM arrived GROUP BY symbol),
expected AS (SELECT symbol, bar FROM spans JOIN due ON bar BETWEEN a AND b),
marked AS (
  SELECT e.symbol, e.bar, r.bar IS NULL AS missing, count(r.bar) OVER (PARTITION BY e.symbol ORDER BY e.bar) AS gap
  FROM expected e LEFT JOIN arrived r ON r.symbol = e.symbol AND r.bar = e.bar
)
SELECT symbol, min(bar), max(bar), count(*) FROM marked WHERE missing GROUP BY symbol, gap
"""
