"""Two live price feeds joined bar by bar, to follow one price relative to the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators.prices import WATCHED_SYMBOLS, filter_symbols, valid_ticks
from skiff.plans.prices import PARSED_TICKS_SQL
from skiff.session import ensure_utc
from skiff.sources.feeds import parse_tick_lines
from skiff.sources.tables import stream_table
from skiff.streaming.runner import batches, run_available_now, run_dirs, write_batch

PATIENCE = "10 minutes"
PAIRS = ("datetime timestamp, qrtz_received_at timestamp, meld_received_at timestamp, "
         "qrtz_close double, meld_close double, ratio double")


def pair_ticks(left: DataFrame, right: DataFrame, names=("left", "right"), patience: str = PATIENCE) -> DataFrame:
    """Ticks of two streams (received_at, datetime, close) with the same datetime that
    arrive within ``patience`` of each other, whichever comes first.

    Each stream must be in the order of received_at; one may be read ahead of the
    other. Both sides wait in the state store, and the slower stream's arrival time
    says when no partner can come any more and a tick is forgotten."""
    def side(ticks: DataFrame, name: str) -> DataFrame:
        return ticks.select(F.col("datetime").alias(f"{name}_datetime"), F.col("received_at").alias(f"{name}_received_at"),
                            F.col("close").alias(f"{name}_close")).withWatermark(f"{name}_received_at", "0 seconds")

    a, b = names
    joined = side(left, a).join(side(right, b), F.expr(f"""{a}_datetime = {b}_datetime
        and {b}_received_at between {a}_received_at - interval {patience} and {a}_received_at + interval {patience}"""))
    return joined.select(F.col(f"{a}_datetime").alias("datetime"), f"{a}_received_at", f"{b}_received_at", f"{a}_close", f"{b}_close",
                         F.try_divide(f"{a}_close", f"{b}_close").alias("ratio"))


def symbol_pair_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Every pair of a QRTZ and a MELD bar of the same time, once, with the ratio of
    their closes (null if MELD's is 0). With the same ``run_dir`` a later run goes on
    where the last one stopped; ticks that still wait for a partner are kept."""
    ensure_utc(spark)
    dirs = run_dirs(spark, "symbol_pair_stream", run_dir)
    feeds = [filter_symbols(valid_ticks(parse_tick_lines(stream_table(spark, data_dir, "tick_lines", files_per_trigger)), need_close=True), [symbol])
             for symbol in WATCHED_SYMBOLS]
    pairs = pair_ticks(*feeds, names=[symbol.lower() for symbol in WATCHED_SYMBOLS])
    run_available_now(pairs.writeStream.foreachBatch(lambda batch, number: write_batch(batch, dirs.output, number))
                      .option("checkpointLocation", dirs.checkpoint))
    return batches(spark, dirs.output, PAIRS)


SYMBOL_PAIR_STREAM_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT q.datetime, q.received_at, m.received_at, q.close, m.close, CASE WHEN m.close <> 0 THEN q.close / m.close END
FROM ticks q JOIN ticks m ON q.datetime = m.datetime AND q.symbol = 'QRTZ' AND m.symbol = 'MELD'
  AND q.close IS NOT NULL AND m.close IS NOT NULL
  AND m.received_at BETWEEN q.received_at - INTERVAL 10 MINUTE AND q.received_at + INTERVAL 10 MINUTE
"""
