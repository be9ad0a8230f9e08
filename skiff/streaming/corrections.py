"""Windowed sums that late rows correct instead of being lost.

The lateness rule, the state of open windows and the commits are those of
``event_windows``. A row that is too late for its window is summed apart, as a
correction. The latest sums of closed windows are kept in a table by day: a batch
rewrites only the days that it closes windows of or corrects, so its work depends on
what it changes, not on how long the stream has run. Rows whose window the batch
changed are marked ``changed``; these are what it gives out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import prices as px
from skiff.plans.prices import PARSED_TICKS_SQL
from skiff.streaming.event_windows import WindowedStream, arrival_watermarks
from skiff.streaming.prices import DELAY_US, TUMBLE_US, price_feed
from skiff.streaming.runner import RunDirs, committed_attempts, last_commit, run_dirs

PART = ("symbol string, window_start_us long, window_end_us long, close_cents long, beyond double, ticks long, "
        "late_cents long, late_beyond double, late_ticks long")
SUMS = [part.split()[0] for part in PART.split(", ")[3:]]


class CorrectedSums(WindowedStream):
    """Close sums per symbol and tumbling window, with late ticks apart."""

    def __init__(self) -> None:
        super().__init__(keys=["symbol"], size_us=TUMBLE_US, slide_us=TUMBLE_US, delay_us=DELAY_US,
                         sums={}, measures=dict.fromkeys(SUMS), finish=corrected)

    def partials(self, rows: DataFrame, seen, cuts=None) -> DataFrame:
        start = F.col("_t") - F.pmod(F.col("_t"), F.lit(self.size_us))
        late = F.col("window_end_us") <= F.col("_wm")
        x = arrival_watermarks(rows, self.time_col, self.order_col, self.delay_us, seen, cuts)
        x = x.withColumn("window_start_us", start).withColumn("window_end_us", start + F.lit(self.size_us))
        exact, beyond = px.cents(F.col("close")), px.beyond_cents(F.col("close"))
        return x.groupBy("symbol", "window_start_us", "window_end_us").agg(
            F.sum(F.when(~late, exact)).alias("close_cents"), F.sum(F.when(~late, beyond)).alias("beyond"),
            F.count_if(~late).alias("ticks"), F.sum(F.when(late, exact)).alias("late_cents"),
            F.sum(F.when(late, beyond)).alias("late_beyond"), F.count_if(late).alias("late_ticks"))

    def _days(self, spark: SparkSession, dirs: RunDirs, commit: tuple[int, str] | None) -> dict[str, str]:
        """Each day of the table and the batch folder that holds its latest rows."""
        if commit is None:
            return {}
        return dict(spark.read.parquet(f"{dirs.state}/days/v={commit[0]}/attempt={commit[1]}").collect())

    def give_out(self, spark, dirs, closed, last, batch_id, attempt) -> None:
        """Write the days that ``closed`` touches anew, with its sums merged in."""
        day = F.date_format(F.timestamp_micros("window_start_us"), "yyyy-MM-dd").alias("day")
        known = self._days(spark, dirs, last)
        touched = [r.day for r in closed.select(day).distinct().collect()]
        parts = closed.withColumn("changed", F.lit(True))
        earlier = [f"{known[d]}/day={d}" for d in touched if d in known]
        if earlier:
            kept = spark.read.schema(PART).parquet(*earlier).withColumn("changed", F.lit(False))
            parts = parts.unionByName(kept)
        merged = parts.groupBy("symbol", "window_start_us", "window_end_us").agg(
            *[F.sum(name).alias(name) for name in SUMS], F.max("changed").alias("changed"))
        folder = f"{dirs.output}/batch_id={batch_id}/attempt={attempt}"
        merged.select("*", day).repartitionByRange("day", "symbol").write.partitionBy("day").parquet(folder)
        current = {**known, **dict.fromkeys(touched, folder)}
        spark.createDataFrame(list(current.items()), "day string, folder string").coalesce(1).write.parquet(
            f"{dirs.state}/days/v={batch_id}/attempt={attempt}")

    def emitted(self, spark: SparkSession, dirs: RunDirs, static_template: DataFrame | None = None) -> DataFrame:
        """The latest sum of every window that is complete by now."""
        last = last_commit(spark, f"{dirs.state}/committed")
        if last is None:
            return self.finish_closed(spark.createDataFrame([], PART))
        limit = self._seen(spark, dirs, last).max_us - self.delay_us
        waiting = spark.read.schema(PART).parquet(f"{dirs.state}/open/v={last[0]}/attempt={last[1]}")
        sums = waiting.where(F.col("window_end_us") <= F.lit(limit))
        days = [f"{folder}/day={day}" for day, folder in self._days(spark, dirs, last).items()]
        if days:
            sums = sums.unionByName(spark.read.schema(PART).parquet(*days))
        return self.finish_closed(sums)

    def given_out(self, spark: SparkSession, dirs: RunDirs) -> DataFrame:
        """Everything given out so far, by batch: a window's sum when it closed, and again
        after each batch whose late ticks changed it."""
        committed = sorted(committed_attempts(spark, f"{dirs.state}/committed").items())
        paths = [f"{dirs.output}/batch_id={batch}/attempt={attempt}" for batch, attempt in committed]
        schema = f"{PART}, changed boolean, batch_id long"
        rows = spark.read.schema(schema).option("basePath", dirs.output).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return self.finish_closed(rows.where("changed"))


def corrected(closed: DataFrame) -> DataFrame:
    """Sums of closed windows without and with their late ticks. ``first_sum`` is null
    for a window whose ticks all came late. A ``batch_id`` stays."""
    def total(a: str, b: str):
        return F.when(F.col(a).isNotNull() | F.col(b).isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))

    batch = [name for name in closed.columns if name == "batch_id"]
    return closed.select(*batch, "symbol", "window_start", "window_end",
                         px.price_sum(F.col("close_cents"), F.col("beyond")).alias("first_sum"),
                         px.price_sum(total("close_cents", "late_cents"), total("beyond", "late_beyond")).alias("close_sum"),
                         "late_ticks")


def corrected_window_sums(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """10-minute close sums per symbol: each complete window's sum when it closed, its sum
    with late ticks, and how many came late. With the same ``run_dir`` a later run goes on
    where the last one stopped, and no tick counts twice."""
    stream, static = price_feed(spark, data_dir, files_per_trigger=files_per_trigger)
    return CorrectedSums().run(spark, stream, static, run_dirs(spark, "corrected_window_sums", run_dir))


CORRECTED_WINDOW_SUMS_SQL = f"""
WITH {PARSED_TICKS_SQL},
kept AS (SELECT *, to_timestamp(floor(epoch(datetime) / 600) * 600)::TIMESTAMP AS w FROM ticks
         WHERE symbol IS NOT NULL AND datetime IS NOT NULL),
arrivals AS (SELECT received_at, max(datetime) AS t FROM kept GROUP BY received_at),
earlier AS (SELECT received_at, max(t) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM arrivals),
judged AS (SELECT k.*, coalesce(w + INTERVAL 20 MINUTE <= seen, false) AS late FROM kept k JOIN earlier USING (received_at))
SELECT symbol, w, w + INTERVAL 10 MINUTE, sum(round(close * 100)::BIGINT) FILTER (NOT late) / 100.0,
       sum(round(close * 100)::BIGINT) / 100.0, count(*) FILTER (late)
FROM judged GROUP BY symbol, w HAVING w + INTERVAL 20 MINUTE <= (SELECT max(datetime) FROM kept)
"""
