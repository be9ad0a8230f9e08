"""Event-time windows over a stream with an exact per-row lateness rule.

Rule: rows are taken in arrival order (``order_col``). A row's watermark is
``delay`` before the largest event time among rows that arrived strictly
earlier; the row is dropped from every window that ends at or before it. A
window is emitted once, when it ends at or before ``delay`` before the
largest event time seen so far.

Spark's built-in watermark moves once per micro-batch, so which late rows it
drops depends on where the batches happen to be cut. This job applies the
rule row by row inside each micro-batch (``foreachBatch``), so the output is
the same however the feed is batched and however often it is restarted.

Per micro-batch, all as DataFrame operations:

1. the arrival-order running maximum of event time, as a two-level scan:
   rows are bucketed by arrival-time quantiles (so a burst cannot make one
   bucket hot), each bucket scans its own rows with a window function, and
   a prefix over the per-bucket maxima (one row per bucket) adds the
   earlier buckets and the state carried from earlier batches. Rows that
   arrived before the last row of an earlier batch can't be placed any more;
   they are set aside under ``out_of_order``;
2. rows are summed per key, slide and first window that they aren't late for,
   and these sums, not the rows, are spread over the windows; sums and counts
   merge exactly with the open windows kept from earlier batches;
3. closed windows go to ``output/batch_id=N/attempt=A`` and open windows to
   ``state/open/v=N/attempt=A``; a marker ``state/committed/v=N-A`` holding
   what was seen so far is written last. A window is closed in this sense once
   a row arrives after the row that completes it, since rows of the same
   arrival time may still follow; readers add those that the last row
   completes. Readers take only committed
   attempts, and a batch already committed is skipped when Spark replays
   it, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.streaming.runner import RunDirs, committed_attempts, last_commit, run_available_now, start_stream

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
NO_TIME = -(2 ** 62)
BUCKET_ROWS = 250_000
MAX_BUCKETS = 2000


@dataclass(frozen=True)
class Seen:
    """What has arrived: the largest event time, the last arrival time, and the
    largest event time among rows that arrived before that."""

    max_us: int = NO_TIME
    last_us: int = NO_TIME
    before_us: int = NO_TIME


def arrival_profile(rows: DataFrame, time_col: str, order_col: str, seen: Seen = Seen()):
    """Arrival-time cut points splitting ``rows`` into about equal parts of
    ``BUCKET_ROWS`` rows, and what has been seen after them."""
    order, time = F.unix_micros(order_col), F.unix_micros(time_col)
    size, last, newest = rows.agg(F.count("*"), F.max(order), F.max(time)).first()
    if last is None:
        return [], seen
    buckets = min(MAX_BUCKETS, -(-size // BUCKET_ROWS))
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    cuts, before = rows.agg(F.percentile_approx(order, probs, 10_000), F.max(F.when(order < last, time))).first()
    known = seen.max_us if last > seen.last_us else seen.before_us
    return sorted(set(cuts or [])), Seen(max(seen.max_us, newest), max(last, seen.last_us),
                                         max(known, NO_TIME if before is None else before))


def arrival_watermarks(rows: DataFrame, time_col: str, order_col: str, delay_us: int,
                       seen: Seen = Seen(), cuts=None) -> DataFrame:
    """Add ``_t`` (event time), ``_r`` (arrival time), both in microseconds,
    and ``_wm``: ``delay_us`` before the largest event time among rows that
    arrived strictly earlier, those of ``seen`` included, as a two-level scan
    over arrival-time quantile buckets (``cuts``, computed when not given)."""
    x = rows.withColumn("_t", F.unix_micros(time_col)).withColumn("_r", F.unix_micros(order_col))
    if cuts is None:
        cuts, _ = arrival_profile(rows, time_col, order_col)
    if cuts:
        x = x.withColumn("_b", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("_r"))))
    else:
        x = x.withColumn("_b", F.lit(0))
    per_bucket = x.groupBy("_b").agg(F.max("_t").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_b", F.max("_bmax").over(before).alias("_prior_b"))
    in_bucket = Window.partitionBy("_b").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_prior_r", F.max("_t").over(in_bucket))
    x = x.join(F.broadcast(prior), "_b", "left")
    carried = F.when(F.col("_r") > seen.last_us, F.lit(seen.max_us)).otherwise(F.lit(seen.before_us))
    largest = F.greatest(carried, F.coalesce("_prior_b", F.lit(NO_TIME)), F.coalesce("_prior_r", F.lit(NO_TIME)))
    return x.withColumn("_wm", largest - F.lit(delay_us))


@dataclass
class WindowedStream:
    """Definition of one windowed job.

    ``sums`` maps names to aggregates of the rows, taken per key and slide
    (``last_start_us``, the start of the last window that holds them).
    ``measures`` maps names to aggregates of these sums for one window, which
    also see ``window_start_us`` and ``window_end_us``; they merge by ``sum``.
    ``finish`` turns closed windows (keys, window_start, window_end, measures)
    into output rows.
    """

    keys: list
    size_us: int
    slide_us: int
    delay_us: int
    sums: dict
    measures: dict
    finish: Callable[[DataFrame], DataFrame]
    time_col: str = "datetime"
    order_col: str = "received_at"

    def partials(self, rows: DataFrame, seen: Seen, cuts=None) -> DataFrame:
        x = arrival_watermarks(rows, self.time_col, self.order_col, self.delay_us, seen, cuts)
        last = F.col("_t") - F.pmod(F.col("_t"), F.lit(self.slide_us))
        open_after = F.col("_wm") - F.lit(self.size_us)  # later starts end after the watermark
        first_open = open_after - F.pmod(open_after, F.lit(self.slide_us)) + F.lit(self.slide_us)
        x = x.withColumn("last_start_us", last).withColumn(
            "first_start_us", F.greatest(F.col("last_start_us") - F.lit(self.size_us - self.slide_us), first_open))
        summed = x.where("first_start_us <= last_start_us").groupBy(*self.keys, "first_start_us", "last_start_us").agg(
            *[fn().alias(name) for name, fn in self.sums.items()])
        windows = summed.withColumn("window_start_us", F.explode(
            F.sequence("first_start_us", "last_start_us", F.lit(self.slide_us)))).withColumn(
            "window_end_us", F.col("window_start_us") + F.lit(self.size_us))
        return windows.groupBy(*self.keys, "window_start_us", "window_end_us").agg(
            *[fn().alias(name) for name, fn in self.measures.items()])

    def merge(self, parts: DataFrame) -> DataFrame:
        aggs = [F.sum(name).alias(name) for name in self.measures]
        return parts.groupBy(*self.keys, "window_start_us", "window_end_us").agg(*aggs)

    def finish_closed(self, closed: DataFrame) -> DataFrame:
        out = closed.withColumn("window_start", F.timestamp_micros("window_start_us")).withColumn(
            "window_end", F.timestamp_micros("window_end_us"))
        return self.finish(out)

    # -- one micro-batch ------------------------------------------------------
    def _seen(self, spark: SparkSession, dirs: RunDirs, commit: tuple[int, str]) -> Seen:
        return Seen(**spark.read.parquet(f"{dirs.state}/committed/v={commit[0]}-{commit[1]}").first().asDict())

    def process_batch(self, spark: SparkSession, dirs: RunDirs, rows: DataFrame, batch_id: int) -> None:
        markers = f"{dirs.state}/committed"
        last = last_commit(spark, markers)
        if last and last[0] >= batch_id:
            return
        seen, open_prev = Seen(), None
        if last:
            seen = self._seen(spark, dirs, last)
            open_prev = spark.read.parquet(f"{dirs.state}/open/v={last[0]}/attempt={last[1]}")
        attempt = uuid.uuid4().hex
        rows = rows.persist()
        try:
            too_early = rows.where(F.unix_micros(self.order_col) < seen.last_us)
            if last and not too_early.isEmpty():
                too_early.write.parquet(f"{dirs.root}/out_of_order/batch_id={batch_id}/attempt={attempt}")
            in_order = rows.where(F.unix_micros(self.order_col) >= seen.last_us)
            cuts, now = arrival_profile(in_order, self.time_col, self.order_col, seen)
            parts = self.partials(in_order, seen, cuts)
            if open_prev is not None:
                parts = parts.unionByName(open_prev)
            merged = self.merge(parts).persist()
            limit = now.before_us - self.delay_us
            closed = merged.where(F.col("window_end_us") <= F.lit(limit))
            still_open = merged.where(F.col("window_end_us") > F.lit(limit))
            self.give_out(spark, dirs, closed, last, batch_id, attempt)
            still_open.write.parquet(f"{dirs.state}/open/v={batch_id}/attempt={attempt}")
            spark.createDataFrame([(now.max_us, now.last_us, now.before_us)], "max_us long, last_us long, before_us long"
                                  ).coalesce(1).write.parquet(f"{markers}/v={batch_id}-{attempt}")
            merged.unpersist()
        finally:
            rows.unpersist()

    def give_out(self, spark: SparkSession, dirs: RunDirs, closed: DataFrame, last: tuple[int, str] | None,
                 batch_id: int, attempt: str) -> None:
        """Write what a batch closed; ``last`` is the commit before it."""
        self.finish_closed(closed).write.parquet(f"{dirs.output}/batch_id={batch_id}/attempt={attempt}")

    def emitted(self, spark: SparkSession, dirs: RunDirs, static_template: DataFrame) -> DataFrame:
        """Every window that is complete after the committed batches of this run
        folder."""
        committed = committed_attempts(spark, f"{dirs.state}/committed")
        paths = [f"{dirs.output}/batch_id={v}/attempt={a}" for v, a in sorted(committed.items())]
        if paths:
            last = max(committed.items())
            limit = self._seen(spark, dirs, last).max_us - self.delay_us
            waiting = spark.read.parquet(f"{dirs.state}/open/v={last[0]}/attempt={last[1]}")
            return spark.read.parquet(*paths).unionByName(
                self.finish_closed(waiting.where(F.col("window_end_us") <= F.lit(limit))))
        empty = self.merge(self.partials(static_template.limit(0), Seen(), []))
        return self.finish_closed(empty)

    def writer(self, stream: DataFrame, dirs: RunDirs):
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.process_batch(batch.sparkSession, dirs, batch, batch_id)

        return stream.writeStream.foreachBatch(handle).option("checkpointLocation", dirs.checkpoint)

    def run(self, spark: SparkSession, stream: DataFrame, static_template: DataFrame,
            dirs: RunDirs) -> DataFrame:
        """Run ``stream`` to the end of the available input and return every
        window emitted so far, in this run and earlier runs of ``dirs``."""
        run_available_now(self.writer(stream, dirs))
        return self.emitted(spark, dirs, static_template)

    def start(self, stream: DataFrame, dirs: RunDirs, processing_time: str = "1 second"):
        """Run ``stream`` until stopped; read results with ``emitted``."""
        return start_stream(self.writer(stream, dirs), processing_time)
