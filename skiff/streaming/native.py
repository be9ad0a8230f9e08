"""Streaming operators on Spark's built-in event-time watermark.

These compose like the batch transforms: parse, ``with_lateness``, a
windowed aggregate, a sink. Joining two windowed aggregates downstream of the
built-in watermark emits nothing on Spark 4.1 (the closed windows reach the
join already behind the watermark), so the indicator join runs in
``skiff.streaming.prices`` on the emitted windows instead. Spark moves the watermark
once per micro-batch, so a late row can still count when it arrives in the
same batch that advanced the watermark; ``skiff.streaming.event_windows``
applies the lateness rule row by row where the result must not depend on
batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skiff.operators import prices as px


def with_lateness(ticks: DataFrame, delay: str = "10 minutes", time_col: str = "datetime") -> DataFrame:
    """Declare the event-time column and how late rows may arrive."""
    return ticks.withWatermark(time_col, delay)


def window_close_sum(ticks: DataFrame, size: str = px.WINDOW) -> DataFrame:
    """Tumbling close sums per symbol; on a watermarked stream each window is
    emitted once in append mode."""
    return px.window_close_sum(ticks, size)


def reciprocal_indicators(ticks: DataFrame, size: str = px.WINDOW) -> DataFrame:
    """Per symbol and closed window: ``1000 / sum(close)``."""
    return px.reciprocal_indicator(window_close_sum(ticks, size))


def write_stream(df: DataFrame, fmt: str, checkpoint: str, path: str | None = None,
                 mode: str = "append") -> DataStreamWriter:
    """A configured sink: format, output mode, checkpoint and path."""
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    return w.option("path", path) if path else w
