"""A streaming source that follows one growing text file.

Its offsets are byte positions just after a line feed, so Spark's checkpoint says
exactly which lines were taken: a restarted stream reads again what was under way and
goes on from there. The file must only grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from skiff.sources.stores import locate

CHUNK_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20


@dataclass
class Span(InputPartition):
    """Bytes from ``start`` to ``end``; the lines that begin there are its own."""

    start: int
    end: int
    first: bool


class GrowingLog(DataSource):
    """Lines of the file at option ``path``, as (byte_offset, value)."""

    @classmethod
    def name(cls) -> str:
        return "growing_log"

    def schema(self) -> str:
        return "byte_offset long, value string"

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options["path"], int(self.options.get("splitbytes", SPLIT_BYTES)))


class LogReader(DataSourceStreamReader):
    def __init__(self, path: str, split_bytes: int) -> None:
        self.path, self.split_bytes, self.taken = path, split_bytes, 0

    def initialOffset(self) -> dict:
        return {"bytes": 0}

    def latestOffset(self) -> dict:
        """The end of the last whole line, sought backwards from the end of the file."""
        store, place = locate(self.path)
        end = store.get_file_info(place).size
        if not end:
            return {"bytes": self.taken}
        with store.open_input_file(place) as log:
            while end > self.taken:
                start = max(self.taken, end - CHUNK_BYTES)
                log.seek(start)
                found = log.read(end - start).rfind(b"\n")
                if found >= 0:
                    self.taken = start + found + 1
                    break
                end = start
        return {"bytes": self.taken}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        self.taken = max(self.taken, end["bytes"])
        cuts = range(start["bytes"], end["bytes"], self.split_bytes)
        return [Span(cut, min(cut + self.split_bytes, end["bytes"]), cut == start["bytes"]) for cut in cuts]

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        """A line belongs to the span that holds its first byte, wherever it ends."""
        store, place = locate(self.path)
        with store.open_input_file(place) as log:
            # A span's first line begins after a line feed, which may be the byte before it.
            position = partition.start if partition.first else partition.start - 1
            skipping = not partition.first
            log.seek(position)
            pending: list[bytes] = []
            begins = position
            while begins < partition.end:
                chunk = log.read(CHUNK_BYTES)
                if not chunk:
                    return
                *whole, rest = chunk.split(b"\n")
                offsets, values = [], []
                for piece in whole:
                    line = b"".join([*pending, piece])
                    pending = []
                    if skipping:
                        skipping = False
                    elif begins < partition.end:
                        offsets.append(begins)
                        values.append(line.decode("utf-8", "replace"))
                    begins += len(line) + 1
                pending.append(rest)
                if offsets:
                    yield pa.RecordBatch.from_arrays([pa.array(offsets, pa.int64()), pa.array(values, pa.string())],
                                                     names=["byte_offset", "value"])


def read_growing_log(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The whole lines of a log that is still being written, as a stream of
    (byte_offset, value): each line once, as soon as its line feed is there. Only line
    feeds end lines, and a line's offset is the place of its first byte. A task reads
    about ``split_bytes``."""
    spark.dataSource.register(GrowingLog)
    return spark.readStream.format("growing_log").option("path", path).option("splitBytes", split_bytes).load()
