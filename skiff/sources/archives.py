"""Lines of text files that are delivered in zip archives."""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.sources.stores import locate

ARCHIVED_LINES = "archive string, file_name string, line_no long, line string, fault string"
BATCH_BYTES = 4 << 20
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ValueError)  # ValueError: places outside the file


def _batch(archive: str, name: str | None, first: int | None, lines: list, fault: str | None = None) -> pa.RecordBatch:
    n = len(lines)
    numbers = [None] * n if first is None else range(first, first + n)
    return pa.RecordBatch.from_arrays(
        [pa.array([archive] * n, pa.string()), pa.array([name] * n, pa.string()), pa.array(numbers, pa.int64()),
         pa.array(lines, pa.string()), pa.array([fault] * n, pa.string())],
        names=["archive", "file_name", "line_no", "line", "fault"])


def _fault(source) -> str | None:
    """Why a file can't be unpacked whole, if so."""
    try:
        with zipfile.ZipFile(source) as files:
            damaged = files.testzip()
        return damaged and f"{damaged} is damaged"
    except DAMAGE as error:
        return f"{type(error).__name__}: {error}"


def _unpack(archive: str, source) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(source) as files:
        for member in files.infolist():
            if member.is_dir():
                continue
            with files.open(member) as text:
                lines, size, first = [], 0, 1
                for line in text:
                    lines.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
                    size += len(line)
                    if size >= BATCH_BYTES:
                        yield _batch(archive, member.filename, first, lines)
                        lines, size, first = [], 0, first + len(lines)
                yield _batch(archive, member.filename, first, lines)


def read_zipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files packed in the ``*.zip`` archives of ``folder``, as
    (archive, file_name, line_no, line, fault), line_no counting from 1 in each file.
    Only line feeds end lines; bytes that are not UTF-8 become U+FFFD.

    A file that is no archive, or a damaged or encrypted one, gives a single row with
    its name and ``fault``, and no lines. Archives are read as streams, each by one task
    and twice: first to check it, so that no part of a damaged one is taken for the whole."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name in zip(batch["path"].to_pylist(), batch["name"].to_pylist()):
                store, place = locate(path)
                with store.open_input_file(place) as source:
                    fault = _fault(source)
                    yield from [_batch(name, None, None, [None], fault)] if fault else _unpack(name, source)

    # Only names are taken from the listing; Spark leaves the contents unread.
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return found.select(F.col("_metadata.file_path").alias("path"), F.element_at(F.split(uri, "/"), -1).alias("name")
                        ).mapInArrow(unpack, ARCHIVED_LINES)
