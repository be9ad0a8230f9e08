"""Running a stream over the input available now, and the folders it uses.

Each run has one folder: ``checkpoint`` (Spark's offsets and commits),
``output`` (the sink) and, for jobs with their own state, ``state``.
Passing the same folder again resumes the stream where it stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skiff.session import run_folder


@dataclass(frozen=True)
class RunDirs:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def run_dirs(spark: SparkSession, job: str, run_dir: str | None) -> RunDirs:
    return RunDirs(run_dir.rstrip("/") if run_dir else run_folder(spark, job))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything available, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def start_stream(writer: DataStreamWriter, processing_time: str = "1 second"):
    """Start a long-running stream that triggers every ``processing_time``;
    returns the running query (stop it with ``query.stop()``)."""
    return writer.trigger(processingTime=processing_time).start()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def committed_attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id -> attempt id of every fully written ``v=<batch>-<attempt>``
    marker in ``folder``. A marker counts once its write committed
    (``_SUCCESS`` present); the smallest attempt id wins if a replay also
    committed one."""
    out: dict[int, str] = {}
    for name in list_names(spark, folder):
        if not name.startswith("v=") or "-" not in name:
            continue
        batch, attempt = name[2:].split("-", 1)
        if batch.isdigit() and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            b = int(batch)
            out[b] = min(out.get(b, attempt), attempt)
    return out


def last_commit(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The newest batch with a fully written marker and its attempt, found by
    one listing and, as a rule, one look at a marker."""
    names = [n[2:].split("-", 1) for n in list_names(spark, folder) if n.startswith("v=") and "-" in n]
    for batch, attempt in sorted(((int(b), a) for b, a in names if b.isdigit()), key=lambda c: (-c[0], c[1])):
        if path_exists(spark, f"{folder}/v={batch}-{attempt}/_SUCCESS"):
            return batch, attempt
    return None


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's result to ``folder`` under a name of its own; a
    replayed batch writes another attempt, and ``batches`` takes one of them."""
    rows.write.parquet(f"{folder}/v={batch_id}-{uuid.uuid4().hex}")


def batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that ``write_batch`` wrote to ``folder``, each batch once."""
    paths = [f"{folder}/v={batch}-{attempt}" for batch, attempt in committed_attempts(spark, folder).items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
