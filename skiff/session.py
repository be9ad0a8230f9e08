"""Session helpers shared by every job: time zone, checkpoint root and
size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (code lists, word lists, tag lexicons) are broadcast only when
# they are proven to have at most this many rows and bytes; larger ones take a
# shuffle join.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def ensure_utc(spark: SparkSession) -> None:
    """All feeds carry zone-less times that mean UTC; run the session in UTC so
    casts, dates and labels agree on every executor."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = chosen.get() if chosen.isDefined() else None
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: streaming jobs and lineage cuts "
            "need a shared folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows (default
    ``BROADCAST_ROW_LIMIT``) and ``BROADCAST_BYTE_LIMIT`` bytes, written as
    JSON; measures at most limit + 1 rows."""
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(limit + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= limit and (size or 0) <= BROADCAST_BYTE_LIMIT


def lookup_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast for a lookup table only after proving it small;
    otherwise leave the join strategy to the optimizer (shuffle join)."""
    return F.broadcast(df) if is_small(df, limit) else df


def scale_settings(input_bytes: int, total_cores: int,
                   target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Session settings sized for an input of ``input_bytes`` on a cluster
    with ``total_cores`` task slots: shuffle partitions so each holds about
    ``target_partition_bytes`` (at least two waves of tasks), adaptive
    execution to coalesce small partitions and split skewed join keys, and
    scan splits of the same size."""
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate with a reliable checkpoint in the
    session's checkpoint folder, so later branches read it instead of
    recomputing it from the input. Without a checkpoint folder the plan is
    returned unchanged (correct, but recomputed per branch)."""
    if not df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        return df
    return df.checkpoint(eager=True)
