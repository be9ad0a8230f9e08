"""Small general transforms shared by the jobs: totals, unions, previews,
per-partition side effects and positional column handling."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def from_records(spark: SparkSession, rows, schema) -> DataFrame:
    """Distribute a small local collection (list of tuples or dicts, or a
    pandas frame) with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def column_total(df: DataFrame, col: str) -> DataFrame:
    """One row: the sum of ``col`` (0 when there are no non-null values)."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("total"))


def observed_total(df: DataFrame, col: str, action: Callable[[DataFrame], object]):
    """Run ``action`` on ``df`` and gather the sum of ``col`` beside it, the
    way an accumulator would, without a second pass. Returns (action result,
    total)."""
    obs = Observation("column_total")
    observed = df.observe(obs, F.coalesce(F.sum(col), F.lit(0)).alias("total"))
    result = action(observed)
    return result, obs.get["total"]


def for_each_row(df: DataFrame, fn: Callable[[Iterable], None]) -> None:
    """Run a side effect over every row on the executors, one call per
    partition, in no set order."""
    df.foreachPartition(fn)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows as a query of its own."""
    return df.limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def drop_positions(df: DataFrame, positions: Iterable[int], names: list[str] | None = None) -> DataFrame:
    """Drop columns by zero-based position and optionally rename the rest."""
    dropped = set(positions)
    kept = [c for i, c in enumerate(df.columns) if i not in dropped]
    out = df.select(*kept)
    return out.toDF(*names) if names else out
