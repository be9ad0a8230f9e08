"""Distinct-count sketches.

Portable HyperLogLog: 1,024 registers from SHA-1, each the largest rank seen.
Registers are a ``max`` aggregate, so partial aggregation merges them on the
map side and the shuffle carries at most 1,024 rows per key per task,
whatever the input size. The estimate is the standard formula with linear
counting for small ranges (Flajolet et al., 2007).

Native sketches (``approx_count_distinct``, ``hll_sketch_agg``) serve the
approximate reports; they are mergeable too and bounded in size.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.functions.hashing import HLL_INDEX_BITS, hll_rank, hll_register
from skiff.session import cut_lineage

REGISTERS = 1 << HLL_INDEX_BITS
# Relative standard deviation asked of the native approximate counter.
APPROX_RSD = 0.02
# Native sketch size for mergeable per-bucket sketches (2^12 slots).
SKETCH_LG_K = 12


def hll_registers(df: DataFrame, col: str, keys=()) -> DataFrame:
    """(keys..., register, rank) for every register hit by a non-null value."""
    return (df.where(F.col(col).isNotNull())
            .select(*keys, hll_register(F.col(col)).alias("register"),
                    hll_rank(F.col(col)).alias("rank"))
            .groupBy(*keys, "register").agg(F.max("rank").alias("rank")))


def _estimate(z: Column, zeros: Column, m: int = REGISTERS) -> Column:
    alpha = 0.7213 / (1 + 1.079 / m)
    raw = F.lit(alpha * m * m) / z
    small = F.lit(float(m)) * F.log(F.try_divide(F.lit(float(m)), zeros))
    value = F.when((raw <= 2.5 * m) & (zeros > 0), small).otherwise(raw)
    return F.round(value).cast("long")


def hll_estimate(registers: DataFrame, keys=(), m: int = REGISTERS) -> DataFrame:
    """Estimate per key from register rows; absent registers have rank 0."""
    agg = registers.groupBy(*keys).agg(
        F.coalesce(F.sum(F.pow(F.lit(2.0), -F.col("rank"))), F.lit(0.0)).alias("hit_sum"),
        F.count(F.lit(1)).alias("hit"))
    zeros = F.lit(m) - F.col("hit")
    z = F.col("hit_sum") + zeros
    return agg.select(*keys, _estimate(z, zeros, m).alias("estimate"))


def approx_distinct(df: DataFrame, col: str, keys=(), rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct non-null values of ``col`` per key, in bounded
    memory (HyperLogLog++ inside Spark)."""
    rows = df.where(F.col(col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("estimate"))


def running_distinct(df: DataFrame, col: str, time_col: str, unit: str = "hour",
                     outer_unit: str = "day", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Cumulative distinct values over event time, one row per ``unit``
    bucket that has data. A mergeable sketch per bucket, then a two-level
    running union: a prefix over ``outer_unit`` unions (one row per day), and
    within each day a running union over its hours, partitioned by day. No
    task holds more than one day's hourly sketches and the prefix."""
    # one small row per bucket; checkpointed to the shared checkpoint folder
    # so both levels below read it instead of scanning the input twice
    per_bucket = cut_lineage(
        df.where(F.col(col).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(F.date_trunc(unit, F.col(time_col)).alias("bucket_start"))
        .agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))
        .withColumn("outer", F.date_trunc(outer_unit, F.col("bucket_start"))))
    per_outer = per_bucket.groupBy("outer").agg(F.hll_union_agg("sketch").alias("outer_sketch"))
    earlier = Window.orderBy("outer").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_outer.select("outer", F.hll_union_agg("outer_sketch").over(earlier).alias("prior"),
                             F.count(F.lit(1)).over(earlier).alias("prior_n"))
    upto = Window.partitionBy("outer").orderBy("bucket_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = per_bucket.select("outer", "bucket_start", F.hll_union_agg("sketch").over(upto).alias("upto"))
    joined = within.join(prior, "outer", "left")
    merged = F.when(F.col("prior_n") > 0, F.hll_union("upto", "prior")).otherwise(F.col("upto"))
    return joined.select("bucket_start", F.hll_sketch_estimate(merged).alias("estimate"))