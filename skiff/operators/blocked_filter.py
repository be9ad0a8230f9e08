"""Membership filters for sets too large for one task: a Bloom filter cut into
64-bit blocks, one row each.

A value belongs to one block and sets a few bits in it, so filters are built by a
grouped aggregate, merged by OR and probed by a join on the block. A value that
was added is always found; others are found by chance, at the rate that
``false_alarm_rate`` gives."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 64
BITS_PER_VALUE = 32
BITS_SET = 4


def block_count(values: int, bits_per_value: int = BITS_PER_VALUE) -> int:
    """Blocks for a filter of so many different values."""
    return max(1, -(-values * bits_per_value // BLOCK_BITS))


def block_of(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks)).alias("block")


def bits_of(value: Column) -> Column:
    """The bits that a value sets in its block."""
    code = F.xxhash64(value, F.lit(BITS_SET))
    places = [F.shiftrightunsigned(code, 6 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int") for i in range(BITS_SET)]
    bits = F.lit(0).cast("long")
    for place in places:
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits.alias("bits")


def build_filter(values: DataFrame, column: str, blocks: int, *keys: str) -> DataFrame:
    """(``keys``, block, bits): a filter of the non-null values of a column, or one for
    each combination of ``keys``. Blocks without a value have no row."""
    known = values.where(F.col(column).isNotNull())
    return known.select(*keys, block_of(F.col(column), blocks), bits_of(F.col(column))).groupBy(*keys, "block").agg(F.bit_or("bits").alias("bits"))


def merge_filters(*filters: DataFrame) -> DataFrame:
    """One filter of all values of several filters with the same number of blocks."""
    merged = filters[0]
    for other in filters[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def holds(bits: Column, value: Column) -> Column:
    """Whether a block's bits hold all those of a value; false without a block."""
    own = bits_of(value)
    return F.coalesce(bits.bitwiseAND(own) == own, F.lit(False))


def probe_filter(values: DataFrame, column: str, found: DataFrame, blocks: int) -> DataFrame:
    """``values`` with may_hold: whether the filter may hold the column's value."""
    blocks_found = found.select(F.col("block").alias("_block"), F.col("bits").alias("_bits"))
    joined = values.join(blocks_found, block_of(F.col(column), blocks) == F.col("_block"), "left")
    return joined.select(*[values[c] for c in values.columns if c != "may_hold"],
                         (F.col(column).isNotNull() & holds(F.col("_bits"), F.col(column))).alias("may_hold"))


def false_alarm_rate(bits_per_value: int = BITS_PER_VALUE) -> float:
    """The expected share of values not added that are taken for added ones."""
    mean = BLOCK_BITS / bits_per_value
    return sum(math.exp(-mean) * mean ** n / math.factorial(n) * (1 - (1 - 1 / BLOCK_BITS) ** (BITS_SET * n)) ** BITS_SET for n in range(60))
