"""A Bloom membership filter built and probed with Spark SQL expressions.

Bit positions of a text: round 0 is ``md5_mod(text, m)``; round i > 0 hashes
the text salted with ``"\\x00<i>"``. With ``k = 1`` this is the single MD5
position the moderation jobs use. Building is an aggregate (``collect_set``
of positions, merged across partitions); probing reads a packed bit array of
``ceil(m / 64)`` longs, bounded by ``m`` alone, that each task holds once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiff.functions.hashing import md5_mod

DEFAULT_BITS = 1000
DEFAULT_HASHES = 1


def bit_positions(c: Column, m: int, k: int) -> Column:
    """The ``k`` filter positions of a text column, as an array of ints."""
    rounds = [md5_mod(c, m)]
    rounds += [md5_mod(F.concat(c, F.lit(f"\x00{i}")), m) for i in range(1, k)]
    return F.array(*rounds)


def bloom_build(terms: DataFrame, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES,
                col: str = "term") -> DataFrame:
    """One row (m, k, set_bits): the ascending distinct positions of every
    term. Independent of order, repeats and partitioning."""
    positions = terms.select(F.explode(bit_positions(F.col(col), m, k)).alias("p"))
    return positions.agg(F.array_sort(F.collect_set("p")).alias("set_bits")).select(
        F.lit(m).alias("m"), F.lit(k).alias("k"), "set_bits")


def bloom_export(bloom: DataFrame) -> DataFrame:
    """The filter as packed bytes and base64: bit i sits at position
    i + 8*ceil(m/8) - m counted from the most significant bit of byte 0."""
    nbytes = "cast(ceil(m / 8) as int)"
    offset = f"({nbytes} * 8 - m)"
    byte_values = (
        f"transform(sequence(0, {nbytes} - 1), b -> aggregate("
        f"filter(set_bits, i -> (i + {offset}) div 8 = b), 0, "
        f"(acc, i) -> acc | shiftleft(1, 7 - (i + {offset}) % 8)))")
    hexed = f"array_join(transform({byte_values}, v -> lpad(hex(v), 2, '0')), '')"
    packed = F.expr(f"unhex({hexed})")
    return bloom.select("m", "k", packed.alias("packed")).withColumn(
        "b64", F.regexp_replace(F.base64("packed"), r"[\r\n]", ""))


@dataclass(frozen=True)
class BloomFilter:
    """A built filter held by the caller: bits packed into 64-bit words."""

    m: int
    k: int
    words: tuple

    @staticmethod
    def from_bits(m: int, k: int, set_bits) -> "BloomFilter":
        words = [0] * ((m + 63) // 64)
        for b in set_bits:
            words[b // 64] |= 1 << (b % 64)
        # store as signed 64-bit values, the range of a Spark long
        signed = tuple(w - (1 << 64) if w >= (1 << 63) else w for w in words)
        return BloomFilter(m, k, signed)

    @staticmethod
    def load(bloom: DataFrame) -> "BloomFilter":
        """Fetch a built filter row. Its size is bounded by ``m``."""
        row = bloom.select("m", "k", "set_bits").first()
        return BloomFilter.from_bits(row["m"], row["k"], row["set_bits"] or [])

    def might_contain(self, c: Column) -> Column:
        """True when every position of ``c`` is set (no false negatives)."""
        words = F.lit(list(self.words)).cast("array<bigint>")
        return F.forall(
            bit_positions(c, self.m, self.k),
            lambda p: F.getbit(F.get(words, F.floor(p / 64).cast("int")), F.pmod(p, F.lit(64))) == 1)

    def any_hit(self, tokens: Column) -> Column:
        """True when some element of an array column may be in the set."""
        return F.exists(tokens, self.might_contain)
