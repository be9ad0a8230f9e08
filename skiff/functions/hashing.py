"""Hash expressions for the membership filter and the cardinality sketch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HLL_INDEX_BITS = 10
HLL_RANK_BITS = 50


def md5_mod(c: Column, m: int) -> Column:
    """MD5 digest of the UTF-8 text read as an unsigned 128-bit big-endian
    integer, modulo ``m`` (valid for m <= 2^31). The digest is folded in four
    32-bit chunks, acc = (acc * 2^32 + chunk) mod m, which never overflows."""
    if not 0 < m <= 2 ** 31:
        raise ValueError("m must be in 1..2^31")
    hexed = F.md5(c)
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(hexed, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(2 ** 32) + chunk, F.lit(m).cast("long"))
    return acc.cast("int")


def _sha1_prefix(c: Column) -> Column:
    """First 60 bits of the SHA-1 digest of the UTF-8 text, as a long."""
    return F.conv(F.substring(F.sha1(c), 1, 15), 16, 10).cast("long")


def hll_register(c: Column) -> Column:
    """Register of a value: the top 10 of the first 60 SHA-1 bits."""
    return F.shiftright(_sha1_prefix(c), HLL_RANK_BITS).cast("int")


def hll_rank(c: Column) -> Column:
    """Leading zeros of the remaining 50 bits, plus one (51 for all zeros)."""
    w = _sha1_prefix(c).bitwiseAND(F.lit((1 << HLL_RANK_BITS) - 1))
    return F.when(w == 0, F.lit(HLL_RANK_BITS + 1)).otherwise(
        F.lit(HLL_RANK_BITS + 1) - F.length(F.bin(w))).cast("int")
