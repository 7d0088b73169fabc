"""Flajolet-Martin hash, rank and estimate.

The hash of a token is the first 32 bits of the MD5 digest of its UTF-8 bytes, read as a
big-endian unsigned integer (0..4294967295). Its rank is the number of trailing zero bits,
with 32 for a zero hash. A set's estimate is ``2 ** max(rank)``. MD5 gives the same value in
Spark, DuckDB and Python's ``hashlib``, so estimates are reproducible anywhere.

The rank is computed as ``bit_count(~h & (h - 1))``: the mask keeps exactly the trailing
zero bits of ``h``. ``h`` is at most 2**32 - 1 in a BIGINT, so ``h - 1`` never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank given to a hash of zero: all 32 bits are trailing zeros.
ZERO_HASH_RANK = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fm_hash(token: Column | str) -> Column:
    """First 32 bits of MD5(token) as BIGINT."""
    return F.conv(F.substring(F.md5(_col(token)), 1, 8), 16, 10).cast("bigint")


def fm_rank(h: Column | str) -> Column:
    """Trailing zero bits of a 32-bit hash, 32 for zero, as INT."""
    h = _col(h)
    trailing = F.bit_count(F.bitwise_not(h).bitwiseAND(h - F.lit(1)))
    return F.when(h == 0, F.lit(ZERO_HASH_RANK)).otherwise(trailing).cast("int")


def fm_estimate(max_rank: Column | str) -> Column:
    """``2 ** max_rank`` as BIGINT (a rank can be 32, so shift a 64-bit one)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _col(max_rank))
