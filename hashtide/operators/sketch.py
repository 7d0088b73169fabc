"""Distinct counts: Flajolet-Martin estimates, exact counts and HyperLogLog.

The Flajolet-Martin estimate of a set is ``2 ** max(rank)``. A maximum is an associative
aggregate, so it is combined map-side like a count and needs no de-duplication: repeats of a
token do not change it, and neither does row order.

The running estimate ("since the start") is a prefix maximum along time. Ranks take only 33
values, so instead of ordering all windows in one task we compute, with one small global
aggregate, the first window at which each rank level 0..32 is reached. That 33-element
array is a single-row aggregate, broadcast to every task; each window's running rank is then
the highest level reached at or before it, evaluated row by row, fully in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.functions.sketch import ZERO_HASH_RANK, fm_estimate, fm_hash, fm_rank

# Relative standard deviation requested from HyperLogLog++ for approximate distinct counts.
APPROX_RSD = 0.01


def with_fm_rank(df: DataFrame, token_col: str, hash_col: str = "h", rank_col: str = "fm_rank") -> DataFrame:
    """Add the token's 32-bit hash and its rank."""
    return df.withColumn(hash_col, fm_hash(token_col)).withColumn(rank_col, fm_rank(hash_col))


def fm_ranks(tokens: DataFrame, token_col: str, name: str) -> DataFrame:
    """Hash and rank of every distinct token: ``name, h, fm_rank``."""
    distinct = tokens.select(F.col(token_col).alias(name)).distinct()
    return with_fm_rank(distinct, name).select(name, "h", "fm_rank")


def max_rank(token_col: str) -> Column:
    """Aggregate: the largest Flajolet-Martin rank over the tokens of a group."""
    return F.max(fm_rank(fm_hash(token_col)))


def running_max_rank(df: DataFrame, order_col: str, rank_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the maximum of ``rank_col`` over all rows with ``order_col`` <= this row's.

    Distributed prefix maximum for a value bounded to 0..32 (see the module docstring). The
    33 first-reach points form a one-row aggregate that is broadcast to every partition.
    """
    order = F.col(order_col)
    first_reach = df.agg(
        F.array(*[F.min(F.when(F.col(rank_col) >= level, order)) for level in range(ZERO_HASH_RANK + 1)]).alias("_first_reach")
    )
    levels = [
        F.when(F.element_at("_first_reach", level + 1) <= order, F.lit(level)) for level in range(ZERO_HASH_RANK + 1)
    ]
    attached = df.crossJoin(F.broadcast(first_reach))
    return attached.withColumn(out_col, F.greatest(*levels).cast("int")).drop("_first_reach")


def estimate(rank: Column | str) -> Column:
    """Estimate from a maximum rank."""
    return fm_estimate(rank)
