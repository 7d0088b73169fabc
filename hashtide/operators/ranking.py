"""Top-k: the k most frequent keys, per group or overall.

Order is count descending, then key ascending in code-point order (Spark compares strings
by their UTF-8 bytes, which is code-point order), so ranks are total and reproducible.

Per group, ``row_number() <= k`` over a window is planned as a ``WindowGroupLimit`` that
keeps only k rows per group in each partition before the exchange, so even a group holding
most of the rows ships at most k rows per partition. Overall, ``orderBy().limit()`` becomes
a ``TakeOrderedAndProject``: a partial top-k per partition and one merge of k-row lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    key_col: str,
    k: int = TOP_K,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, with ``rank_col`` as BIGINT."""
    order = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(order)).filter(F.col(rank_col) <= k)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def top_k_overall(df: DataFrame, count_col: str, key_col: str, k: int = TOP_K, rank_col: str = "rank") -> DataFrame:
    """The k first rows overall, with ``rank_col`` 1..k as BIGINT."""
    top = df.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)
    # At most k rows remain, so numbering them in one partition costs nothing.
    order = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return top.withColumn(rank_col, F.row_number().over(order).cast("bigint"))
