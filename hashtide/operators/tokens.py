"""Cutting texts into lines, tokens and hashtags.

Each step is a narrow transformation (a ``Generate`` over one row), so it runs inside the
scan's stage and never shuffles. Filters placed after it are still pushed below window
expansion and aggregation by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.functions.text import HASH_MARK, is_hashtag, line_array, post_token_array, token_array


def split_lines(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    line_col: str = "line",
    position_col: str | None = None,
) -> DataFrame:
    """One row per line of ``text_col``; ``position_col`` (1-based) when given."""
    keep = list(keep)
    if position_col is None:
        return df.select(*keep, F.explode(line_array(text_col)).alias(line_col))
    return df.select(*keep, F.posexplode(line_array(text_col)).alias("_pos", line_col)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position_col), line_col
    )


def tokenize(
    df: DataFrame,
    text_col: str = "value",
    keep: Sequence[str] = (),
    token_col: str = "token",
    position_col: str | None = None,
) -> DataFrame:
    """One row per space-separated token of ``text_col``, empty tokens included."""
    keep = list(keep)
    if position_col is None:
        return df.select(*keep, F.explode(token_array(text_col)).alias(token_col))
    return df.select(*keep, F.posexplode(token_array(text_col)).alias("_pos", token_col)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position_col), token_col
    )


def hashtags(df: DataFrame, token_col: str = "token", marker: str = HASH_MARK) -> DataFrame:
    """Keep the tokens that contain the hashtag marker."""
    return df.filter(is_hashtag(token_col, marker))


def post_tokens(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    token_col: str = "token",
) -> DataFrame:
    """Lines then tokens of a post text, as a socket receiver would see them."""
    return df.select(*list(keep), F.explode(post_token_array(text_col)).alias(token_col))
