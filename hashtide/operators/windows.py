"""Windowed counts: tumbling batches and sliding windows, epoch-aligned.

A window is ``[start, end)``, aligned to the epoch; with a 30 s length and a 10 s slide every
instant lies in three windows, and partial windows at both edges are kept. Only windows that
hold rows appear. On a stream the window is Spark's own ``window`` expression, which a
watermark needs to close windows and evict their state; on a stored table each row is
expanded to the BIGINT ends of its windows, a cheaper grouping key. Both give the same rows.

The aggregation is a plain ``groupBy().count()``: Spark combines map-side before the single
exchange, so the shuffle carries one row per (window, key) per input partition, not one row
per token. A key that holds a third of all rows is thus reduced before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.functions.time import MICROS_PER_SECOND

# Defaults of the trending reports: 30 s windows every 10 s, 2 s batches.
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
BATCH_SECONDS = 2


def sliding_window(ts_col: str, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> Column:
    """Spark window struct for a sliding (or, with equal slide, tumbling) window."""
    if length_s <= 0 or slide_s <= 0:
        raise ValueError("window length and slide must be positive")
    if slide_s == length_s:
        return F.window(ts_col, f"{length_s} seconds")
    return F.window(ts_col, f"{length_s} seconds", f"{slide_s} seconds")


def window_ends_us(ts_col: str, length_s: int, slide_s: int) -> Column:
    """Array of the epoch microsecond ends of every window holding ``ts_col``.

    With ``n = ceil(length / slide)`` candidate windows per instant, the ends are the next
    slide boundary and the ``n - 1`` after it; when the length is not a multiple of the slide
    the last candidate may not hold the instant and is filtered out.
    """
    us = F.unix_micros(F.col(ts_col))
    slide = slide_s * MICROS_PER_SECOND
    length = length_s * MICROS_PER_SECOND
    first_end = us - F.pmod(us, F.lit(slide).cast("bigint")) + F.lit(slide)
    n = -(-length_s // slide_s)
    ends = F.array(*[first_end + F.lit(i * slide) for i in range(n)])
    if length_s % slide_s:
        ends = F.filter(ends, lambda end: end - F.lit(length) <= us)
    return ends


def windowed_agg(
    df: DataFrame,
    ts_col: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    length_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> DataFrame:
    """Aggregate ``aggs`` per window and ``keys``: ``keys..., start, end, aggs...``.

    On a stream the window is Spark's ``window`` struct, which the watermark needs to close
    windows and drop their state. On a table the windows are keyed by their end as a
    BIGINT of epoch microseconds, a cheaper grouping key than the struct.
    """
    keys = list(keys)
    if df.isStreaming:
        grouped = df.groupBy(*keys, sliding_window(ts_col, length_s, slide_s).alias("_w")).agg(*aggs)
        agg_names = grouped.columns[len(keys) + 1:]
        return grouped.select(
            *keys, F.col("_w.start").alias(start_name), F.col("_w.end").alias(end_name), *agg_names
        )
    exploded = df.filter(F.col(ts_col).isNotNull()).withColumn(
        "_end", F.explode(window_ends_us(ts_col, length_s, slide_s))
    )
    grouped = exploded.groupBy(*keys, "_end").agg(*aggs)
    agg_names = grouped.columns[len(keys) + 1:]
    length = F.lit(length_s * MICROS_PER_SECOND)
    return grouped.select(
        *keys,
        F.timestamp_micros(F.col("_end") - length).alias(start_name),
        F.timestamp_micros(F.col("_end")).alias(end_name),
        *agg_names,
    )


def windowed_counts(
    df: DataFrame,
    ts_col: str,
    key_col: str,
    key_name: str,
    count_name: str,
    length_s: int = WINDOW_SECONDS,
    slide_s: int = SLIDE_SECONDS,
    group_cols: Sequence[str] = (),
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> DataFrame:
    """Occurrences of every key in every window: ``group_cols..., start, end, key, count`` (> 0)."""
    group_cols = list(group_cols)
    counted = windowed_agg(
        df.select(*group_cols, ts_col, F.col(key_col).alias(key_name)),
        ts_col,
        [*group_cols, key_name],
        [F.count(F.lit(1)).alias(count_name)],
        length_s,
        slide_s,
        start_name,
        end_name,
    )
    return counted.select(*group_cols, start_name, end_name, key_name, count_name)


def tumbling_counts(
    df: DataFrame,
    ts_col: str,
    key_col: str,
    key_name: str,
    count_name: str,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Occurrences of every key in every epoch-aligned batch: ``batch_start, batch_end, key, count``."""
    return windowed_counts(
        df, ts_col, key_col, key_name, count_name, seconds, seconds,
        start_name="batch_start", end_name="batch_end",
    )
