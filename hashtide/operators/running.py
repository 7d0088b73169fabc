"""Running totals since the start of a stream, as a history over 10 s steps.

A step is an epoch-aligned pane ``[end - 10 s, end)``. Counting per (pane, key) first and
then summing along panes per key keeps the window sort small: one key's rows are its panes,
not its occurrences, so a hot key costs one row per pane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.time import bucket_end

STEP_SECONDS = 10
# Block sizes, in steps, whose top-k totals give lower bounds for the since-start ranking.
FLOOR_BLOCK_STEPS = (1, 6, 60, 360)


def totals(df: DataFrame, key_col: str, key_name: str, total_name: str = "total") -> DataFrame:
    """Occurrences of every key over all rows."""
    return df.groupBy(F.col(key_col).alias(key_name)).agg(F.count(F.lit(1)).alias(total_name))


def step_counts(df: DataFrame, ts_col: str, key_col: str, key_name: str, step_s: int = STEP_SECONDS) -> DataFrame:
    """Occurrences per (step_end, key)."""
    return df.groupBy(bucket_end(ts_col, step_s).alias("step_end"), F.col(key_col).alias(key_name)).agg(
        F.count(F.lit(1)).alias("step_count")
    )


def running_history(df: DataFrame, ts_col: str, key_col: str, key_name: str, step_s: int = STEP_SECONDS) -> DataFrame:
    """``step_end, key, step_count, total``: total = occurrences before ``step_end``."""
    steps = step_counts(df, ts_col, key_col, key_name, step_s)
    along = Window.partitionBy(key_name).orderBy("step_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("total", F.sum("step_count").over(along))


def top_since_start(
    history: DataFrame,
    key_name: str,
    bounds: DataFrame,
    k: int = 10,
    step_s: int = STEP_SECONDS,
) -> DataFrame:
    """Top-k keys by running total after every step, steps without new rows included.

    ``history`` is :func:`running_history` output; ``bounds`` is one row with the
    ``first_step`` and ``last_step`` to report. The value of a key at step ``s`` is the total
    of its latest history row at or before ``s``. Exact, without a steps x keys grid:

    1. Totals only grow, so at every step ``s`` the k-th best total is at least ``floor(s)``:
       the running maximum, over blocks of 1, 6, 60 and 360 steps ending at or before ``s``,
       of the k-th best latest total among the keys updated within the block.
    2. A history row can place in the top k only while it is its key's latest row and its
       total is at least the floor. It is expanded over those steps only: from its own step
       until the key's next update, or until the floor first exceeds its total (an as-of
       lookup), whichever comes first.
    3. The candidates of each step are ranked with the per-group top-k.

    Only per-step summaries pass through ordered windows (one row per step, and one per
    distinct candidate total); the rows themselves stay partitioned by key.
    """
    from hashtide.operators.ranking import top_k_per_group

    step = F.expr(f"INTERVAL {step_s} SECONDS")
    along = Window.partitionBy(key_name).orderBy("step_end")
    rows = history.select("step_end", key_name, "total").withColumn("_next", F.lead("step_end").over(along))

    # Floors from blocks of several sizes, all in one pass: the keys updated within a block,
    # at their latest totals in it, bound the k-th best total at every step from the block's
    # end on.
    step_us = step_s * 1_000_000
    us = F.unix_micros("step_end")
    block_ends = F.array(
        *[
            F.struct(
                F.lit(size).alias("_size"),
                F.timestamp_micros(us + F.pmod(F.lit(size * step_us) - F.pmod(us, F.lit(size * step_us)), F.lit(size * step_us))).alias("_end"),
            )
            for size in FLOOR_BLOCK_STEPS
        ]
    )
    in_blocks = rows.select(F.inline(block_ends), key_name, "total")
    latest = in_blocks.groupBy("_size", "_end", key_name).agg(F.max("total").alias("total"))
    kth = (
        top_k_per_group(latest, ["_size", "_end"], "total", key_name, k, "_r")
        .filter(F.col("_r") == k)
        .groupBy(F.col("_end").alias("step_end"))
        .agg(F.max("total").alias("_kth"))
    )
    steps = bounds.select(
        F.explode(F.sequence("first_step", "last_step", step)).alias("step_end"), F.col("last_step").alias("_last")
    )
    # One row per step: the running floor (and the last step, carried along).
    in_time = Window.orderBy("step_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    floors = (
        steps.join(kth, "step_end", "left")
        .withColumn("_floor", F.max(F.coalesce("_kth", F.lit(0))).over(in_time))
        .select("step_end", "_floor", "_last")
    )
    candidates = rows.join(floors, "step_end").filter(F.col("total") >= F.col("_floor")).drop("_floor")

    # As-of lookup: the first step whose floor exceeds a total. It is computed once per
    # distinct candidate total (a small, per-step-sized set) and joined back. Floor levels
    # sort before totals of equal value, so the next level found is strictly greater.
    levels = floors.groupBy(F.col("_floor").alias("_value")).agg(F.min("step_end").alias("_level_step"))
    totals = candidates.select(F.col("total").alias("_value")).distinct()
    merged = levels.withColumn("_kind", F.lit(0)).unionByName(totals.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    following = Window.orderBy("_value", "_kind").rowsBetween(1, Window.unboundedFollowing)
    cuts = (
        merged.withColumn("_cut", F.first("_level_step", ignorenulls=True).over(following))
        .filter(F.col("_kind") == 1)
        .select(F.col("_value").alias("total"), "_cut")
    )
    cut = candidates.join(cuts, "total")

    # Steps covered by a candidate: [step_end, min(next update, cut, last_step + one step)).
    end = F.least(F.col("_next"), F.col("_cut"), F.col("_last") + step)
    expanded = cut.select(
        F.explode(F.sequence(F.col("step_end"), end - step, step)).alias("step_end"), key_name, "total"
    )
    return top_k_per_group(expanded, ["step_end"], "total", key_name, k)
