"""Reports over socket lines: one row per received line, stamped with its arrival time.

Socket lines are already cut at newlines by the receiver, so they are tokenized directly
(a trailing CR stays inside the last token). Time is ``arrived_at``; windows are 30 s long,
every 10 s, epoch-aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.functions.text import HASH_MARK, is_hashtag, token_array
from hashtide.operators import ranking, running, sketch, tokens, windows
from hashtide.session import materialize
from hashtide.sources import tables

TIME = "arrived_at"


def line_tokens(lines: DataFrame, position: bool = False) -> DataFrame:
    """``arrived_at, [token_no,] token`` for every token of every line."""
    return tokens.tokenize(lines, "value", keep=[TIME], position_col="token_no" if position else None)


def line_hashtags(lines: DataFrame) -> DataFrame:
    return tokens.hashtags(line_tokens(lines))


# -- tokens ---------------------------------------------------------------------------------


def tokenize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every space-separated token of every line, with its 1-based position."""
    return line_tokens(tables.socket_lines(spark, table_dir), position=True)


def hashtag_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every hashtag occurrence: tokens that contain '#'."""
    return line_hashtags(tables.socket_lines(spark, table_dir)).select(TIME, F.col("token").alias("hashtag"))


# -- sliding counts and trending ------------------------------------------------------------


def word_window_counts(lines: DataFrame) -> DataFrame:
    return windows.windowed_counts(line_tokens(lines), TIME, "token", "word", "word_count")


def hashtag_window_counts(lines: DataFrame) -> DataFrame:
    return windows.windowed_counts(line_hashtags(lines), TIME, "token", "hashtag", "hashtag_count")


def sliding_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every word in every 30 s window, every 10 s."""
    return word_window_counts(tables.socket_lines(spark, table_dir))


def sliding_hashtag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every hashtag in every 30 s window, every 10 s."""
    return hashtag_window_counts(tables.socket_lines(spark, table_dir))


def trending_words_of(lines: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    counts = word_window_counts(lines)
    return ranking.top_k_per_group(counts, ["window_end"], "word_count", "word", k)


def trending_hashtags_of(lines: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    counts = hashtag_window_counts(lines)
    return ranking.top_k_per_group(counts, ["window_end"], "hashtag_count", "hashtag", k)


def trending_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every 10 s, the ten most frequent words of the last 30 s."""
    return trending_words_of(tables.socket_lines(spark, table_dir))


def trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every 10 s, the ten most frequent hashtags of the last 30 s."""
    return trending_hashtags_of(tables.socket_lines(spark, table_dir))


# -- distinct counts ------------------------------------------------------------------------


def fm_ranks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hash and Flajolet-Martin rank of every distinct hashtag."""
    return sketch.fm_ranks(line_hashtags(tables.socket_lines(spark, table_dir)), "token", "hashtag")


def _window_ranks(counts: DataFrame, key: str) -> DataFrame:
    """Max rank per window, from per-(window, key) counts (each key hashed once per window)."""
    return counts.groupBy("window_start", "window_end").agg(sketch.max_rank(key).alias("_rank"))


def fm_window_estimates_of(lines: DataFrame) -> DataFrame:
    ranks = _window_ranks(hashtag_window_counts(lines), "hashtag")
    return ranks.select("window_start", "window_end", sketch.estimate("_rank").alias("fm_window"))


def fm_window_estimates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flajolet-Martin estimate of distinct hashtags per sliding window."""
    return fm_window_estimates_of(tables.socket_lines(spark, table_dir))


def fm_running_estimates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flajolet-Martin estimate of distinct hashtags since the start, after each window."""
    ranks = materialize(_window_ranks(hashtag_window_counts(tables.socket_lines(spark, table_dir)), "hashtag"))
    running_ranks = sketch.running_max_rank(ranks, "window_end", "_rank", "_running")
    return running_ranks.select("window_end", sketch.estimate("_running").alias("fm_running"))


def distinct_per_window(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Exact distinct keys and occurrences per window, from per-(window, key) counts."""
    return counts.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("distinct"), F.sum(count_col).alias("occurrences"), sketch.max_rank(key).alias("_rank")
    )


def distinct_hashtags_per_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact number of distinct hashtags, and their occurrences, per sliding window."""
    d = distinct_per_window(hashtag_window_counts(tables.socket_lines(spark, table_dir)), "hashtag", "hashtag_count")
    return d.select(
        "window_start",
        "window_end",
        F.col("distinct").alias("distinct_hashtags"),
        F.col("occurrences").cast("bigint").alias("hashtag_occurrences"),
    )


def approx_distinct_hashtags_per_window(spark: SparkSession, table_dir: str, rsd: float = sketch.APPROX_RSD) -> DataFrame:
    """HyperLogLog++ distinct hashtags per window: fixed-size state per window, mergeable."""
    h = line_hashtags(tables.socket_lines(spark, table_dir))
    return windows.windowed_agg(h, TIME, [], [F.approx_count_distinct("token", rsd).cast("bigint").alias("approx_distinct")])


def fm_vs_exact_per_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flajolet-Martin estimate beside the exact distinct count, and their ratio."""
    d = distinct_per_window(hashtag_window_counts(tables.socket_lines(spark, table_dir)), "hashtag", "hashtag_count")
    fm = sketch.estimate("_rank")
    return d.select(
        "window_end",
        fm.alias("fm_window"),
        F.col("distinct").alias("distinct_hashtags"),
        (fm.cast("double") / F.col("distinct")).alias("ratio"),
    )


def fm_distinct_words_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flajolet-Martin estimate, exact distinct words and running estimate per window."""
    d = distinct_per_window(word_window_counts(tables.socket_lines(spark, table_dir)), "word", "word_count")
    d = sketch.running_max_rank(materialize(d), "window_end", "_rank", "_running")
    return d.select(
        "window_start",
        "window_end",
        sketch.estimate("_rank").alias("fm_window"),
        F.col("distinct").alias("distinct_words"),
        sketch.estimate("_running").alias("fm_running"),
    )


def hashtag_report_of(lines: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Top-k hashtags per window with the window's and the running estimate on every row."""
    counts = materialize(hashtag_window_counts(lines))
    ranks = sketch.running_max_rank(_window_ranks(counts, "hashtag"), "window_end", "_rank", "_running")
    estimates = ranks.select(
        "window_end", sketch.estimate("_rank").alias("fm_window"), sketch.estimate("_running").alias("fm_running")
    )
    top = ranking.top_k_per_group(counts, ["window_end"], "hashtag_count", "hashtag", k)
    return top.join(estimates, "window_end").select(
        "window_start", "window_end", "hashtag", "hashtag_count", "rank", "fm_window", "fm_running"
    )


def hashtag_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 hashtags plus distinct estimates per window and since the start."""
    return hashtag_report_of(tables.socket_lines(spark, table_dir))


def window_volumes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines, tokens, hashtag occurrences and empty tokens per sliding window."""
    lines = tables.socket_lines(spark, table_dir)
    toks = token_array("value")
    measured = lines.select(
        TIME,
        F.size(toks).alias("n_tokens"),
        F.size(F.filter(toks, lambda t: is_hashtag(t, HASH_MARK))).alias("n_hashtags"),
        F.size(F.filter(toks, lambda t: t == F.lit(""))).alias("n_empty"),
    )
    return windows.windowed_agg(
        measured,
        TIME,
        [],
        [
            F.count(F.lit(1)).alias("lines"),
            F.sum("n_tokens").cast("bigint").alias("tokens"),
            F.sum("n_hashtags").cast("bigint").alias("hashtags"),
            F.sum("n_empty").cast("bigint").alias("empty_tokens"),
        ],
    )


# -- running totals -------------------------------------------------------------------------


def running_hashtag_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every hashtag over all lines (the final state of the running count)."""
    return running.totals(line_hashtags(tables.socket_lines(spark, table_dir)), "token", "hashtag")


def running_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every word over all lines (the final state of the running count)."""
    return running.totals(line_tokens(tables.socket_lines(spark, table_dir)), "token", "word")


def running_hashtag_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per 10 s step and hashtag of that step: its count in the step and its total so far."""
    h = line_hashtags(tables.socket_lines(spark, table_dir))
    return running.running_history(h, TIME, "token", "hashtag")


def top_hashtags_since_start(spark: SparkSession, table_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """After every 10 s step, the ten hashtags with the highest totals since the start.

    Steps run from the first to the last step that holds a line, including steps without
    new hashtags.
    """
    from hashtide.functions.time import bucket_end

    lines = tables.socket_lines(spark, table_dir)
    history = materialize(running.running_history(line_hashtags(lines), TIME, "token", "hashtag"))
    step_ends = lines.select(bucket_end(TIME, running.STEP_SECONDS).alias("s"))
    bounds = step_ends.agg(F.min("s").alias("first_step"), F.max("s").alias("last_step"))
    top = running.top_since_start(history, "hashtag", bounds, k)
    return top.select("step_end", "hashtag", "total", "rank")


def console_window_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The printed report of the sliding top-10 hashtags: ``window_end, line_no, line``.

    Lines 1-3 of a window are its time header, title and column header; the ranked rows
    follow. :func:`hashtide.sources.console.print_report` prints them in order.
    """
    from hashtide.sources.console import report_lines

    return report_lines(trending_hashtags(spark, table_dir), "hashtag", "hashtag_count", "Top 10 Hashtags")


def rising_hashtags(spark: SparkSession, table_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """Per sliding window, the hashtags whose count grew most over the window 10 s earlier.

    ``growth = hashtag_count - previous_count`` (zero when the hashtag was absent before);
    only growing hashtags rank, by growth descending, then hashtag ascending. The previous
    window is joined on (window end, hashtag), a key without hot spots: a popular hashtag
    is one row per window on each side.
    """
    counts = materialize(hashtag_window_counts(tables.socket_lines(spark, table_dir)))
    step = F.expr(f"INTERVAL {windows.SLIDE_SECONDS} SECONDS")
    previous = counts.select(
        (F.col("window_end") + step).alias("window_end"), "hashtag", F.col("hashtag_count").alias("previous_count")
    )
    joined = counts.join(previous, ["window_end", "hashtag"], "left").withColumn(
        "previous_count", F.coalesce("previous_count", F.lit(0)).cast("bigint")
    )
    growing = joined.withColumn("growth", F.col("hashtag_count") - F.col("previous_count")).filter(F.col("growth") > 0)
    top = ranking.top_k_per_group(growing, ["window_end"], "growth", "hashtag", k)
    return top.select("window_start", "window_end", "hashtag", "hashtag_count", "previous_count", "growth", "rank")


def new_hashtags_per_step(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per 10 s step with a first appearance: hashtags seen for the first time, and the exact
    number of distinct hashtags seen so far (the truth the running estimate aims at).

    First appearances come from one aggregation per hashtag (combined map-side); only the
    per-step counts, one row per step, are summed in time order.
    """
    from pyspark.sql import Window

    from hashtide.functions.time import bucket_end

    firsts = line_hashtags(tables.socket_lines(spark, table_dir)).groupBy("token").agg(F.min(TIME).alias("_first"))
    per_step = firsts.groupBy(bucket_end("_first", running.STEP_SECONDS).alias("step_end")).agg(
        F.count(F.lit(1)).alias("new_hashtags")
    )
    in_time = Window.orderBy("step_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_step.withColumn("distinct_so_far", F.sum("new_hashtags").over(in_time).cast("bigint"))
