"""Reports over stored posts, by event time.

Event time is ``created_at``, or ``received_at`` when the source gave none, so late posts
land in the windows they belong to. Texts are cut into lines first (as a newline-framed
receiver would), then into tokens. Every row counts, redelivered copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.functions.text import HASH_MARK, is_hashtag, post_token_array
from hashtide.functions.time import bucket_start, event_time, seconds_between, within_lateness
from hashtide.operators import filters, ranking, sketch, tokens, windows
from hashtide.session import materialize
from hashtide.sources import tables

TS = "ts"


def with_event_time(posts: DataFrame) -> DataFrame:
    return posts.withColumn(TS, event_time())


def post_tokens(posts: DataFrame, keep: list[str]) -> DataFrame:
    return tokens.post_tokens(posts, "text", keep=keep)


def post_hashtags(posts: DataFrame, keep: list[str]) -> DataFrame:
    return tokens.hashtags(post_tokens(posts, keep))


# -- lines ----------------------------------------------------------------------------------


def split_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line of every post text, with its 1-based position."""
    return tokens.split_lines(
        tables.posts(spark, table_dir), "text", keep=["post_id", "received_at"], position_col="line_no"
    )


# -- overall rankings -----------------------------------------------------------------------


def top_hashtags_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent hashtags across all posts."""
    counts = post_hashtags(tables.posts(spark, table_dir), []).groupBy(F.col("token").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("hashtag_count")
    )
    return ranking.top_k_overall(counts, "hashtag_count", "hashtag")


def top_words_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent words across all posts."""
    counts = post_tokens(tables.posts(spark, table_dir), []).groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("word_count")
    )
    return ranking.top_k_overall(counts, "word_count", "word")


# -- event-time trending --------------------------------------------------------------------


def trending_hashtags_of(posts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    group_cols = group_cols or []
    tagged = post_hashtags(with_event_time(posts), [TS, *group_cols])
    counts = windows.windowed_counts(tagged, TS, "token", "hashtag", "hashtag_count", group_cols=group_cols)
    return ranking.top_k_per_group(counts, [*group_cols, "window_end"], "hashtag_count", "hashtag")


def trending_words_of(posts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    group_cols = group_cols or []
    toks = post_tokens(with_event_time(posts), [TS, *group_cols])
    counts = windows.windowed_counts(toks, TS, "token", "word", "word_count", group_cols=group_cols)
    return ranking.top_k_per_group(counts, [*group_cols, "window_end"], "word_count", "word")


def trending_hashtags_event_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 hashtags of stored posts by event time."""
    return trending_hashtags_of(tables.posts(spark, table_dir))


def trending_words_event_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 words of stored posts by event time."""
    return trending_words_of(tables.posts(spark, table_dir))


def trending_hashtags_by_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 hashtags per language (null language is its own group)."""
    out = trending_hashtags_of(tables.posts(spark, table_dir), ["lang"])
    return out.select("lang", "window_start", "window_end", "hashtag", "hashtag_count", "rank")


def trending_words_by_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 words per language (null language is its own group)."""
    out = trending_words_of(tables.posts(spark, table_dir), ["lang"])
    return out.select("lang", "window_start", "window_end", "word", "word_count", "rank")


def stream_trending_hashtags_late(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event-time top-10 hashtags counting only posts that arrived within 10 minutes of their
    event time; the final state of the continuous report
    (:func:`hashtide.streaming.jobs.start_late_trending`)."""
    posts = with_event_time(tables.posts(spark, table_dir))
    return trending_hashtags_of(posts.filter(within_lateness("received_at", TS)).drop(TS))


def trending_hashtags_in_box(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 hashtags of the posts the default subscription selects."""
    return trending_hashtags_of(filters.feed_filter_select(tables.posts(spark, table_dir)))


def hashtag_report_event_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event-time top-10 hashtags with per-window and running distinct estimates."""
    tagged = post_hashtags(with_event_time(tables.posts(spark, table_dir)), [TS])
    counts = materialize(windows.windowed_counts(tagged, TS, "token", "hashtag", "hashtag_count"))
    ranks = counts.groupBy("window_end").agg(sketch.max_rank("hashtag").alias("_rank"))
    ranks = sketch.running_max_rank(ranks, "window_end", "_rank", "_running")
    estimates = ranks.select(
        "window_end", sketch.estimate("_rank").alias("fm_window"), sketch.estimate("_running").alias("fm_running")
    )
    top = ranking.top_k_per_group(counts, ["window_end"], "hashtag_count", "hashtag")
    return top.join(estimates, "window_end").select(
        "window_start", "window_end", "hashtag", "hashtag_count", "rank", "fm_window", "fm_running"
    )


def hourly_top_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent hashtags of each event-time hour."""
    tagged = post_hashtags(with_event_time(tables.posts(spark, table_dir)), [TS])
    counts = tagged.groupBy(bucket_start(TS, 3600).alias("hour_start"), F.col("token").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("hashtag_count")
    )
    return ranking.top_k_per_group(counts, ["hour_start"], "hashtag_count", "hashtag")


# -- volumes and lateness -------------------------------------------------------------------


def language_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Post rows, tokens and hashtag occurrences per event-time minute and language."""
    posts = with_event_time(tables.posts(spark, table_dir))
    toks = post_token_array("text")
    measured = posts.select(
        TS,
        "lang",
        F.when(F.col("text").isNotNull(), F.size(toks)).otherwise(F.lit(0)).alias("n_tokens"),
        F.when(F.col("text").isNotNull(), F.size(F.filter(toks, lambda t: is_hashtag(t, HASH_MARK)))).otherwise(F.lit(0)).alias("n_hashtags"),
    )
    return measured.groupBy(bucket_start(TS, 60).alias("minute_start"), "lang").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum("n_hashtags").cast("bigint").alias("hashtags"),
    )


# Posts arriving more than this long after their event time are late.
LATE_AFTER_SECONDS = 600


def late_post_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per 10 minutes of arrival: rows, undated rows, late rows and the largest delay."""
    posts = tables.posts(spark, table_dir)
    delay = seconds_between("received_at", "created_at")
    return posts.groupBy(bucket_start("received_at", 600).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("undated"),
        F.count(F.when(delay > LATE_AFTER_SECONDS, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


# -- distinct counts ------------------------------------------------------------------------


def fm_estimates_by_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flajolet-Martin estimate and exact distinct hashtags per language, over all posts."""
    tagged = post_hashtags(tables.posts(spark, table_dir), ["lang"])
    per_tag = tagged.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"))
    agg = per_tag.groupBy("lang").agg(
        sketch.max_rank("token").alias("_rank"),
        F.count(F.lit(1)).alias("distinct_hashtags"),
        F.sum("n").cast("bigint").alias("hashtag_occurrences"),
    )
    return agg.select("lang", sketch.estimate("_rank").alias("fm_estimate"), "distinct_hashtags", "hashtag_occurrences")


# -- subscription filters -------------------------------------------------------------------


def filter_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts written in English (the default language list)."""
    return filters.filter_language(tables.posts(spark, table_dir))


def filter_bbox(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts whose point lies in the default box, bounds inclusive."""
    return filters.filter_bbox(tables.posts(spark, table_dir))


def filter_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts whose text contains a tracked term (default '#')."""
    return filters.filter_keywords(tables.posts(spark, table_dir))


def feed_filter_select(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts kept by the default subscription rule."""
    return filters.feed_filter_select(tables.posts(spark, table_dir))


def ascii_only(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts whose whole text is ASCII (null text is dropped, empty text kept)."""
    from hashtide.functions.text import is_ascii

    return tables.posts(spark, table_dir).filter(F.coalesce(is_ascii("text"), F.lit(False)))


def filter_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every (stored filter, post row) pair that the filter selects."""
    posts = tables.posts(spark, table_dir).select("post_id", "received_at", "lang", "text", "lon", "lat")
    matched = filters.filter_matches(posts, tables.feed_filters(spark, table_dir))
    return matched.select("filter_id", "post_id", "received_at", "lang", "text")


def filter_match_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and distinct posts selected by each stored filter, zero counts included."""
    all_filters = tables.feed_filters(spark, table_dir)
    posts = tables.posts(spark, table_dir).select("post_id", "lang", "text", "lon", "lat")
    matched = filters.filter_matches(posts, all_filters)
    counts = matched.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_distinct("post_id").alias("matched_posts")
    )
    return all_filters.select("filter_id", "name").join(counts, "filter_id", "left").select(
        "filter_id",
        "name",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce("matched_posts", F.lit(0)).cast("bigint").alias("matched_posts"),
    )


def filter_trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per stored filter, sliding top-10 hashtags of the posts it selects, by event time."""
    posts = tables.posts(spark, table_dir).select("post_id", "received_at", "created_at", "lang", "text", "lon", "lat")
    matched = filters.filter_matches(posts, tables.feed_filters(spark, table_dir))
    out = trending_hashtags_of(matched, ["filter_id"])
    return out.select("filter_id", "window_start", "window_end", "hashtag", "hashtag_count", "rank")


# -- newline-framed text --------------------------------------------------------------------


def posts_to_text_lines(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write post texts as newline-framed UTF-8 files, then read the lines back.

    ``out_dir`` defaults to a new folder per run under the session's checkpoint root, so a
    rerun replaces what readers see without deleting earlier output.
    """
    from hashtide.session import work_dir
    from hashtide.sources import files

    out_dir = out_dir or work_dir(spark, "posts_text_lines", fresh=True)
    files.write_lines(tables.posts(spark, table_dir), "text", out_dir)
    return files.read_lines(spark, out_dir)


# -- redeliveries ---------------------------------------------------------------------------


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post id: its earliest delivery (exact copies and later redeliveries dropped).

    A redelivered post repeats every column but ``received_at``, so the earliest row stands
    for the post. ``min_by`` combines map-side, so a post delivered very many times still
    moves one row per task.
    """
    cols = posts.columns
    firsts = posts.groupBy("post_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_first"))
    return firsts.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def redelivery_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per 10 minutes of arrival: rows, exact copies, redeliveries and posts new in the bucket.

    ``copies`` are rows repeating another row's ``(post_id, received_at)``; ``redeliveries``
    are deliveries (distinct ``received_at``) of a post that had arrived before; ``new_posts``
    are posts whose first delivery falls in the bucket. All three come from aggregations that
    combine map-side: deliveries per bucket, and first arrivals per post.
    """
    posts = tables.posts(spark, table_dir).select("post_id", "received_at")
    bucket = "bucket_start"
    deliveries = posts.groupBy("post_id", "received_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_bucket = deliveries.groupBy(bucket_start("received_at", 600).alias(bucket)).agg(
        F.sum("_rows").cast("bigint").alias("post_rows"), F.count(F.lit(1)).alias("_deliveries")
    )
    firsts = posts.groupBy("post_id").agg(F.min("received_at").alias("_first"))
    new_posts = firsts.groupBy(bucket_start("_first", 600).alias(bucket)).agg(F.count(F.lit(1)).alias("new_posts"))
    joined = per_bucket.join(new_posts, bucket, "left").withColumn("new_posts", F.coalesce("new_posts", F.lit(0)))
    return joined.select(
        bucket,
        "post_rows",
        (F.col("post_rows") - F.col("_deliveries")).alias("copies"),
        (F.col("_deliveries") - F.col("new_posts")).alias("redeliveries"),
        F.col("new_posts").cast("bigint").alias("new_posts"),
    )


def trending_hashtags_unique_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event-time sliding top-10 hashtags counting each post once (its first delivery)."""
    posts = tables.posts(spark, table_dir).select("post_id", "received_at", "created_at", "text")
    return trending_hashtags_of(first_deliveries(posts))


def author_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts per author and hour of event time, with the author's and the busiest author's share.

    Rows are counted per author first, so an account with a large part of all posts moves one row
    per task and post.
    """
    posts = tables.posts(spark, table_dir).select("post_id", "author_id", bucket_start(event_time(), 3600).alias("hour_start"))
    per_post = posts.groupBy("hour_start", "author_id", "post_id").agg(F.count("*").alias("rows"))
    authors = per_post.groupBy("hour_start", "author_id").agg(F.sum("rows").alias("post_rows"), F.count("*").alias("posts"))
    hours = authors.groupBy("hour_start").agg(F.sum("post_rows").alias("all_rows"), F.max("post_rows").alias("most_rows"))
    return authors.join(hours, "hour_start").select(
        "hour_start",
        "author_id",
        "post_rows",
        "posts",
        (F.col("post_rows") / F.col("all_rows")).alias("share"),
        (F.col("most_rows") / F.col("all_rows")).alias("busiest_share"),
    )


def related_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every hashtag, the ten hashtags that most often share a post with it."""
    posts = tables.posts(spark, table_dir).select("post_id", "text")
    tags = F.array_sort(F.array_distinct(F.filter(post_token_array("text"), lambda token: is_hashtag(token))))
    tagged = posts.select("post_id", tags.alias("tags")).where(F.size("tags") > 0)
    # Deliveries of a post repeat its text, so the sets of one post are few.
    per_post = materialize(tagged.groupBy("post_id").agg(F.collect_set("tags").alias("texts")))
    held = per_post.select(F.explode(F.array_distinct(F.flatten("texts"))).alias("hashtag"))
    totals = held.groupBy("hashtag").agg(F.count("*").alias("posts"))
    # Each pair once, in order. A common hashtag's pairs are counted within tasks before they meet.
    later = lambda tags: F.transform(tags, lambda tag, i: F.transform(F.slice(tags, i + 2, F.size(tags)), lambda other: F.struct(tag.alias("one"), other.alias("two"))))
    pairs = per_post.select(F.explode(F.array_distinct(F.flatten(F.transform("texts", lambda tags: F.flatten(later(tags)))))).alias("pair"))
    shared = pairs.groupBy("pair.one", "pair.two").agg(F.count("*").alias("shared_posts"))
    both = F.explode(F.array(F.struct(F.col("one").alias("hashtag"), F.col("two").alias("related")), F.struct(F.col("two").alias("hashtag"), F.col("one").alias("related"))))
    related = shared.select(both.alias("pair"), "shared_posts").select("pair.*", "shared_posts")
    top = ranking.top_k_per_group(related, ["hashtag"], "shared_posts", "related")
    return top.join(totals, "hashtag").select(
        "hashtag", "related", "shared_posts", (F.col("shared_posts") / F.col("posts")).alias("share"), F.col("rank").cast("bigint").alias("rank")
    )
