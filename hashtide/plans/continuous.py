"""Reports run as continuous jobs over the landed tables, to the end of the input.

Each function replays a landed table as a stream with its declared schema, runs the
checkpointed job until the input is consumed (``availableNow``, see
:func:`hashtide.streaming.jobs.replay`), reports the windows still open at the end from the
job's state (see :func:`hashtide.streaming.jobs.finish`) and returns everything the job
reported. Work folders are new for every run, under the
session's checkpoint root. The results equal the batch reports of the same names in
:mod:`socket_reports`, :mod:`topic_reports`, :mod:`post_reports` and :mod:`feed_jobs`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.operators.messages import POSTS_TOPIC
from hashtide.session import work_dir
from hashtide.sources.tables import table_path
from hashtide.streaming import audit, jobs, sinks
from hashtide.streaming.sources import read_landed_stream, split_partitions

AVAILABLE_NOW = {"availableNow": True}


def _await(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = work_dir(spark, name, fresh=True)
    return f"{work}/out", f"{work}/checkpoint"


# Columns of what the stream runs report, used when a run reports nothing at all.
RANKED_WINDOWS = "window_start timestamp, window_end timestamp, {key} string, {count} bigint, rank bigint"
RANKED_BATCHES = "batch_start timestamp, batch_end timestamp, {key} string, {count} bigint, rank bigint"
HASHTAG_REPORT = RANKED_WINDOWS.format(key="hashtag", count="hashtag_count") + ", fm_window bigint, fm_running bigint"
FM_ESTIMATES = "window_start timestamp, window_end timestamp, fm_window bigint, fm_running bigint"
TOTALS = "{key} string, total bigint"
INGESTED = "line_id bigint, text string"
CURRENT_POSTS = (
    "post_id bigint, created_at timestamp, author_id bigint, lang string, text string, lon double, lat double, "
    "first_landed_at timestamp, last_landed_at timestamp, deliveries bigint"
)
ROW_AUDIT = "source string, bucket_start timestamp, rows_read bigint, rows_unusable bigint, rows_late bigint, rows_used bigint"
MESSAGES = "line_id bigint, msg_key binary, msg_value binary"


def _reported(spark: SparkSession, out: str, columns: str) -> DataFrame:
    """Everything the run reported; an empty result with ``columns`` when it reported nothing."""
    try:
        return sinks.read_batches(spark, out).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], columns)


def _trending(spark: SparkSession, table_dir: str, hashtags_only: bool) -> DataFrame:
    key, count = ("hashtag", "hashtag_count") if hashtags_only else ("word", "word_count")
    out, ckpt = _folders(spark, f"trending_{key}s")
    lines = read_landed_stream(spark, table_dir, "socket_lines")
    with jobs.replay(spark):
        query = jobs.start_trending(lines, out, ckpt, hashtags_only=hashtags_only, trigger=AVAILABLE_NOW)
    _await(query)
    jobs.finish(spark, ckpt, out, jobs.RankWindows(out, key, count), [key], count)
    return _reported(spark, out, RANKED_WINDOWS.format(key=key, count=count))


def trending_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every 10 s, the ten most frequent words of the last 30 s of socket lines (stream)."""
    return _trending(spark, table_dir, hashtags_only=False)


def trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every 10 s, the ten most frequent hashtags of the last 30 s of socket lines (stream)."""
    return _trending(spark, table_dir, hashtags_only=True)


def hashtag_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding top-10 hashtags with window and running Flajolet-Martin estimates (stream)."""
    out, ckpt = _folders(spark, "hashtag_report")
    lines = read_landed_stream(spark, table_dir, "socket_lines")
    with jobs.replay(spark):
        query = jobs.start_hashtag_report(lines, out, ckpt, trigger=AVAILABLE_NOW)
    _await(query)
    jobs.finish(spark, ckpt, out, jobs.HashtagReport(out), ["hashtag"], "hashtag_count")
    return _reported(spark, out, HASHTAG_REPORT)


def _topic_partitions(spark: SparkSession, table_dir: str) -> list[DataFrame]:
    """The landed messages of the posts topic, one stream per partition that has any."""
    landed = spark.read.parquet(table_path(table_dir, "kafka_messages")).where(F.col("topic") == POSTS_TOPIC)
    parts = sorted(row.part_no for row in landed.select("part_no").distinct().collect())
    return split_partitions(read_landed_stream(spark, table_dir, "kafka_messages"), parts or [0])


def batch_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top-10 words of every 2 s batch of the posts topic, from the earliest offset (stream)."""
    out, ckpt = _folders(spark, "batch_top_words")
    messages = _topic_partitions(spark, table_dir)
    with jobs.replay(spark):
        query = jobs.start_batch_top_words(messages, out, ckpt, trigger=AVAILABLE_NOW)
    _await(query)
    jobs.finish(spark, ckpt, out, jobs.RankWindows(out, "word", "word_count", "batch_end"), ["word"], "word_count",
                "batch_start", "batch_end")
    return _reported(spark, out, RANKED_BATCHES.format(key="word", count="word_count"))


def kafka_trending_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding 30 s, every 10 s, top-10 words of the posts topic (stream)."""
    out, ckpt = _folders(spark, "kafka_trending_words")
    messages = _topic_partitions(spark, table_dir)
    with jobs.replay(spark):
        query = jobs.start_topic_trending(messages, out, ckpt, trigger=AVAILABLE_NOW)
    _await(query)
    jobs.finish(spark, ckpt, out, jobs.RankWindows(out, "word", "word_count"), ["word"], "word_count")
    return _reported(spark, out, RANKED_WINDOWS.format(key="word", count="word_count"))


def _running_totals(spark: SparkSession, table_dir: str, hashtags_only: bool) -> DataFrame:
    key = "hashtag" if hashtags_only else "word"
    out, ckpt = _folders(spark, f"running_{key}_totals")
    lines = read_landed_stream(spark, table_dir, "socket_lines")
    with jobs.replay(spark):
        query = jobs.start_running_totals(lines, out, ckpt, hashtags_only=hashtags_only, trigger=AVAILABLE_NOW)
    _await(query)
    try:
        return jobs.latest_totals(spark, out, key)
    except AnalysisException:
        return spark.createDataFrame([], TOTALS.format(key=key))


def running_hashtag_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running total of every hashtag, kept in checkpointed stream state (final state)."""
    return _running_totals(spark, table_dir, hashtags_only=True)


def running_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running total of every word, kept in checkpointed stream state (final state)."""
    return _running_totals(spark, table_dir, hashtags_only=False)


def stream_trending_hashtags_late(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event-time top-10 hashtags of the posts stream, posts over 10 minutes late dropped."""
    out, ckpt = _folders(spark, "stream_trending_hashtags_late")
    dropped = f"{out}_dropped"
    posts = read_landed_stream(spark, table_dir, "posts")
    with jobs.replay(spark):
        queries = jobs.start_late_trending(posts, out, dropped, ckpt, trigger=AVAILABLE_NOW)
    _await(*queries)
    jobs.finish(spark, f"{ckpt}/windows", out, jobs.RankWindows(out, "hashtag", "hashtag_count"), ["hashtag"],
                "hashtag_count")
    return _reported(spark, out, RANKED_WINDOWS.format(key="hashtag", count="hashtag_count"))


def feed_to_trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw feed lines to sliding top-10 hashtags by landing time, rejects quarantined (stream)."""
    out, ckpt = _folders(spark, "feed_to_trending_hashtags")
    lines = read_landed_stream(spark, table_dir, "feed_lines")
    with jobs.replay(spark):
        queries = jobs.start_feed_trending(lines, out, f"{out}_quarantine", ckpt, trigger=AVAILABLE_NOW)
    _await(*queries)
    jobs.finish(spark, f"{ckpt}/windows", out, jobs.RankWindows(out, "hashtag", "hashtag_count"), ["hashtag"],
                "hashtag_count")
    return _reported(spark, out, RANKED_WINDOWS.format(key="hashtag", count="hashtag_count"))


def feed_to_batch_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw feed lines to top-10 words per 2 s landing batch of the relayed ASCII posts (stream)."""
    out, ckpt = _folders(spark, "feed_to_batch_top_words")
    lines = read_landed_stream(spark, table_dir, "feed_lines")
    with jobs.replay(spark):
        queries = jobs.start_feed_batch_top_words(lines, out, f"{out}_quarantine", ckpt, trigger=AVAILABLE_NOW)
    _await(*queries)
    jobs.finish(spark, f"{ckpt}/batches", out, jobs.RankWindows(out, "word", "word_count", "batch_end"), ["word"],
                "word_count", "batch_start", "batch_end")
    return _reported(spark, out, RANKED_BATCHES.format(key="word", count="word_count"))


def fm_running_estimates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running Flajolet-Martin estimate of distinct hashtags after each window (stream)."""
    out, ckpt = _folders(spark, "fm_running_estimates")
    lines = read_landed_stream(spark, table_dir, "socket_lines")
    with jobs.replay(spark):
        query = jobs.start_fm_estimates(lines, out, ckpt, trigger=AVAILABLE_NOW)
    _await(query)
    jobs.finish(spark, ckpt, out, jobs.FmEstimates(out), [], "_rank")
    return _reported(spark, out, FM_ESTIMATES).select("window_end", "fm_running")


def ingest_feed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land the feed: validate every line, quarantine rejects, write the subscribed posts'
    text as newline-terminated UTF-8 lines, and return those posts' ``line_id, text``."""
    out, ckpt = _folders(spark, "ingest_feed_lines")
    lines = read_landed_stream(spark, table_dir, "feed_lines")
    with jobs.replay(spark):
        query = jobs.start_ingest(lines, f"{out}_text", f"{out}_quarantine", ckpt, posts_dir=out, trigger=AVAILABLE_NOW)
    _await(query)
    return _reported(spark, out, INGESTED)


def publish_feed_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Relay the subscribed ASCII feed posts as keyless messages, quarantining rejects.

    The registered run delivers each micro-batch's messages to a per-batch folder, written
    once per batch id; pass ``lambda df, _: sinks.write_kafka_batch(df, servers, "feed.posts")``
    to :func:`hashtide.streaming.jobs.start_publish` to send them to the topic instead.
    """
    out, ckpt = _folders(spark, "publish_feed_messages")
    lines = read_landed_stream(spark, table_dir, "feed_lines")

    def deliver(messages: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(messages, out, batch_id)

    with jobs.replay(spark):
        query = jobs.start_publish(lines, f"{out}_quarantine", ckpt, deliver, trigger=AVAILABLE_NOW)
    _await(query)
    return _reported(spark, out, MESSAGES)


def current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per feed post, its latest delivery, without posts withdrawn by delete notices (stream)."""
    out, ckpt = _folders(spark, "current_posts")
    lines = read_landed_stream(spark, table_dir, "feed_lines")
    with jobs.replay(spark):
        queries = jobs.start_current_posts(lines, out, f"{out}_quarantine", ckpt, trigger=AVAILABLE_NOW)
    _await(*queries)
    try:
        return jobs.current_posts(spark, out)
    except AnalysisException:
        return spark.createDataFrame([], CURRENT_POSTS)


def stream_row_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source and ten minutes, the rows that streams read: used, unusable or late (stream)."""
    out, ckpt = _folders(spark, "stream_row_audit")
    sources = [read_landed_stream(spark, table_dir, name) for name in ("socket_lines", "kafka_messages", "feed_lines", "posts")]
    with jobs.replay(spark):
        query = audit.start_row_audit(*sources, out, ckpt, trigger=AVAILABLE_NOW)
    _await(query)
    try:
        return audit.read_row_audit(spark, out)
    except AnalysisException:
        return spark.createDataFrame([], ROW_AUDIT)
