"""Jobs over raw feed lines: validation, quarantine, typed posts, and the relays.

The landing path is: validate every line (accepted or quarantined with a reason), keep the
posts the subscription selects, then either write their text as newline-framed lines (the
socket relay) or publish the ASCII ones as keyless messages (the topic relay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.functions.text import is_ascii
from hashtide.operators import feed, influence, ranking, tokens, windows
from hashtide.session import materialize
from hashtide.sources import tables

TIME = "landed_at"


def extract_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text of every accepted feed line."""
    return feed.extract_text(tables.feed_lines(spark, table_dir))


def rejected_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rejected feed line with its reason, written to a new quarantine table."""
    return materialize(feed.rejected_records(tables.feed_lines(spark, table_dir)))


def feed_reject_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per landing minute: accepted lines and rejects per reason."""
    return feed.reject_summary(tables.feed_lines(spark, table_dir))


def parse_feed_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed post rows of the accepted feed lines, written to a new table."""
    return materialize(feed.parse_posts(tables.feed_lines(spark, table_dir)))


def selected_posts(lines: DataFrame) -> DataFrame:
    """Accepted lines kept by the default subscription rule."""
    return feed.subscribed(feed.parse_posts(lines))


def ingest_feed_lines_of(lines: DataFrame) -> DataFrame:
    return selected_posts(lines).select("line_id", "text")


def ingest_feed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted, subscribed posts of the feed: the text the socket relay writes."""
    return ingest_feed_lines_of(tables.feed_lines(spark, table_dir))


def publish_feed_messages_of(lines: DataFrame) -> DataFrame:
    kept = selected_posts(lines).filter(is_ascii("text"))
    return kept.select("line_id", F.lit(None).cast("binary").alias("msg_key"), F.col("text").cast("binary").alias("msg_value"))


def publish_feed_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyless ASCII messages the topic relay publishes for the subscribed feed posts."""
    return publish_feed_messages_of(tables.feed_lines(spark, table_dir))


def feed_to_trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """End to end: feed lines to sliding top-10 hashtags by landing time."""
    posts = selected_posts(tables.feed_lines(spark, table_dir))
    tagged = tokens.hashtags(tokens.post_tokens(posts, "text", keep=[TIME]))
    counts = windows.windowed_counts(tagged, TIME, "token", "hashtag", "hashtag_count")
    return ranking.top_k_per_group(counts, ["window_end"], "hashtag_count", "hashtag")


def feed_to_batch_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """End to end on the message path: feed lines to top-10 words per 2 s landing batch."""
    posts = selected_posts(tables.feed_lines(spark, table_dir)).filter(is_ascii("text"))
    toks = tokens.tokenize(posts, "text", keep=[TIME])
    counts = windows.tumbling_counts(toks, TIME, "token", "word", "word_count")
    return ranking.top_k_per_group(counts, ["batch_end"], "word_count", "word")


def current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per feed post, its latest delivery, without posts withdrawn by delete notices."""
    return feed.not_withdrawn(feed.post_states(feed.post_changes(tables.feed_lines(spark, table_dir))))


def mention_influence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score of every account by who mentions it in feed posts."""
    posts = feed.posts_by_name(tables.feed_lines(spark, table_dir), influence.NAME)
    # Authors who mention nobody stay as rows without a name.
    named = posts.select("account", F.explode_outer(influence.mentioned_names(F.col("text"))).alias("mentioned")).distinct()
    named = materialize(named)
    mentions = named.where("mentioned <> account")
    accounts = named.select("account").union(mentions.select("mentioned")).distinct()
    return influence.influence(mentions, accounts)
