"""Reports over consumed messages of the posts topic.

Messages are the columns a Kafka consumer yields (``topic, part_no, msg_offset, msg_key,
msg_value, msg_ts``). Only topic ``feed.posts`` is read. Values are decoded as UTF-8; null or
invalid values contribute no tokens. Message values are not split at newlines: a newline
stays inside its token. Time is ``msg_ts``; batches are epoch-aligned 2 s spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.operators import messages, ranking, tokens, windows
from hashtide.sources import tables

TIME = "msg_ts"


def message_tokens(msgs: DataFrame) -> DataFrame:
    """``msg_ts, token`` for every token of every decodable message value."""
    return tokens.tokenize(messages.message_text(msgs), "text", keep=[TIME])


def message_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text rows of the posts topic: the decoded value of every valid message."""
    return messages.message_text(tables.kafka_messages(spark, table_dir))


def tumbling_word_counts_of(msgs: DataFrame) -> DataFrame:
    return windows.tumbling_counts(message_tokens(msgs), TIME, "token", "word", "word_count")


def tumbling_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts within each 2 s batch, nothing carried between batches."""
    return tumbling_word_counts_of(tables.kafka_messages(spark, table_dir))


def batch_top_words_of(msgs: DataFrame) -> DataFrame:
    counts = tumbling_word_counts_of(msgs)
    return ranking.top_k_per_group(counts, ["batch_end"], "word_count", "word")


def batch_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each 2 s batch, the ten most frequent words of the message values."""
    return batch_top_words_of(tables.kafka_messages(spark, table_dir))


def kafka_top_hashtags_per_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each 2 s batch, the ten most frequent hashtags."""
    tagged = tokens.hashtags(message_tokens(tables.kafka_messages(spark, table_dir)))
    counts = windows.tumbling_counts(tagged, TIME, "token", "hashtag", "hashtag_count")
    return ranking.top_k_per_group(counts, ["batch_end"], "hashtag_count", "hashtag")


def kafka_trending_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding 30 s, every 10 s, top-10 words of the topic."""
    counts = windows.windowed_counts(message_tokens(tables.kafka_messages(spark, table_dir)), TIME, "token", "word", "word_count")
    return ranking.top_k_per_group(counts, ["window_end"], "word_count", "word")


def batch_preview(spark: SparkSession, table_dir: str) -> DataFrame:
    """Up to ten messages of every 2 s batch."""
    return messages.batch_preview(tables.kafka_messages(spark, table_dir))


def micro_batch_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages and tokens per 2 s batch."""
    return messages.micro_batch_sizes(tables.kafka_messages(spark, table_dir))


# The ranking statement run on the registered view of a batch's word counts; ties on the
# count are broken by the word so the ten rows are always the same.
WORD_RANKING_SQL = "select * from {view} order by word_count desc, word asc limit 10"


def query_word_counts(spark: SparkSession, table_dir: str, view: str = "words") -> DataFrame:
    """Word counts over the whole topic, exposed as a view and ranked with SQL."""
    counts = message_tokens(tables.kafka_messages(spark, table_dir)).groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("word_count")
    )
    counts.createOrReplaceTempView(view)
    return spark.sql(WORD_RANKING_SQL.format(view=view))


def posts_to_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyless messages of stored posts whose text is pure ASCII."""
    return messages.ascii_messages(tables.posts(spark, table_dir), "post_id")
