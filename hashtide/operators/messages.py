"""Message shaping for the posts topic.

Consumed messages carry ``topic, part_no, msg_offset, msg_key, msg_value, msg_ts``, the
columns a Kafka source yields (renamed). Values are text as bytes; a value that is null or
not valid UTF-8 yields no text. Published messages are keyless and must be pure ASCII: a
post with any other character is dropped whole, never re-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.text import is_ascii, token_array, utf8_text
from hashtide.functions.time import bucket_start

POSTS_TOPIC = "feed.posts"
PREVIEW_ROWS = 10


def topic_messages(messages: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def message_text(messages: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """``topic, part_no, msg_offset, msg_ts, text`` for every message with a UTF-8 value."""
    decoded = topic_messages(messages, topic).withColumn("text", utf8_text("msg_value"))
    return decoded.filter(F.col("text").isNotNull()).select("topic", "part_no", "msg_offset", "msg_ts", "text")


def ascii_messages(df: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """Keyless messages of the ASCII texts: ``id, msg_key (null), msg_value``."""
    return df.filter(is_ascii(text_col)).select(
        id_col,
        F.lit(None).cast("binary").alias("msg_key"),
        # ASCII text has the same bytes in UTF-8, so a plain cast is exact here.
        F.col(text_col).cast("binary").alias("msg_value"),
    )


def batch_preview(messages: DataFrame, seconds: int = 2, rows: int = PREVIEW_ROWS, topic: str = POSTS_TOPIC) -> DataFrame:
    """Up to ``rows`` messages of every batch, as a console preview would show them."""
    m = topic_messages(messages, topic).select(
        bucket_start("msg_ts", seconds).alias("batch_start"), "part_no", "msg_offset", utf8_text("msg_value").alias("text")
    )
    order = Window.partitionBy("batch_start").orderBy("part_no", "msg_offset")
    return m.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= rows).drop("_n")


def micro_batch_sizes(messages: DataFrame, seconds: int = 2, topic: str = POSTS_TOPIC) -> DataFrame:
    """Per batch: all messages, and tokens of the values that are valid UTF-8."""
    m = topic_messages(messages, topic)
    text = utf8_text("msg_value")
    tokens = F.when(text.isNotNull(), F.size(token_array(text))).otherwise(F.lit(0))
    return m.groupBy(bucket_start("msg_ts", seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(tokens).cast("bigint").alias("tokens")
    )
