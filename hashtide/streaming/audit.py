"""Accounts for every row that the stream jobs read.

A row is used, unusable (it holds no text to read) or late. Only posts can be late: those whose
event time is too far from their arrival for the event-time reports. The other sources are read by
arrival, and their windows wait for the slowest part, so none of their rows is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashtide.functions.text import utf8_text
from hashtide.functions.time import bucket_start, within_lateness
from hashtide.operators import feed
from hashtide.operators.messages import POSTS_TOPIC
from hashtide.streaming import jobs, sinks

BUCKET_SECONDS = 600


def row_fates(socket_lines: DataFrame, messages: DataFrame, feed_lines: DataFrame, posts: DataFrame) -> DataFrame:
    """``source, at, unusable, late`` of every row of the four sources."""

    def fates(rows: DataFrame, source: str, at: str, unusable: Column, late: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(at).alias("at"), unusable.alias("unusable"), (~unusable & late).alias("late"))

    on_time = F.col("created_at").isNull() | within_lateness("received_at", "created_at")
    parts = [
        fates(socket_lines, "socket", "arrived_at", F.lit(False), F.lit(False)),
        fates(messages.where(F.col("topic") == POSTS_TOPIC), "topic", "msg_ts", utf8_text("msg_value").isNull(), F.lit(False)),
        fates(feed.classify(feed_lines), "feed", "landed_at", F.col("status") != feed.ACCEPTED, F.lit(False)),
        fates(posts, "posts", "received_at", F.col("text").isNull(), ~on_time),
    ]
    return reduce(DataFrame.union, parts)


def row_counts(fates: DataFrame) -> DataFrame:
    """Rows per source and ten minutes, by what became of them."""
    counted = fates.groupBy("source", bucket_start("at", BUCKET_SECONDS).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("unusable").alias("rows_unusable"), F.count_if("late").alias("rows_late")
    )
    return counted.withColumn("rows_used", F.col("rows_read") - F.col("rows_unusable") - F.col("rows_late"))


def start_row_audit(
    socket_lines: DataFrame, messages: DataFrame, feed_lines: DataFrame, posts: DataFrame, out_dir: str, checkpoint: str,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Keep the row counts of the four streams; each batch writes those that it changed.

    The counts have no watermark: a row that comes however late is still counted. Their state is one
    row per source and ten minutes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, out_dir, batch_id)

    counts = row_counts(row_fates(socket_lines, messages, feed_lines, posts))
    return jobs.start_query(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, name)


def read_row_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as of the last batch."""
    columns = ("rows_read", "rows_unusable", "rows_late", "rows_used")
    latest = sinks.read_batches(spark, out_dir).groupBy("source", "bucket_start").agg(F.max_by(F.struct(*columns), "batch_id").alias("counts"))
    return latest.select("source", "bucket_start", "counts.*")
