"""Declared schemas of the landed tables and stream records.

Streams are read with these schemas instead of inferring them, so an empty or odd batch
never changes a query's shape.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("created_at", TimestampType()),
        StructField("author_id", LongType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)

FEED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

SOCKET_LINES = StructType(
    [
        StructField("arrived_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

KAFKA_MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("part_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_ts", TimestampType()),
    ]
)

FEED_FILTERS = StructType(
    [
        StructField("filter_id", LongType()),
        StructField("name", StringType()),
        StructField("langs", ArrayType(StringType())),
        StructField("west", DoubleType()),
        StructField("south", DoubleType()),
        StructField("east", DoubleType()),
        StructField("north", DoubleType()),
        StructField("track", ArrayType(StringType())),
        StructField("match_all", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "socket_lines": SOCKET_LINES,
    "kafka_messages": KAFKA_MESSAGES,
    "feed_filters": FEED_FILTERS,
}
