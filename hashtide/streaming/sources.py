"""Stream sources: socket lines, topic messages and replayed landed files.

All sources yield the same columns as the landed tables, so every operator reads a live
stream and a stored table alike.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.operators.messages import POSTS_TOPIC
from hashtide.sources.schemas import TABLE_SCHEMAS


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, each stamped with its arrival time.

    The socket source is not replayable: use it for live viewing; land lines to files for
    restartable jobs.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("timestamp").alias("arrived_at"), F.col("value"))


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = POSTS_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a topic, from the earliest offset by default, in the landed-table columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_columns(reader.load())


def read_kafka_partitions(
    spark: SparkSession, bootstrap_servers: str, partitions: list[int], topic: str = POSTS_TOPIC, starting_offsets: str = "earliest"
) -> list[DataFrame]:
    """One stream per topic partition, for windows that wait for the slowest of them."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    return [kafka_columns(reader.option("assign", json.dumps({topic: [part]})).load()) for part in partitions]


def split_partitions(messages: DataFrame, partitions: list[int], topic: str = POSTS_TOPIC) -> list[DataFrame]:
    """Landed messages as one stream per topic partition, like :func:`read_kafka_partitions`."""
    return [messages.where((F.col("topic") == topic) & (F.col("part_no") == part)) for part in partitions]


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename a Kafka source's columns to the landed-table names."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed Parquet files of table ``name``, read as a stream with its schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def with_arrival_time(df: DataFrame, col: str = "arrived_at") -> DataFrame:
    """Stamp rows of a source that carries no time with the micro-batch's processing time."""
    return df.withColumn(col, F.current_timestamp())


def read_landed_stream(
    spark: SparkSession, table_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed table ``{table_dir}/{name}.parquet`` replayed as a stream, with its schema.

    The table may be a folder of Parquet files (new files join the stream as they land) or a
    single file.
    """
    from hashtide.sources.tables import table_path

    path = table_path(table_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir) if single else reader.parquet(path)
