"""Readers of the landed Parquet tables.

A table ``name`` lives at ``{table_dir}/{name}.parquet`` (a file or a folder of files).
Columns are selected by the declared schema, so scans read only what a query uses
(Catalyst prunes the rest) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from hashtide.sources.schemas import TABLE_SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


# Near-unique column of each table, used to spread rows of a narrowly split input.
SPREAD_KEYS = {
    "posts": "post_id",
    "feed_lines": "line_id",
    "socket_lines": "arrived_at",
    "kafka_messages": "msg_offset",
}


def core_count(spark: SparkSession) -> int | None:
    """Cores of the session's cluster, or None where the session cannot tell (Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except PySparkNotImplementedError:
        return None


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-repartition ``df`` over all cores when its scan has fewer splits than cores.

    Texts explode into many tokens per row, so a table stored as one or two large Parquet
    row groups would otherwise tokenize in one or two tasks. Moving the raw rows once is
    cheap next to that. A widely split input (the normal case on a cluster) is returned
    unchanged. Filters and column pruning still reach the scan below the exchange.
    """
    cores = core_count(df.sparkSession)
    if cores is None:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared column order, spread over the cores."""
    df = spark.read.parquet(table_path(table_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    df = df.select(*[f.name for f in schema.fields])
    key = SPREAD_KEYS.get(name)
    return spread(df, key) if key else df


def posts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "posts")


def feed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "feed_lines")


def socket_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "socket_lines")


def kafka_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "kafka_messages")


def feed_filters(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "feed_filters")
