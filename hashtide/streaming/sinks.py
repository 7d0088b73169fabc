"""Sinks: per-batch Parquet folders, newline-framed text, topic messages, console reports.

``foreachBatch`` may run a micro-batch again after a failure. Each batch writes its own
``batch_id=N`` folder; a retry finding that folder committed (``_SUCCESS`` present) leaves
it as it is, and one finding only an uncommitted attempt of the same batch replaces it. So
output is exactly once per batch id although the callback is at least once, and nothing
but the batch's own unfinished output is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.sources.console import print_report, report_lines

__all__ = [
    "batch_folder",
    "committed",
    "print_report",
    "read_batches",
    "report_lines",
    "write_batch_parquet",
    "write_batch_text",
    "write_kafka_batch",
]

BatchFn = Callable[[DataFrame, int], None]


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker in ``folder``."""
    try:
        spark.read.text(f"{folder}/_SUCCESS").limit(1).collect()
    except AnalysisException:
        return False
    return True


def write_batch_parquet(df: DataFrame, out_dir: str, batch_id: int) -> None:
    folder = batch_folder(out_dir, batch_id)
    if not committed(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def write_batch_text(df: DataFrame, text_col: str, out_dir: str, batch_id: int) -> None:
    """Each non-null text plus LF as UTF-8, in the batch's folder."""
    folder = batch_folder(out_dir, batch_id)
    if not committed(df.sparkSession, folder):
        texts = df.filter(F.col(text_col).isNotNull()).select(F.col(text_col).alias("value"))
        texts.write.mode("overwrite").text(folder)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the batches wrote, with the ``batch_id`` column recovered from folder names."""
    return spark.read.parquet(out_dir)


def write_kafka_batch(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``msg_key``/``msg_value`` rows to a topic as a batch write."""
    (
        df.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
