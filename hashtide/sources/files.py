"""File sources and sinks: raw feed files, newline-framed text.

The socket relay writes every post text followed by one LF. Reading such files back line
by line splits at LF, CR and CRLF (Hadoop's line reader), which is exactly how the socket
receiver frames lines: a text ending in CR loses it, a CRLF is one break, an empty text is
one empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Write each non-null text plus LF as UTF-8 files in the new folder ``path``.

    An existing folder is never replaced (the write fails instead): a rerun writes a new
    folder and readers take the latest one.
    """
    df.filter(F.col(text_col).isNotNull()).select(F.col(text_col).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in ``path``, as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files, one JSON record per line: column ``value``."""
    return spark.read.text(path)
