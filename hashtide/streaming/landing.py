"""Landing of raw feed files: every line gets an id that it keeps.

The id is made of the number of the line's file and of its place in the file, so no two lines
share one, equal lines included. File numbers are kept in a table beside the landed lines. A job
that goes on from its checkpoint, or a new job that reads the same files again with that table,
gives every line the same id.

Files must be complete when they appear in the folder, as with any file stream. One job at a time
may number files in a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashtide.sources.schemas import FEED_LINES
from hashtide.streaming import jobs, sinks

# The minute of arrival as paths name it, in UTC: 20260406T0905.
MINUTE_IN_PATH = r"(\d{8}T\d{4})"
# Bits of an id for the line's place in its file.
LINE_BITS = 32


def read_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of raw feed files as a stream: ``file, block, landed_at, value``.

    ``landed_at`` is the minute that the file's path names, or else when the file was written.
    Lines end at LF, CR or CRLF; blank and repeated lines stay.
    """
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    minute = F.concat(F.regexp_extract("_metadata.file_path", MINUTE_IN_PATH, 1), F.lit("Z"))
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.coalesce(F.try_to_timestamp(minute, F.lit("yyyyMMdd'T'HHmmX")), F.col("_metadata.file_modification_time")).alias("landed_at"),
        "value",
    )


class LandLines:
    """``foreachBatch`` function: write a batch's lines with their ids.

    Spark may read a file in several blocks and cuts them differently from run to run. The place
    of a line is counted over all blocks before its own, so it does not depend on the cuts.
    """

    def __init__(self, out_dir: str, numbers_dir: str):
        self.out_dir, self.numbers_dir = out_dir, numbers_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # These numbers follow each other within a block.
        rows = batch.withColumn("row", F.monotonically_increasing_id())
        blocks = rows.groupBy("file", "block").agg(F.min("row").alias("first"), F.count("*").alias("lines")).persist()
        try:
            numbers = self._file_numbers(blocks.select("file").distinct())
            earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
            starts = blocks.withColumn("before", before).join(numbers, "file").select(
                "file", "block", (F.shiftleft("number", LINE_BITS) + F.col("before") - F.col("first")).alias("start")
            )
            landed = rows.join(starts, ["file", "block"]).select((F.col("start") + F.col("row")).alias("line_id"), "landed_at", "value")
            sinks.write_batch_parquet(landed, self.out_dir, batch_id)
        finally:
            blocks.unpersist()

    def _file_numbers(self, files: DataFrame) -> DataFrame:
        """``file, number`` of all files so far; new ones follow in the order of their names."""
        spark = files.sparkSession
        try:
            known = spark.read.parquet(self.numbers_dir).select("file", "number")
        except AnalysisException:
            known = spark.createDataFrame([], "file string, number long")
        last = known.agg(F.max("number")).first()[0]
        following = 0 if last is None else last + 1
        new = files.join(known, "file", "left_anti")
        if not new.isEmpty():
            place = F.row_number().over(Window.orderBy("file")) - 1
            new.select("file", (place + F.lit(following)).cast("long").alias("number")).write.parquet(f"{self.numbers_dir}/from={following}")
        return spark.read.parquet(self.numbers_dir).select("file", "number")


def start_landing(
    files: DataFrame, out_dir: str, numbers_dir: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Write the lines of :func:`read_feed_files` as a table of feed lines that other jobs follow."""
    return jobs.start_query(files.writeStream.foreachBatch(LandLines(out_dir, numbers_dir)), checkpoint, trigger, name)


def read_feed_stream(spark: SparkSession, landed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines as a stream, from the folder that a landing job writes, now or later."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landed_dir.rstrip('/')}/batch_id=*")
