"""What windowed jobs leave out because it came after its window had closed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from hashtide.streaming import sinks


def _late_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_late"


class _LateCounts(StreamingQueryListener):
    def __init__(self, spark: SparkSession, run_id: str, out_dir: str):
        self.spark, self.run_id, self.late_dir = spark, run_id, _late_dir(out_dir)

    def record(self, progress) -> None:
        dropped = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if dropped:
            row = self.spark.range(1).select(F.lit(dropped).cast("long").alias("late_counts"))
            sinks.write_batch_parquet(row, self.late_dir, progress.batchId)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self.run_id:
            self.record(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id:
            self.spark.streams.removeListener(self)


def report_late_counts(query: StreamingQuery, out_dir: str) -> None:
    """Write, per micro-batch that dropped any, how many counts of a key in a window came too late.

    Spark combines the rows of a key and window within each task before it drops them, so this
    is at most the number of rows. It is written shortly after the batch.
    """
    spark = SparkSession.active()
    spark.streams.addListener(_LateCounts(spark, str(query.runId), out_dir))


def read_late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``late_counts, batch_id`` of a job; empty when nothing came too late."""
    try:
        return sinks.read_batches(spark, _late_dir(out_dir))
    except AnalysisException:
        return spark.createDataFrame([], "late_counts long, batch_id int")
