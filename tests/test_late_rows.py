"""Windows wait for a slow topic partition, and what still comes too late is reported."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from hashtide.sources.schemas import TABLE_SCHEMAS
from hashtide.streaming import jobs, sinks
from hashtide.streaming.late import read_late_counts
from hashtide.streaming.sources import read_table_stream, split_partitions

START = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
FILES = 5
BEHIND = 300


@pytest.fixture()
def messages(spark, tmp_path):
    """Five files, one micro-batch each, in which partition 1 is 300 s behind partition 0."""
    schema = TABLE_SCHEMAS["kafka_messages"]
    for i in range(FILES):
        rows = [(0, "fast", 60 * i), (1, "slow slow slow slow slow", 60 * i - BEHIND)]
        values = [
            {"topic": "feed.posts", "part_no": part, "msg_offset": i, "msg_value": bytearray(text.encode()),
             "msg_ts": START + dt.timedelta(seconds=at)}
            for part, text, at in rows
        ]
        df = spark.createDataFrame([tuple(v.get(f) for f in schema.fieldNames()) for v in values], schema)
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "messages"))
    return read_table_stream(spark, str(tmp_path / "messages"), "kafka_messages", max_files_per_trigger=1)


def counted(spark, messages, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    query = jobs.start_batch_top_words(messages, out, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == FILES
    jobs.finish(spark, checkpoint, out, jobs.RankWindows(out, "word", "word_count", "batch_end"), ["word"], "word_count",
                "batch_start", "batch_end")
    rows = sinks.read_batches(spark, out).groupBy("word").agg(F.sum("word_count").alias("total")).collect()
    return {r.word: r.total for r in rows}, out


def test_a_stream_per_partition_loses_nothing(spark, messages, tmp_path):
    totals, out = counted(spark, split_partitions(messages, [0, 1]), tmp_path)
    assert totals == {"fast": FILES, "slow": 5 * FILES}
    assert read_late_counts(spark, out).count() == 0


def test_one_stream_over_all_partitions_is_refused(spark, messages, tmp_path):
    with pytest.raises(TypeError, match="per topic partition"):
        counted(spark, messages, tmp_path)


def test_what_comes_too_late_is_reported(spark, messages, tmp_path):
    # As if both senders wrote to one partition, out of order.
    totals, out = counted(spark, [messages], tmp_path)
    lost = FILES - totals["slow"] // 5
    assert totals["fast"] == FILES and lost > 0
    for _ in range(50):
        late = read_late_counts(spark, out).agg(F.sum("late_counts")).first()[0]
        if late == lost:
            break
        time.sleep(0.2)
    assert late == lost
