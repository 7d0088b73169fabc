"""Continuous jobs equal the batch reports, and survive a stop and restart."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from hashtide.plans import feed_jobs, post_reports, socket_reports, topic_reports
from hashtide.sources import tables
from hashtide.streaming import jobs, sinks
from hashtide.streaming.sources import read_table_stream, split_partitions

AVAILABLE_NOW = {"availableNow": True}


def land(table_dir, name, order_col, parts, dest):
    """Land a table as ``parts`` Parquet files in time order, oldest file first."""
    t = pq.read_table(f"{table_dir}/{name}.parquet").sort_by(order_col)
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:04d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hashtide-stream-")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def closed_prefix(spark_batch, streamed, end_col="window_end"):
    """Rows of the batch report on the windows the stream has closed."""
    last = streamed.agg(F.max(end_col)).first()[0]
    return spark_batch.filter(F.col(end_col) <= F.lit(last)), last


def test_trending_stream_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/lines"
    land(sf001, "socket_lines", "arrived_at", 4, src)
    stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
    run(jobs.start_trending(stream, f"{scratch}/out", f"{scratch}/ckpt", watermark_delay="0 seconds", trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, f"{scratch}/out")
    assert streamed.select("batch_id").distinct().count() >= 3
    expected, last = closed_prefix(socket_reports.trending_hashtags(spark, sf001), streamed)
    max_ts = tables.socket_lines(spark, sf001).agg(F.max("arrived_at")).first()[0]
    assert (max_ts - last).total_seconds() < 30
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())


def test_trending_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    src = f"{scratch}/lines"
    paths = land(sf001, "socket_lines", "arrived_at", 4, f"{scratch}/all")
    os.makedirs(src)
    for p in paths[:2]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    run(jobs.start_trending(read_table_stream(spark, src, "socket_lines"), out, ckpt, hashtags_only=False, trigger=AVAILABLE_NOW))
    for p in paths[2:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    run(jobs.start_trending(read_table_stream(spark, src, "socket_lines"), out, ckpt, hashtags_only=False, trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, out)
    assert streamed.groupBy("window_end", "word").count().filter("count > 1").count() == 0
    expected, _ = closed_prefix(socket_reports.trending_words(spark, sf001), streamed)
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())


def test_hashtag_report_stream_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/lines"
    land(sf001, "socket_lines", "arrived_at", 3, src)
    stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
    run(jobs.start_hashtag_report(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, f"{scratch}/out")
    expected, _ = closed_prefix(socket_reports.hashtag_report(spark, sf001), streamed)
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())


def test_running_totals_stream_final_state(spark, sf001, scratch):
    src = f"{scratch}/lines"
    land(sf001, "socket_lines", "arrived_at", 3, src)
    for hashtags_only, report, key in [(True, socket_reports.running_hashtag_totals, "hashtag"), (False, socket_reports.running_word_totals, "word")]:
        out, ckpt = f"{scratch}/out-{key}", f"{scratch}/ckpt-{key}"
        stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
        run(jobs.start_running_totals(stream, out, ckpt, hashtags_only=hashtags_only, trigger=AVAILABLE_NOW))
        assert_same_rows(jobs.latest_totals(spark, out, key), report(spark, sf001).toPandas())


def test_fm_running_stream(spark, sf001, scratch):
    src = f"{scratch}/lines"
    land(sf001, "socket_lines", "arrived_at", 3, src)
    stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
    run(jobs.start_fm_running(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, f"{scratch}/out").orderBy("batch_id").collect()
    values = [r.fm_running for r in streamed]
    assert values == sorted(values)
    final = socket_reports.fm_running_estimates(spark, sf001).agg(F.max("fm_running")).first()[0]
    assert values[-1] == final


def test_batch_top_words_stream_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/msgs"
    land(sf001, "kafka_messages", "msg_ts", 4, src)
    stream = read_table_stream(spark, src, "kafka_messages", max_files_per_trigger=1)
    parts = [r.part_no for r in spark.read.parquet(src).select("part_no").distinct().collect()]
    run(jobs.start_batch_top_words(split_partitions(stream, parts), f"{scratch}/out", f"{scratch}/ckpt", trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, f"{scratch}/out")
    expected, _ = closed_prefix(topic_reports.batch_top_words(spark, sf001), streamed, "batch_end")
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())


def test_late_trending_stream_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/posts"
    land(sf001, "posts", "received_at", 4, src)
    stream = read_table_stream(spark, src, "posts", max_files_per_trigger=1)
    main, side = jobs.start_late_trending(stream, f"{scratch}/out", f"{scratch}/dropped", f"{scratch}/ckpt", trigger=AVAILABLE_NOW)
    run(main)
    run(side)
    streamed = sinks.read_batches(spark, f"{scratch}/out")
    expected, _ = closed_prefix(post_reports.stream_trending_hashtags_late(spark, sf001), streamed)
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())
    dropped = sinks.read_batches(spark, f"{scratch}/dropped").orderBy(F.desc("batch_id")).first().dropped_rows
    posts = tables.posts(spark, sf001).withColumn("ts", F.coalesce("created_at", "received_at"))
    late = posts.filter(F.abs(F.unix_micros("received_at") - F.unix_micros("ts")) > 600_000_000).count()
    assert dropped == late


def test_ingest_stream_lands_text_and_quarantine(spark, sf001, scratch):
    src = f"{scratch}/feed"
    land(sf001, "feed_lines", "line_id", 3, src)
    stream = read_table_stream(spark, src, "feed_lines", max_files_per_trigger=1)
    run(jobs.start_ingest(stream, f"{scratch}/text", f"{scratch}/quarantine", f"{scratch}/ckpt", trigger=AVAILABLE_NOW))
    quarantined = sinks.read_batches(spark, f"{scratch}/quarantine").drop("batch_id")
    assert_same_rows(quarantined, feed_jobs.rejected_records(spark, sf001).toPandas())
    landed = spark.read.text(f"{scratch}/text").select(F.col("value").alias("line"))
    texts = feed_jobs.ingest_feed_lines(spark, sf001)
    from hashtide.operators import tokens

    expected = tokens.split_lines(texts, "text")
    assert_same_rows(landed, expected.toPandas())


def test_publish_stream_relays_ascii_messages(spark, sf001, scratch):
    src = f"{scratch}/feed"
    land(sf001, "feed_lines", "line_id", 2, src)
    stream = read_table_stream(spark, src, "feed_lines", max_files_per_trigger=1)
    out = f"{scratch}/messages"

    def publish(df, batch_id):
        sinks.write_batch_parquet(df, out, batch_id)

    run(jobs.start_publish(stream, f"{scratch}/quarantine", f"{scratch}/ckpt", publish, trigger=AVAILABLE_NOW))
    relayed = sinks.read_batches(spark, out).drop("batch_id")
    assert_same_rows(relayed, feed_jobs.publish_feed_messages(spark, sf001).toPandas())


def test_preview_and_console_report_run_on_a_stream(spark, sf0001, scratch, capsys):
    src = f"{scratch}/lines"
    land(sf0001, "socket_lines", "arrived_at", 2, src)
    stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
    run(jobs.start_console_report(stream, f"{scratch}/ckpt-report", trigger=AVAILABLE_NOW))
    printed = capsys.readouterr().out
    assert "*** Top 10 Hashtags ***" in printed
    run(jobs.start_preview(read_table_stream(spark, src, "socket_lines"), f"{scratch}/ckpt-preview", trigger=AVAILABLE_NOW))


def test_socket_and_kafka_sources_declare_columns(spark):
    from hashtide.streaming import sources

    raw = spark.createDataFrame(
        [("feed.posts", 0, 5, None, b"x", None)],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    assert sources.kafka_columns(raw).columns == ["topic", "part_no", "msg_offset", "msg_key", "msg_value", "msg_ts"]
    stamped = sources.with_arrival_time(spark.createDataFrame([("a",)], "value string"))
    assert stamped.columns == ["value", "arrived_at"] and stamped.first().arrived_at is not None


def test_hashtag_report_running_estimate_survives_restart(spark, sf001, scratch):
    paths = land(sf001, "socket_lines", "arrived_at", 4, f"{scratch}/all")
    src = f"{scratch}/lines"
    os.makedirs(src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for chunk in (paths[:2], paths[2:]):
        for p in chunk:
            os.link(p, f"{src}/{os.path.basename(p)}")
        stream = read_table_stream(spark, src, "socket_lines", max_files_per_trigger=1)
        run(jobs.start_hashtag_report(stream, out, ckpt, trigger=AVAILABLE_NOW))
    streamed = sinks.read_batches(spark, out)
    assert streamed.groupBy("window_end", "hashtag").count().filter("count > 1").count() == 0
    expected, _ = closed_prefix(socket_reports.hashtag_report(spark, sf001), streamed)
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())


@pytest.mark.parametrize("words", [False, True])
def test_feed_end_to_end_streams_equal_batch(spark, sf001, scratch, words):
    src = f"{scratch}/feed"
    land(sf001, "feed_lines", "landed_at", 3, src)
    stream = read_table_stream(spark, src, "feed_lines", max_files_per_trigger=1)
    start = jobs.start_feed_batch_top_words if words else jobs.start_feed_trending
    main, side = start(stream, f"{scratch}/out", f"{scratch}/quarantine", f"{scratch}/ckpt", trigger=AVAILABLE_NOW)
    run(main)
    run(side)
    streamed = sinks.read_batches(spark, f"{scratch}/out")
    end_col = "batch_end" if words else "window_end"
    batch = feed_jobs.feed_to_batch_top_words if words else feed_jobs.feed_to_trending_hashtags
    expected, _ = closed_prefix(batch(spark, sf001), streamed, end_col)
    assert_same_rows(streamed.drop("batch_id"), expected.toPandas())
    quarantined = sinks.read_batches(spark, f"{scratch}/quarantine").drop("batch_id")
    assert_same_rows(quarantined, feed_jobs.rejected_records(spark, sf001).toPandas())


def test_batch_sink_keeps_a_committed_batch(spark, scratch):
    out = f"{scratch}/out"
    first = spark.createDataFrame([(1,)], "x int")
    sinks.write_batch_parquet(first, out, 7)
    assert sinks.committed(spark, sinks.batch_folder(out, 7))
    # A retry of the same batch id leaves the committed output untouched.
    sinks.write_batch_parquet(spark.createDataFrame([(2,), (3,)], "x int"), out, 7)
    assert [r.x for r in sinks.read_batches(spark, out).collect()] == [1]
    assert not sinks.committed(spark, sinks.batch_folder(out, 8))


def test_text_lines_never_replace_an_existing_folder(spark, scratch):
    from hashtide.sources import files

    df = spark.createDataFrame([("a",)], "text string")
    files.write_lines(df, "text", f"{scratch}/lines")
    with pytest.raises(Exception):
        files.write_lines(df, "text", f"{scratch}/lines")


@pytest.mark.parametrize("name", ["feed_to_trending_hashtags", "feed_to_batch_top_words"])
def test_feed_stream_runs_to_the_end_equal_batch(spark, sf001, name):
    from hashtide.plans import continuous

    streamed = getattr(continuous, name)(spark, sf001)
    assert_same_rows(streamed, getattr(feed_jobs, name)(spark, sf001).toPandas())


def test_finish_reports_the_open_windows_once(spark, sf001, scratch):
    src = f"{scratch}/lines"
    land(sf001, "socket_lines", "arrived_at", 2, src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run(jobs.start_trending(read_table_stream(spark, src, "socket_lines"), out, ckpt, trigger=AVAILABLE_NOW))
    before = sinks.read_batches(spark, out).count()
    jobs.finish(spark, ckpt, out, jobs.RankWindows(out, "hashtag", "hashtag_count"), ["hashtag"], "hashtag_count")
    streamed = sinks.read_batches(spark, out)
    assert streamed.count() > before
    assert_same_rows(streamed.drop("batch_id"), socket_reports.trending_hashtags(spark, sf001).toPandas())


def test_continuous_ingest_equals_batch(spark, sf001):
    from hashtide.plans import continuous

    assert_same_rows(continuous.ingest_feed_lines(spark, sf001), feed_jobs.ingest_feed_lines(spark, sf001).toPandas())


def test_continuous_publish_equals_batch(spark, sf001):
    from hashtide.plans import continuous

    assert_same_rows(continuous.publish_feed_messages(spark, sf001), feed_jobs.publish_feed_messages(spark, sf001).toPandas())


def _land_lines(spark, folder, name, rows):
    """Land hand-made socket lines (seconds after an epoch, text) as one Parquet file."""
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=s), v) for s, v in rows], "arrived_at timestamp, value string")
    df.coalesce(1).write.parquet(f"{folder}/_staging_{name}")
    part = next(p for p in os.listdir(f"{folder}/_staging_{name}") if p.endswith(".parquet"))
    os.link(f"{folder}/_staging_{name}/{part}", f"{folder}/{name}.parquet")
    return t0


def _fm_estimate(tags):
    import hashlib

    def rank(tag):
        h = int.from_bytes(hashlib.md5(tag.encode("utf-8")).digest()[:4], "big")
        return 32 if h == 0 else (h & -h).bit_length() - 1

    return 2 ** max(rank(t) for t in tags)


def test_restart_with_late_and_empty_input(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    report, totals, fm = f"{scratch}/report", f"{scratch}/totals", f"{scratch}/fm"
    runs = [
        [(1, "spark #a #a"), (9, "#b  x#y"), (10, "#A #a,"), (10, "#b"), (29, "no tags")],
        [(30, "#é #a"), (75, "#c")],
        [(5, "#late"), (200, "flush")],
    ]
    expected_ends = [[10, 20], [30, 40, 50, 60], [80, 90, 100]]
    # The since-start estimate has no window, so the late line's hashtag counts too.
    expected_fm_running = [4, 8, _fm_estimate(["#a", "#b", "x#y", "#A", "#a,", "#é", "#c", "#late"])]
    expected_a = [2, 3, 3]
    for i, rows in enumerate(runs):
        t0 = _land_lines(spark, src, f"run{i}", rows)
        def stream():
            return read_table_stream(spark, src, "socket_lines")
        run(jobs.start_hashtag_report(stream(), report, f"{scratch}/ckpt-report", watermark_delay="0 seconds", trigger=AVAILABLE_NOW))
        run(jobs.start_running_totals(stream(), totals, f"{scratch}/ckpt-totals", trigger=AVAILABLE_NOW))
        run(jobs.start_fm_running(stream(), fm, f"{scratch}/ckpt-fm", trigger=AVAILABLE_NOW))
        emitted = sinks.read_batches(spark, report).toPandas()
        ends = sorted({int((e - t0).total_seconds()) for e in emitted.window_end})
        assert ends == sum(expected_ends[: i + 1], [])
        assert sinks.read_batches(spark, fm).orderBy(F.desc("batch_id")).first().fm_running == expected_fm_running[i]
        latest = {r.hashtag: r.total for r in jobs.latest_totals(spark, totals, "hashtag").collect()}
        assert latest["#a"] == expected_a[i]
    # The late line arrived after its windows had closed: it is in the running totals but in no window.
    assert "#late" not in set(emitted.hashtag)
    assert latest["#late"] == 1
    final = emitted[emitted.window_end == t0 + __import__("datetime").timedelta(seconds=100)]
    assert list(final.hashtag) == ["#c"] and list(final.fm_window) == [8] and list(final.fm_running) == [8]


def test_stream_runs_with_nothing_to_report(spark, scratch):
    from hashtide.plans import continuous

    # Made-up landing with lines that hold no hashtag.
    land_dir = f"{scratch}/tables"
    os.makedirs(land_dir)
    _land_lines(spark, land_dir, "socket_lines", [(1, "no tags here"), (50, "still none")])
    assert continuous.trending_hashtags(spark, land_dir).count() == 0
    assert continuous.hashtag_report(spark, land_dir).columns[-2:] == ["fm_window", "fm_running"]
    assert continuous.fm_running_estimates(spark, land_dir).count() == 0
    assert continuous.running_hashtag_totals(spark, land_dir).count() == 0
    assert continuous.trending_words(spark, land_dir).count() > 0


@pytest.mark.parametrize(
    "name", ["feed_to_trending_hashtags", "feed_to_batch_top_words", "ingest_feed_lines", "publish_feed_messages"]
)
def test_feed_stream_runs_on_odd_rows_equal_batch(spark, odd_dir, name):
    from hashtide.plans import continuous

    assert_same_rows(getattr(continuous, name)(spark, odd_dir), getattr(feed_jobs, name)(spark, odd_dir).toPandas())


def test_a_finished_checkpoint_takes_no_new_run(spark, sf0001, scratch):
    land(sf0001, "socket_lines", "arrived_at", 1, f"{scratch}/lines")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    start = lambda: jobs.start_trending(read_table_stream(spark, f"{scratch}/lines", "socket_lines"), out, checkpoint, trigger=AVAILABLE_NOW)
    run(start())
    for _ in range(2):
        jobs.finish(spark, checkpoint, out, jobs.RankWindows(out, "hashtag", "hashtag_count"), ["hashtag"], "hashtag_count")
    reported = sinks.read_batches(spark, out)
    assert reported.count() == reported.select("window_end", "hashtag").distinct().count() > 0
    with pytest.raises(ValueError, match="finished"):
        start()
