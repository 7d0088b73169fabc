"""Laws of the reports that have no single exact answer, or that tie reports together."""

import pytest
from pyspark.sql import functions as F

from hashtide.functions.time import bucket_start
from hashtide.plans import socket_reports, topic_reports
from hashtide.sources import tables


@pytest.fixture(params=["sf001", "odd_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_stated_error(spark, table_dir):
    approx = socket_reports.approx_distinct_hashtags_per_window(spark, table_dir)
    exact = socket_reports.distinct_hashtags_per_window(spark, table_dir)
    both = approx.join(exact, ["window_start", "window_end"], "full").toPandas()
    assert both.approx_distinct.notna().all() and both.distinct_hashtags.notna().all()
    err = (both.approx_distinct - both.distinct_hashtags).abs()
    assert (err <= 0.05 * both.distinct_hashtags + 1).mean() >= 0.95
    assert (err <= 0.15 * both.distinct_hashtags + 2).all()


def test_batch_preview_shows_min_n_10_messages_of_each_batch(spark, table_dir):
    preview = topic_reports.batch_preview(spark, table_dir).toPandas()
    msgs = tables.kafka_messages(spark, table_dir).filter(F.col("topic") == "feed.posts")
    sizes = msgs.groupBy(bucket_start("msg_ts", 2).alias("batch_start")).count().toPandas().set_index("batch_start")["count"]
    shown = preview.groupby("batch_start").size()
    assert set(shown.index) == set(sizes.index)
    for start, n in sizes.items():
        assert shown[start] == min(n, 10)
    assert not preview.duplicated(["part_no", "msg_offset"]).any()
    keys = msgs.select("part_no", "msg_offset", bucket_start("msg_ts", 2).alias("b")).toPandas()
    merged = preview.merge(keys, on=["part_no", "msg_offset"])
    assert len(merged) == len(preview) and (merged.batch_start == merged.b).all()


def test_micro_batch_sizes_count_every_message(spark, table_dir):
    sizes = topic_reports.micro_batch_sizes(spark, table_dir).agg(F.sum("messages"), F.sum("tokens")).first()
    msgs = tables.kafka_messages(spark, table_dir).filter(F.col("topic") == "feed.posts").count()
    words = topic_reports.tumbling_word_counts(spark, table_dir).agg(F.sum("word_count")).first()[0]
    assert sizes[0] == msgs and sizes[1] == words


def test_running_estimate_never_falls(spark, table_dir):
    report = socket_reports.hashtag_report(spark, table_dir).select("window_end", "fm_window", "fm_running").distinct()
    rows = report.orderBy("window_end").toPandas()
    assert (rows.fm_running >= rows.fm_window).all()
    assert rows.fm_running.is_monotonic_increasing


def test_history_ends_at_the_totals(spark, table_dir):
    history = socket_reports.running_hashtag_history(spark, table_dir)
    last = history.groupBy("hashtag").agg(F.max("total").alias("total"))
    totals = socket_reports.running_hashtag_totals(spark, table_dir)
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0


def test_console_report_has_header_title_and_ranked_rows(spark, sf0001):
    lines = socket_reports.console_window_report(spark, sf0001).toPandas()
    ranked = socket_reports.trending_hashtags(spark, sf0001).toPandas()
    per_window = lines.groupby("window_end").size()
    expected = ranked.groupby("window_end").size() + 3
    assert per_window.sort_index().tolist() == expected.sort_index().tolist()
    assert lines[lines.line_no == 2].line.eq("*** Top 10 Hashtags ***").all()
