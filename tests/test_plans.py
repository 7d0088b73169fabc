"""Physical plans: every report stays on the JVM, and per-group top-k limits before shuffling."""

import pytest

from hashtide.plans import feed_jobs, post_reports, socket_reports, topic_reports

BATCH_REPORTS = [
    socket_reports.trending_words,
    socket_reports.trending_hashtags,
    socket_reports.hashtag_report,
    socket_reports.fm_distinct_words_window,
    socket_reports.approx_distinct_hashtags_per_window,
    socket_reports.window_volumes,
    post_reports.trending_hashtags_by_language,
    post_reports.filter_trending_hashtags,
    post_reports.language_volume,
    post_reports.top_words_overall,
    topic_reports.batch_top_words,
    topic_reports.micro_batch_sizes,
    feed_jobs.parse_feed_posts,
    feed_jobs.feed_to_trending_hashtags,
]


@pytest.fixture()
def plan_text(capsys):
    def explain(df, after_run=False) -> str:
        if after_run:
            df.collect()
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, report, plan_text):
    text = plan_text(report(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize(
    "report", [socket_reports.trending_hashtags, topic_reports.batch_top_words, post_reports.hourly_top_hashtags],
    ids=lambda f: f.__name__,
)
def test_top_k_limits_each_group_before_the_exchange(spark, sf0001, report, plan_text):
    text = plan_text(report(spark, sf0001), after_run=True)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_used_columns(spark, sf0001, plan_text):
    text = plan_text(socket_reports.trending_hashtags(spark, sf0001))
    posts_text = plan_text(post_reports.trending_hashtags_event_time(spark, sf0001))
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in text
    assert "author_id" not in posts_text and "lon" not in posts_text
