"""Reports over a few stored posts, worked out by hand."""

import datetime as dt

from hashtide.plans import post_reports


def test_author_activity(spark, tmp_path):
    at = lambda hour, minute: dt.datetime(2026, 4, 6, hour, minute)
    # Posts made up for the test: one delivered twice, one without an event time.
    rows = [
        (1, at(9, 5), at(9, 1), 7), (1, at(9, 9), at(9, 1), 7), (2, at(9, 7), None, 7), (3, at(9, 8), at(9, 2), 8),
        (4, at(10, 1), at(9, 59), 8), (5, at(10, 2), at(10, 0), 8),
    ]
    posts = spark.createDataFrame(
        [(p, r, c, a, "en", None, None, None) for p, r, c, a in rows],
        "post_id long, received_at timestamp, created_at timestamp, author_id long, lang string, text string, lon double, lat double",
    )
    posts.write.parquet(str(tmp_path / "posts.parquet"))
    got = sorted((r.hour_start.hour, *r[1:]) for r in post_reports.author_activity(spark, str(tmp_path)).collect())
    assert got == [(9, 7, 3, 2, 0.6, 0.6), (9, 8, 2, 2, 0.4, 0.6), (10, 8, 1, 1, 1.0, 1.0)]
