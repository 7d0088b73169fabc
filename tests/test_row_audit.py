"""Row counts of the streams, worked out by hand."""

import datetime as dt

from hashtide.plans import continuous
from hashtide.sources.schemas import TABLE_SCHEMAS

AT = dt.datetime(2026, 4, 6, 9, 5)
MINUTE = dt.timedelta(minutes=1)


def test_every_row_is_accounted_for(spark, tmp_path):
    # Rows made up for the test.
    tables = {
        "socket_lines": [(AT, "a"), (AT, ""), (AT + 5 * MINUTE, "b")],
        "kafka_messages": [
            ("feed.posts", 0, 1, None, b"a", AT), ("feed.posts", 1, 1, None, None, AT), ("feed.posts", 1, 2, None, b"\xff", AT),
            ("feed.posts", 1, 3, None, b"far behind", AT - 600 * MINUTE), ("feed.posts.retry", 0, 1, None, b"a", AT),
        ],
        "feed_lines": [(1, AT, '{"text":"a"}'), (2, AT, '{"text":1}'), (3, AT, ""), (4, AT, '{"text":"a"}')],
        "posts": [
            (1, AT, AT - 10 * MINUTE, 1, "en", "on time", None, None), (2, AT, AT - 11 * MINUTE, 1, "en", "late", None, None),
            (3, AT, AT + 11 * MINUTE, 1, "en", "early", None, None), (4, AT, None, 1, "en", "undated", None, None),
            (5, AT, AT - 11 * MINUTE, 1, "en", None, None, None), (2, AT, AT - 11 * MINUTE, 1, "en", "late", None, None),
        ],
    }
    for name, rows in tables.items():
        for part in range(2):
            spark.createDataFrame(rows[part::2], TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    got = sorted((r.source, r.bucket_start.hour, r.bucket_start.minute, *r[2:]) for r in continuous.stream_row_audit(spark, str(tmp_path)).collect())
    assert got == [
        ("feed", 9, 0, 4, 2, 0, 2), ("posts", 9, 0, 6, 1, 3, 2), ("socket", 9, 0, 2, 0, 0, 2), ("socket", 9, 10, 1, 0, 0, 1),
        ("topic", 9, 0, 3, 2, 0, 1), ("topic", 23, 0, 1, 0, 0, 1),
    ]
