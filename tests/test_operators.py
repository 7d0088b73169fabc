"""Operators on small hand-made rows, with the expected values worked out by hand."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from hashtide.functions.sketch import fm_hash, fm_rank
from hashtide.operators import filters, ranking, tokens
from hashtide.plans import socket_reports, topic_reports

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def socket_frame(spark, rows):
    return spark.createDataFrame([(at(t), v) for t, v in rows], "arrived_at timestamp, value string")


# Timed posts; the third holds a newline, so the socket delivers it as two lines.
TIMED_LINES = [
    (1, "spark #a #a"),
    (9, "#b  x#y"),
    (10, "#A #a,"),
    (10, "#b"),
    (29, "no tags"),
    (30, "#é #a"),
    (75, "#c"),
]


def test_tokens_keep_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (" ",), ("x\ty\r",), (None,)], "value string")
    got = [r.token for r in tokens.tokenize(df, "value").collect()]
    assert got == ["a", "", "b", "", "", "", "", "x\ty\r"]


def test_split_lines_framing(spark):
    texts = ["a\r\nb", "a\n", "a\n\nb", "a\r", "", "x\ry", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [(r.id, r.line_no, r.line) for r in tokens.split_lines(df, "text", keep=["id"], position_col="line_no").collect()]
    assert got == [
        (0, 1, "a"), (0, 2, "b"),
        (1, 1, "a"), (1, 2, ""),
        (2, 1, "a"), (2, 2, ""), (2, 3, "b"),
        (3, 1, "a"),
        (4, 1, ""),
        (5, 1, "x"), (5, 2, "y"),
    ]


def test_hashtag_rule(spark):
    df = spark.createDataFrame([(t,) for t in ["#", "x#y", "#a,", "#A", "＃wide", "plain", ""]], "token string")
    assert [r.token for r in tokens.hashtags(df).collect()] == ["#", "x#y", "#a,", "#A"]


@pytest.mark.parametrize("token", ["#a,", "#c", "#A", "#a", "#b", "#é", "x#y", "", "#"])
def test_fm_hash_and_rank_match_hashlib(spark, token):
    h = int.from_bytes(hashlib.md5(token.encode("utf-8")).digest()[:4], "big")
    rank = 32 if h == 0 else (h & -h).bit_length() - 1
    row = spark.range(1).select(fm_hash(F.lit(token)).alias("h")).select("h", fm_rank("h").alias("r")).first()
    assert (row.h, row.r) == (h, rank)


def test_fm_rank_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (8,), (12,), (4294967295,), (2147483648,)], "h bigint")
    assert [r.r for r in df.select(fm_rank("h").alias("r")).collect()] == [32, 0, 3, 2, 0, 31]


def test_hashtag_report_on_timed_lines(spark):
    report = socket_reports.hashtag_report_of(socket_frame(spark, TIMED_LINES)).toPandas()
    by_end = {}
    for r in report.sort_values(["window_end", "rank"]).itertuples():
        end = int((r.window_end.to_pydatetime() - T0).total_seconds())
        by_end.setdefault(end, {"tags": [], "fm": (r.fm_window, r.fm_running)})["tags"].append((r.hashtag, r.hashtag_count))
    five = [("#a", 2), ("#b", 2), ("#A", 1), ("#a,", 1), ("x#y", 1)]
    expected = {
        10: ([("#a", 2), ("#b", 1), ("x#y", 1)], (1, 1)),
        20: (five, (4, 4)),
        30: (five, (4, 4)),
        40: ([("#A", 1), ("#a", 1), ("#a,", 1), ("#b", 1), ("#é", 1)], (4, 4)),
        50: ([("#a", 1), ("#é", 1)], (1, 4)),
        60: ([("#a", 1), ("#é", 1)], (1, 4)),
        80: ([("#c", 1)], (8, 8)),
        90: ([("#c", 1)], (8, 8)),
        100: ([("#c", 1)], (8, 8)),
    }
    assert {e: (v["tags"], v["fm"]) for e, v in by_end.items()} == expected


def test_sliding_counts_sum_to_three_times_tokens(spark):
    lines = socket_frame(spark, TIMED_LINES)
    counts = socket_reports.word_window_counts(lines)
    total = counts.agg(F.sum("word_count")).first()[0]
    assert total == 3 * socket_reports.line_tokens(lines).count()
    assert counts.filter(F.col("word_count") <= 0).count() == 0


def test_top_k_breaks_ties_by_code_point(spark):
    counts = spark.createDataFrame(
        [("g", "b", 2), ("g", "a", 2), ("g", "é", 2), ("g", "Z", 2), ("g", "c", 1), ("h", "x", 5)], "g string, key string, n bigint"
    )
    got = [(r.g, r.key, r.rank) for r in ranking.top_k_per_group(counts, ["g"], "n", "key", k=3).orderBy("g", "rank").collect()]
    assert got == [("g", "Z", 1), ("g", "a", 2), ("g", "b", 3), ("h", "x", 1)]


def test_batch_top_words_keeps_newlines_inside_tokens(spark):
    rows = [(0, b"a b a"), (1, b"a\nb c"), (2, b"a"), (3, None), (3, b"\xff\xfe")]
    msgs = spark.createDataFrame(
        [("feed.posts", 0, i, None, v, at(t)) for i, (t, v) in enumerate(rows)],
        "topic string, part_no int, msg_offset bigint, msg_key binary, msg_value binary, msg_ts timestamp",
    )
    got = [(r.word, r.word_count, r.rank) for r in topic_reports.batch_top_words_of(msgs).orderBy("batch_end", "rank").collect()]
    assert got == [("a", 2, 1), ("a\nb", 1, 2), ("b", 1, 3), ("c", 1, 4), ("a", 1, 1)]


FILTER_POSTS = [
    (1, "en", 0.0, 0.0, "plain"),
    (2, "en", 120.0, 35.0, "tag #x"),
    (3, "en", 120.0, 35.0, "plain"),
    (4, "fr", 2.0, 48.0, "tag #x"),
    (5, "en", -130.0, 50.0, "edge #x"),
    (6, "en", None, None, "tag #x"),
    (7, "en", None, None, "plain"),
    (8, "ar", 45.0, 24.0, "كورونا"),
    (9, None, 0.0, 0.0, None),
]


def _posts(spark):
    return spark.createDataFrame(FILTER_POSTS, "post_id long, lang string, lon double, lat double, text string")


def _ids(df):
    return sorted(r.post_id for r in df.select("post_id").collect())


def test_default_filters(spark):
    posts = _posts(spark)
    assert _ids(filters.filter_language(posts)) == [1, 2, 3, 5, 6, 7]
    assert _ids(filters.filter_bbox(posts)) == [1, 4, 5, 8, 9]
    assert _ids(filters.filter_keywords(posts)) == [2, 4, 5, 6]
    assert _ids(filters.feed_filter_select(posts)) == [1, 2, 5, 6]
    assert _ids(filters.feed_filter_select(posts, match_all=True)) == [5]


def test_stored_filters_match_rule(spark):
    posts = _posts(spark)
    stored = spark.createDataFrame(
        [
            (1, "en_box_or_tag", ["en"], -130.0, -20.0, 100.0, 50.0, ["#"], False),
            (2, "all_three", ["en"], -130.0, -20.0, 100.0, 50.0, ["#"], True),
            (3, "everything", None, None, None, None, None, None, True),
            (4, "no_terms_any_lang", None, None, None, None, None, [], False),
            (5, "fr_or_ar_box", ["fr", "ar"], 0.0, 0.0, 50.0, 50.0, None, False),
            (6, "no_lang_accepted", [], None, None, None, None, None, False),
        ],
        "filter_id long, name string, langs array<string>, west double, south double, east double, north double, "
        "track array<string>, match_all boolean",
    )
    got = {}
    for r in filters.filter_matches(posts, stored).select("filter_id", "post_id").collect():
        got.setdefault(r.filter_id, []).append(r.post_id)
    got = {k: sorted(v) for k, v in got.items()}
    assert got == {1: [1, 2, 5, 6], 2: [5], 3: list(range(1, 10)), 4: list(range(1, 10)), 5: [4, 8]}


def test_text_lines_round_trip(spark, tmp_path):
    from hashtide.sources import files

    texts = ["a\r\nb", "a\n", "a\n\nb", "a\r", "", "x\ry", "plain", "tab\there", "é #a", None, "a\r\r"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    files.write_lines(df, "text", str(tmp_path / "lines"))
    read_back = sorted(r.line for r in files.read_lines(spark, str(tmp_path / "lines")).collect())
    expected = sorted(r.line for r in tokens.split_lines(df, "text").collect())
    assert read_back == expected
