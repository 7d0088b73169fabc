"""Feed validation against a plain-Python reading of the same lines.

Python's ``json`` keeps the last value of a repeated key, the rule the feed follows.
"""

import datetime as dt
import json
import random

import pytest

from pyspark.sql import functions as F

from hashtide.operators import feed
from hashtide.plans import feed_jobs
from hashtide.sources import tables

JSON_WS = " \t\n\r"
BOX = (-130.0, -20.0, 100.0, 50.0)


def classify(value):
    try:
        doc = json.loads(value.strip(JSON_WS), parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict) or "text" not in doc:
        return "missing_text", None
    if not isinstance(doc["text"], str):
        return "non_string_text", None
    return "accepted", doc


def _reject_constant(name):
    raise ValueError(name)


def _point(doc):
    coords = doc.get("coordinates")
    if isinstance(coords, dict) and isinstance(coords.get("coordinates"), list) and len(coords["coordinates"]) == 2:
        return coords["coordinates"]
    return None, None


def subscribed(doc):
    lon, lat = _point(doc)
    in_box = lon is not None and lat is not None and BOX[0] <= lon <= BOX[2] and BOX[1] <= lat <= BOX[3]
    return doc.get("lang") == "en" and (in_box or "#" in doc["text"])


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, table_dir):
    return tables.feed_lines(spark, table_dir).toPandas()


def test_accepted_and_rejected_partition_the_input(spark, table_dir, lines):
    accepted = feed_jobs.extract_text(spark, table_dir).toPandas()
    rejected = feed_jobs.rejected_records(spark, table_dir).toPandas()
    assert set(accepted.line_id).isdisjoint(rejected.line_id)
    assert sorted(list(accepted.line_id) + list(rejected.line_id)) == sorted(lines.line_id)


def test_extract_text_matches_python(spark, table_dir, lines):
    expected = {}
    for row in lines.itertuples():
        status, doc = classify(row.value)
        if status == "accepted":
            expected[row.line_id] = doc["text"]
    got = dict(feed_jobs.extract_text(spark, table_dir).toPandas().itertuples(index=False))
    assert got == expected


def test_rejected_reasons_match_python(spark, table_dir, lines):
    expected = {}
    for row in lines.itertuples():
        status, _ = classify(row.value)
        if status != "accepted":
            expected[row.line_id] = (row.value, status)
    got = {r.line_id: (r.value, r.reason) for r in feed_jobs.rejected_records(spark, table_dir).toPandas().itertuples()}
    assert got == expected
    assert set(r for _, r in got.values()) <= set(feed.REASONS)


def test_reject_summary_counts_add_up(spark, table_dir, lines):
    s = feed_jobs.feed_reject_summary(spark, table_dir).toPandas()
    assert int(s[["accepted", *feed.REASONS]].sum().sum()) == len(lines)


def test_parse_feed_posts_matches_python(spark, table_dir, lines):
    got = {r.line_id: r for r in feed_jobs.parse_feed_posts(spark, table_dir).toPandas().itertuples()}
    n = 0
    for row in lines.itertuples():
        status, doc = classify(row.value)
        if status != "accepted":
            assert row.line_id not in got
            continue
        n += 1
        r = got[row.line_id]
        post_id = doc.get("id")
        expected_id = post_id if isinstance(post_id, int) and not isinstance(post_id, bool) and -(2**63) <= post_id < 2**63 else None
        assert (None if r.post_id != r.post_id else int(r.post_id)) == expected_id
        assert r.text == doc["text"]
        assert r.lang == doc.get("lang")
        lon, lat = _point(doc)
        assert (None if r.lon != r.lon else r.lon) == lon and (None if r.lat != r.lat else r.lat) == lat
        created = doc.get("created_at")
        if isinstance(created, str):
            want = dt.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S.%fZ")
            assert r.created_at.to_pydatetime() == want
    assert n == len(got)


def test_ingest_and_publish_match_python(spark, table_dir, lines):
    ingest, publish = {}, {}
    for row in lines.itertuples():
        status, doc = classify(row.value)
        if status == "accepted" and subscribed(doc):
            ingest[row.line_id] = doc["text"]
            if doc["text"].isascii():
                publish[row.line_id] = doc["text"].encode("ascii")
    got_ingest = dict(feed_jobs.ingest_feed_lines(spark, table_dir).toPandas().itertuples(index=False))
    assert got_ingest == ingest
    pub = feed_jobs.publish_feed_messages(spark, table_dir).toPandas()
    assert pub.msg_key.isna().all()
    assert {r.line_id: bytes(r.msg_value) for r in pub.itertuples()} == publish


def test_hand_made_lines(spark):
    # Made-up feed lines covering every reject reason.
    rows = [
        (1, '{"text":"hi #a"}', "accepted"),
        (2, '{"text":"caf\\u00e9 #b"}', "accepted"),
        (3, '  {"text":"a","text":"b"}  ', "accepted"),
        (4, "", "malformed_json"),
        (5, "   ", "malformed_json"),
        (6, '{"text":', "malformed_json"),
        (7, '{"limit":{"track":3}}', "missing_text"),
        (8, '[{"text":"a"}]', "missing_text"),
        (9, '{"text":null}', "non_string_text"),
        (10, '{"text":5}', "non_string_text"),
        (11, '{"text":{"x":"y"}}', "non_string_text"),
        (12, '{"text":true}', "non_string_text"),
        (13, '{"text":["a"]}', "non_string_text"),
        (14, '{"user":{"text":"nested"}}', "missing_text"),
        (15, '"just a string"', "missing_text"),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 4, 6), v) for i, v, _ in rows], "line_id bigint, landed_at timestamp, value string")
    status = {r.line_id: r.status for r in feed.classify(df).select("line_id", "status").collect()}
    assert status == {i: s for i, _, s in rows}
    texts = dict(feed.extract_text(df).collect())
    assert texts == {1: "hi #a", 2: "café #b", 3: "b"}
    for i, v, s in rows:
        assert classify(v)[0] == s


def test_raw_feed_files_read_and_classify(spark, tmp_path):
    from hashtide.sources import files

    # Made-up feed lines landed as a text file.
    path = tmp_path / "feed"
    path.mkdir()
    (path / "part-0.json").write_text('{"text":"hi #a","lang":"en"}\n\n{"text":5}\n', encoding="utf-8")
    raw = files.read_feed_files(spark, str(path)).withColumn("line_id", F.monotonically_increasing_id())
    statuses = sorted(r.status for r in feed.classify(raw).select("status").collect())
    assert statuses == ["accepted", "malformed_json", "non_string_text"]


def test_text_after_a_valid_object_is_malformed(spark):
    # Made-up lines: valid values with other text before or behind them.
    rng = random.Random(1)
    values = ['{"text":"a"}', '{"text":"b","text":null}', "[1]", "5", '"x"', "null", '{"a":1}', "", "{}", '{"text":"c,d]"}']
    extras = ["", " ", "}", "]", ",", " {}", " // }", "junk", ",1", "\n\n", '{"text":"b"}', "\u00a0", ',"x"]', "\t"]
    lines = [rng.choice(extras[:3] + ["x"]) * (rng.random() < 0.2) + rng.choice(values) + rng.choice(extras) for _ in range(400)]
    rows = [(i, dt.datetime(2026, 4, 6), v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, landed_at timestamp, value string")
    got = {r.line_id: r.status for r in feed.classify(df).select("line_id", "status").collect()}
    assert got == {i: classify(v)[0] for i, v in enumerate(lines)}
