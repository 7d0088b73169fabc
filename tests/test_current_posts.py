"""The table of current posts equals one kept by hand, for any order and cut of the feed."""

import datetime as dt
import json
import random

import pytest

from compare import assert_same_rows
from hashtide.plans import continuous, feed_jobs
from hashtide.streaming import jobs
from hashtide.streaming.sources import read_table_stream

START = dt.datetime(2026, 4, 6, 9)
SCHEMA = "line_id long, landed_at timestamp, value string"


def made_up_feed(seed):
    """Deliveries, repeated deliveries and delete notices of a few posts, made up for the test."""
    rng = random.Random(seed)
    lines = []
    for line in range(120):
        post = rng.randrange(25)
        record = {"id": post, "text": rng.choice(["a #b", "", f"t{line}"]), "lang": rng.choice([None, "en"]), "user": {"id": post % 3}}
        kinds = [json.dumps(record)] * 8 + [json.dumps({"delete": {"status": {"id": post}}}), json.dumps({"text": "no id"}), '{"id":', ""]
        kinds += [f'{{"delete":{{"status":{{"id":"{post}"}}}}}}', json.dumps({"text": "kept", "id": post, "delete": {"status": {"id": post}}}), f'[{{"delete":{{"status":{{"id":{post}}}}}}}]']
        lines.append((line, START + dt.timedelta(seconds=rng.randrange(40)), rng.choice(kinds)))
    return lines


def kept_by_hand(lines):
    posts, withdrawn = {}, set()
    for line, landed, value in sorted(lines, key=lambda x: (x[1], x[0])):
        try:
            record = json.loads(value)
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        if isinstance(record.get("text"), str):
            if "id" in record:
                first, _, count, _ = posts.get(record["id"], (landed, None, 0, None))
                posts[record["id"]] = (first, landed, count + 1, record)
        elif isinstance(record.get("delete", {}).get("status", {}).get("id"), int):
            withdrawn.add(record["delete"]["status"]["id"])
    return sorted(
        (i, r["text"], r.get("lang"), r.get("user", {}).get("id"), first, last, n) for i, (first, last, n, r) in posts.items() if i not in withdrawn
    )


def rows_of(table):
    return sorted((r.post_id, r.text, r.lang, r.author_id, r.first_landed_at, r.last_landed_at, r.deliveries) for r in table.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_and_restarts_give_the_same_posts(spark, tmp_path, seed):
    lines = made_up_feed(seed)
    expected = kept_by_hand(lines)
    assert 3 < len(expected) < 25
    random.Random(seed).shuffle(lines)
    cuts = [0, 1, 50, 90, 120]
    for start, stop in zip(cuts, cuts[1:]):
        spark.createDataFrame(lines[start:stop], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        # Every run goes on from the checkpoint of the one before.
        stream = read_table_stream(spark, f"{tmp_path}/feed", "feed_lines", max_files_per_trigger=1)
        with jobs.replay(spark):
            queries = jobs.start_current_posts(stream, f"{tmp_path}/out", f"{tmp_path}/rejects", f"{tmp_path}/checkpoint", {"availableNow": True})
        for query in queries:
            query.awaitTermination()
    assert rows_of(jobs.current_posts(spark, f"{tmp_path}/out")) == expected


def test_stream_equals_batch(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        batch = feed_jobs.current_posts(spark, tables).toPandas()
        assert len(batch) > 100 and (batch.deliveries > 1).any()
        assert_same_rows(continuous.current_posts(spark, tables), batch)
