"""Hashtags that share posts and accounts that mention each other, against plain computations."""

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from hashtide.plans import feed_jobs, post_reports
from hashtide.sources.schemas import POSTS

AT = dt.datetime(2026, 4, 6, 9)


def test_related_hashtags_equal_a_plain_count(spark, tmp_path):
    rng = random.Random(4)
    tags = [f"#t{i}" for i in range(40)] + ["#é", "x#y", "#"]
    # Posts made up for the test: one hashtag is in nearly all, and every fifth is delivered twice.
    texts = [(i, " ".join(["#all", *rng.choices(tags, k=rng.randrange(4))]) + rng.choice(["", "\n#all", "\r\n a"])) for i in range(600)]
    texts += [*texts[::5], (9000, None), (9001, ""), (9002, "#alone"), (1, "#other #text")]
    rows = [(i, AT, None, 1, "en", text, None, None) for i, text in texts]
    spark.createDataFrame(rows, POSTS).write.parquet(str(tmp_path / "posts.parquet"))
    shared, held = defaultdict(set), defaultdict(set)
    for post, text in texts:
        found = {t for t in re.split(r"\r\n|[\r\n ]", text or "") if "#" in t}
        for tag in found:
            held[tag].add(post)
        for pair in permutations(found, 2):
            shared[pair].add(post)
    expected = []
    for tag in held:
        near = sorted((-len(posts), b) for (a, b), posts in shared.items() if a == tag)
        expected += [(tag, b, -n, -n / len(held[tag]), rank) for rank, (n, b) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, post_reports.related_hashtags(spark, str(tmp_path)).collect())) == sorted(expected)


def exact_scores(mentions, accounts):
    names = sorted(accounts)
    place = {name: i for i, name in enumerate(names)}
    share = np.zeros((len(names), len(names)))
    for name in names:
        to = mentions.get(name) or names
        share[[place[m] for m in to], place[name]] = 1 / len(to)
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, solved))


@pytest.mark.parametrize("shape", ["chains", "circles", "mixed"])
def test_mention_influence_is_near_the_exact_solution(spark, tmp_path, shape):
    rng = random.Random(shape)
    # Accounts and posts made up for the test: one very popular account, and names in any case.
    posts = []
    for i in range(150):
        if shape == "chains":
            names = [f"u{j}" for j in range(i + 1, i + rng.randrange(4))]
        elif shape == "circles":
            names = [f"u{i // 5 * 5 + (i + 1) % 5}"]
        else:
            names = rng.choices([f"U{j}" for j in range(200)], k=rng.randrange(5)) + ["Star"] * (i % 2)
        posts.append((f"u{i}", "hi " + " ".join(f"@{name}" for name in names)))
    posts += [("STAR", "x@no @@yes, (@u1) @u_1é @ @star"), ("bad name", "@u1"), ("u1\n", "@u2"), (7, "@u3"), (None, "@u4"), ("u1", "@U1 @u5")]
    lines = [json.dumps({"text": text, "user": {"screen_name": name}}) for name, text in posts] + ["", '{"user":{"screen_name":"none"}}']
    spark.createDataFrame([(i, AT, v) for i, v in enumerate(lines)], "line_id long, landed_at timestamp, value string").write.parquet(str(tmp_path / "feed_lines.parquet"))
    mentions, accounts = defaultdict(set), set()
    for name, text in posts:
        if isinstance(name, str) and re.fullmatch("[A-Za-z0-9_]+", name):
            found = {m.lower() for m in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text)} - {name.lower()}
            mentions[name.lower()] |= found
            accounts |= found | {name.lower()}
    expected = exact_scores(mentions, accounts)
    rows = feed_jobs.mention_influence(spark, str(tmp_path)).collect()
    assert len(rows) == len(expected) and abs(sum(r.score for r in rows) - 1) < 1e-9
    by = Counter(m for names in mentions.values() for m in names)
    for row in rows:
        assert row.mentioned_by == by[row.account] and abs(row.score / expected[row.account] - 1) < 1e-3


def test_mentions_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], "line_id long, landed_at timestamp, value string").write.parquet(str(tmp_path / "feed_lines.parquet"))
    assert feed_jobs.mention_influence(spark, str(tmp_path)).collect() == []
