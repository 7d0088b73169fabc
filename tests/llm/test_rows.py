"""Sharding, page-address rules and rendered dialogues."""

import re
from collections import Counter

from pyspark.sql import functions as F

from hashtide.llm import chat_format, sharding, url_filter

# Sharding


def shards_of(spark, keys, shards):
    rows = spark.createDataFrame([(k, "x") for k in keys], "id long, slot string")
    return sharding.assign_shards(rows, "id", shards).collect()


def test_shards_are_even_and_slots_gapless(spark):
    rows = shards_of(spark, [*range(6000), None, 7, 7], 24)
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) < 1.4 * 250
    for shard, count in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    assert len({r.shard for r in rows if r.id == 7}) == 1


def test_a_new_shard_only_takes_rows_into_itself(spark):
    for shards in (1, 2, 24):
        now = {r.id: r for r in shards_of(spark, range(3000), shards)}
        grown = {r.id: r.shard for r in shards_of(spark, range(3000), shards + 1)}
        assert {i: r.grown_shard for i, r in now.items()} == grown
        moved = [i for i, r in now.items() if r.shard != grown[i]]
        assert all(grown[i] == shards for i in moved)
        assert 0.7 / (shards + 1) < len(moved) / 3000 < 1.3 / (shards + 1)


def test_shards_of_no_rows_and_written_shards(spark, tmp_path):
    assert shards_of(spark, [], 4) == []
    rows = spark.range(100)
    sharding.write_shards(sharding.assign_shards(rows, "id", 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 100 and back.select("shard").distinct().count() == 4


# Page addresses

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/"), ("block", "a.org/x")]
URLS = [
    None, "", "no scheme.com/", "http://example.com", "http://example.com/", "https://EXAMPLE.com/en/1", "https://www.example.com/en/?q",
    "http://a.example.com/EN/", "http://notexample.com/en/", "http://x.net/fr/1#top", "http://x.net/fr?/fr/", "ftp://a.b.net/fr/://c.com/",
    "http://free-casino.example.org/", "http://casino-x.com/", "http://casinos.org/", "http://a.org/xyz", "http://b.a.org/x-1", "http://a.org:80/x",
    "http://poker.net\n/fr/", "//com/", "http:///com/", "http://user@x.com/", "http://x.com?://y.net/fr/",
] + ["http://same.com/page"] * 5


def judged(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if found else ""
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fit = []
    for verdict, rule in RULES:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fit.append((len(rule), rule, verdict))
    if fit:
        return host, path, max(fit)[1], max(fit)[2]
    words = re.split(r"[.-]", host)[:-1]
    return host, path, None, "block" if set(words) & set(url_filter.BLOCKED_HOST_WORDS) else "allow"


def test_verdicts_equal_trying_every_rule(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit("x"))
    rules = [url_filter.listed_rule(v, r) for v, r in RULES] + list(url_filter.DEFAULT_PATTERNS)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS)}


def test_rules_are_filed_under_complete_tokens():
    assert url_filter.listed_rule("block", "a.org/long/part").tokens == ("a", "org", "long")


# Dialogues. All turns are made up for the tests.

TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
    (2, 0, "system", "Alone"), (3, None, None, "who"), (3, 5, "  ", "me"), (None, 0, "eve", "no id"), (None, 1, "dan", "none"),
]


def test_every_speaker_gets_the_whole_dialogue(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in chat_format.render_perspectives(rows).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "unknown"), (None, "eve"), (None, "dan")}
    bob = got[1, "bob"]
    assert bob.text == (
        "<|system|>\nBe kind.<|end|>\n<|user ann|>\nHi < |end|><|end|>\n<|assistant|>\nHello<|end|>\n"
        "<|assistant|>\nHello<|end|>\n<|user ann|>\n<|end|>\n"
    )
    assert [bob.text[a:b] for a, b in bob.learned] == ["Hello<|end|>"] * 2
    assert [got[1, "ann"].text[a:b] for a, b in got[1, "ann"].learned] == ["Hi < |end|><|end|>", "<|end|>"]


def test_long_conversations_come_in_bounded_parts(spark):
    ordered = [(1, i, "ab"[i % 2], f"t{i}") for i in range(300)]
    crowded = [(2, i % 3, "ab"[i % 2], f"t{i}") for i in range(3000)]
    rows = spark.createDataFrame(ordered + crowded, "conv_id long, turn int, role string, text string")
    parts = chat_format.render_perspectives(rows).orderBy("conv_id", "perspective", "part").collect()
    whole = "".join(p.text for p in parts if (p.conv_id, p.perspective) == (1, "a"))
    assert re.findall(r"t\d+", whole) == [f"t{i}" for i in range(300)]
    assert sum(p.turns for p in parts if p.conv_id == 2) == 6000 and max(p.turns for p in parts) < 500


def test_equal_turns_are_spread_over_bounded_parts_in_order(spark):
    said = [(None, None, "ann", None)] * 2000 + [(None, 1, "ann", f"t{i % 700:03}") for i in range(1400)] + [(None, 1, "bob", "t")] * 300
    rows = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").repartition(5)
    parts = chat_format.render_perspectives(rows).where("perspective = 'ann'").orderBy("part").collect()
    assert max(p.turns for p in parts) <= 256
    learned = [p.text[a:b].removesuffix("<|end|>") for p in parts for a, b in p.learned]
    assert learned == [""] * 2000 + sorted(f"t{i % 700:03}" for i in range(1400))
    assert "".join(p.text for p in parts).endswith("<|user bob|>\nt<|end|>\n" * 300)


def test_parts_are_cut_by_turns_whatever_their_numbers(spark):
    group = [(1, i // 5, "ab"[i % 2], f"t{i}") for i in range(320)]
    sparse = [(2, i * 1000, "ab"[i % 2], f"t{i}") for i in range(200)]
    rows = spark.createDataFrame(group + sparse, "conv_id long, turn int, role string, text string")
    parts = chat_format.render_perspectives(rows).where("perspective = 'a'").orderBy("conv_id", "part").collect()
    assert [(p.conv_id, p.part, p.turns) for p in parts] == [(1, 0, 256), (1, 1, 64), (2, 0, 200)]
    whole = "".join(p.text for p in parts if p.conv_id == 1)
    assert re.findall(r"t\d+", whole) == [t for _, _, _, t in sorted(group)]


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.render_perspectives(rows).count() == 0
