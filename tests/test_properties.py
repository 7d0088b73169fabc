"""Randomized laws: tokenizing agrees with Python, windows count every token three times,
Flajolet-Martin estimates ignore order and repeats."""

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashtide.functions.text import post_token_array, token_array
from hashtide.operators import sketch, windows

T0 = dt.datetime(2024, 1, 1)
# Made-up text drawn from characters that matter to the rules: spaces, line breaks, tabs,
# the hash sign and its full-width form, and a few non-ASCII letters.
ALPHABET = st.sampled_from(list("ab #\t\r\n") + ["é", "＃", " "])
TEXTS = st.text(ALPHABET, max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_post_tokens(text):
    if text.endswith("\r"):
        text = text[:-1]
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    return [tok for line in lines for tok in line.split(" ")]


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_tokens_agree_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.line_tokens, r.post_tokens) for r in df.select("i", token_array("t").alias("line_tokens"), post_token_array("t").alias("post_tokens")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == t.split(" ")
        assert got[i][1] == python_post_tokens(t)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 200), st.sampled_from(["#a", "#b", "c", ""])), min_size=1, max_size=40))
def test_every_token_counts_in_three_windows(spark, events):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), k) for s, k in events], "ts timestamp, k string")
    counts = windows.windowed_counts(df, "ts", "k", "k", "n")
    assert counts.agg(F.sum("n")).first()[0] == 3 * len(events)
    for r in counts.collect():
        start = (r.window_start - T0).total_seconds()
        inside = sum(1 for s, k in events if k == r.k and start <= s < start + 30)
        assert inside == r.n > 0 and (r.window_end - r.window_start).total_seconds() == 30 and start % 10 == 0


@SETTINGS
@given(st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=20), st.randoms())
def test_fm_estimate_ignores_order_and_repeats(spark, tokens, rnd):
    shuffled = tokens + tokens[: len(tokens) // 2]
    rnd.shuffle(shuffled)
    def estimate(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        return df.agg(sketch.estimate(sketch.max_rank("t")).alias("e")).first().e
    def rank(v):
        h = int.from_bytes(hashlib.md5(v.encode("utf-8")).digest()[:4], "big")
        return 32 if h == 0 else (h & -h).bit_length() - 1
    expected = 2 ** max(rank(v) for v in tokens)
    assert estimate(tokens) == estimate(shuffled) == expected
