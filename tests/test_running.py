"""Running totals and the top-k since the start against a plain-Python computation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hashtide.functions.time import bucket_end
from hashtide.operators import running

T0 = dt.datetime(2024, 1, 1)


def brute_top_since_start(events, k):
    """events: list of (second, key). Returns {step_end_seconds: [(key, total), ...]}."""
    first = min(t for t, _ in events) // 10 * 10 + 10
    last = max(t for t, _ in events) // 10 * 10 + 10
    out = {}
    for step in range(first, last + 1, 10):
        totals = {}
        for t, key in events:
            if t < step:
                totals[key] = totals.get(key, 0) + 1
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        if ranked:
            out[step] = ranked
    return out


def spark_top_since_start(spark, events, k):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=t), key) for t, key in events], "ts timestamp, key string")
    history = running.running_history(df, "ts", "key", "key")
    ends = df.select(bucket_end("ts", 10).alias("s"))
    bounds = ends.agg(F.min("s").alias("first_step"), F.max("s").alias("last_step"))
    top = running.top_since_start(history, "key", bounds, k)
    out = {}
    for r in top.orderBy("step_end", "rank").collect():
        out.setdefault(int((r.step_end - T0).total_seconds()), []).append((r.key, r.total))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_top_since_start_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [f"#{c}" for c in "abcdefghijklmnop"]
    events = []
    # Bursts, quiet gaps and a dominant key: leaders that stop updating must stay ranked.
    for _ in range(rng.randint(20, 120)):
        t = rng.choice([rng.randint(0, 60), rng.randint(200, 260), rng.randint(0, 400)])
        key = keys[0] if rng.random() < 0.3 else rng.choice(keys[: rng.randint(2, len(keys))])
        events.append((t, key))
    k = rng.choice([1, 3, 10])
    assert spark_top_since_start(spark, events, k) == brute_top_since_start(events, k)


def test_running_history_totals_never_fall(spark):
    events = [(1, "#a"), (2, "#a"), (15, "#b"), (33, "#a"), (80, "#b"), (80, "#b")]
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=t), key) for t, key in events], "ts timestamp, key string")
    rows = running.running_history(df, "ts", "key", "key").orderBy("key", "step_end").collect()
    got = [(r.key, int((r.step_end - T0).total_seconds()), r.step_count, r.total) for r in rows]
    assert got == [("#a", 10, 2, 2), ("#a", 40, 1, 3), ("#b", 20, 1, 1), ("#b", 90, 2, 3)]
