"""Hard negatives equal those that comparing all pairs gives."""

import math

import numpy as np
from pyspark.sql import functions as F

from hashtide.llm import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, score string"


def all_pairs(rows, every, scale=256, most=1 << 31):
    """Every pair of usable rows, in Python's whole numbers."""
    usable = []
    for key, label, vector, _ in rows:
        if key is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(scale * float(np.float32(x))) for x in vector]
            if sum(x * x for x in whole) < most * most:
                usable.append((key, label, whole))
    found = []
    for anchor, own, a in usable:
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(a, b)), key, label) for key, label, b in usable if key != anchor and len(a) == len(b)]
        for negated, positive, label in sorted(s for s in scored if s[2] == own)[:5]:
            window = [s for s in scored if s[2] != own and 50 * -negated <= 100 * -s[0] <= 95 * -negated]
            found += [(anchor, positive, rank, s[1], -negated, -s[0]) for rank, s in enumerate(sorted(window)[:3], 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, COLUMNS)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect())


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", 100)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, i % 3, (centres[i % 6] + rng.normal(size=8) * rng.choice([0.01, 0.3, 2])).tolist(), "x") for i in range(400)]
    # Many equal vectors, so that most scores are ties.
    rows += [(1000 + i, i % 4, centres[0].tolist(), "x") for i in range(300)]
    expected = all_pairs(rows, 10)
    assert expected and mined(spark, rows, 10) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [0.0, 0.0], [1e-9, 0.0], [-1.0, 0.5], [1.0, 1.0, 1.0], [3e8, 1.0], [4e6, 1e6], [5e6, 5e5]]
    rows = [(i, i % 2, v, None) for i, v in enumerate(vectors * 3 + [[1.0, 0.1 * k] for k in range(12)])]
    rows += [(None, 1, [1.0, 0.0], None), (90, None, [1.0, 0.0], None)]
    expected = all_pairs(rows, 1)
    assert expected and mined(spark, rows, 1) == expected
    assert mined(spark, [], 1) == [] and mined(spark, rows, 1000003) == [r for r in expected if r[0] % 1000003 == 0]


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    directions = hard_negatives.reference_directions(rng.normal(size=(50, 5)))

    def vectors(whole):
        norms = np.linalg.norm(whole, axis=1)
        angles = np.arccos(np.clip(whole @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))
        return hard_negatives.Vectors(np.arange(len(whole)), np.zeros(len(whole)), whole, norms, angles)

    skipped = 0
    for spread in (1, 20, 300):
        anchors = vectors(np.floor(rng.normal(size=(40, 5)) * 256))
        rows = vectors(np.floor(rng.normal(size=5) * 256 + rng.normal(size=(30, 5)) * spread))
        scores = anchors.vectors @ rows.vectors.T
        low, high = hard_negatives.score_bounds(anchors, rows)
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        skipped += (high < 0.2 * anchors.norms * rows.norms.max()).sum()
    assert skipped > 20
