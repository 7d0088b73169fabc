"""Near-duplicate documents and vectors against comparisons of all pairs, and components."""

import itertools
import random

import numpy as np
import pytest

from hashtide.llm import near_duplicates as nd
from hashtide.llm.components import connected_components, roots
from hashtide.llm.embedding_duplicates import near_vector_groups


def smallest_reachable(nodes, links):
    """Component of each node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 120)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link} - {200}
    assert got == {n: c for n, c in smallest_reachable(nodes, [x for x in links if x[0] != x[1]]).items()}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_roots_follow_chains():
    linked = np.zeros((5, 5), bool)
    for a, b in ((4, 2), (2, 0), (1, 3)):
        linked[a, b] = linked[b, a] = True
    assert roots(linked).tolist() == [0, 1, 0, 1, 0]


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x85", "_").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_documents():
    """Texts invented for the test: copies with a few words changed, repeats, short and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "one two three four five", "One two three four FIVE", "É é", "é é"]
    for length in (30, 120, 400):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for changes in (0, 0, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(length)] = word()
                texts.append(" ".join(copy))
    texts.append(" ".join(word() for _ in range(30_000)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows = made_up_documents()
    sets = {i: shingle_set(t) for i, t in rows}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, links)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in nd.near_duplicate_groups(documents, percent).collect()}
    assert len(links) > 30
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 5)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(40)]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_sketches_estimate_similarity_and_are_always_full():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 60, 5000):
        items = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        assert len(np.unique(nd.sketch(items))) == nd.SKETCH
    common, a, b = (rng.integers(0, 1 << 63, n, np.uint64) for n in (800, 100, 100))
    one, two = nd.sketch(np.unique(np.append(common, a))), nd.sketch(np.unique(np.append(common, b)))
    assert abs((one == two).mean() - 0.8) < 0.12


def test_dropping_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x"), (1, text, None), (1, text, None), (None, text, "n"), (2, None, "y"), (5, "", "z")]
    # Other texts under an id that is taken, and without one.
    rows += [(1, text.replace("w", "v"), "v"), (None, text.replace("w", "u"), "u"), (5, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = nd.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    found = left.collect()
    assert sum(r.text == text for r in found) == 1
    assert sorted((r.doc_id or 0, r.kept) for r in found if r.text != text) == [(0, "u"), (1, "v"), (2, "y"), (5, "z"), (5, "z")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty, 80).count() == 0
    assert nd.drop_near_duplicates(empty).count() == 0


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for centre in rng.normal(size=(12, 16)):
            for noise in (0, 0, 0.02, 0.05, 0.05, 0.1, 0.2):
                rows.append([float(np.float32(x)) for x in centre * rng.choice([1, 3]) + noise * rng.normal(size=16)] + [label])
    rows = [(i, r[:-1], r[-1]) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], [1.0] * 16, [1.0] * 16]
    return rows + [(len(rows) + i, v, 0) for i, v in enumerate(odd)]


@pytest.mark.parametrize("leaf, block", [(512, 4096), (3, 10)])
def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch, leaf, block):
    from hashtide.llm import embedding_duplicates as ed

    # Blocks are cut in this process's copies of the module, so small ones need a worker's, too.
    monkeypatch.setattr(ed, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ed, "BLOCK_ROWS", block)
    rows = made_up_vectors()
    good = {
        i: (np.array(v, float), label) for i, v, label in rows
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    }
    links = []
    for a, b in itertools.combinations(good, 2):
        (x, p), (y, q) = good[a], good[b]
        if p == q and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98:
            links.append((a, b))
    expected = smallest_reachable([i for i, _, _ in rows], links)
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in expected}
    assert len(links) > 50


def test_blocks_of_vectors_joined_in_pieces():
    from hashtide.llm.embedding_duplicates import _BlockJoin

    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(400, 8)), 4, axis=0) + rng.normal(size=(1600, 8)) * 0.03
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.lexsort(np.floor(unit[:, :3] / 0.2).T[::-1])
    vectors, unit = vectors[order], unit[order]
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    for cut in (0, 700):
        joined = _BlockJoin(vectors, unit[:, :3], np.ones(1600, np.int64), 0.98, 0.2)
        joined.join(*((0, cut), (cut, 1600)) if cut else ((0, 1600), (0, 1600)))
        expected = near.sum(axis=1) if not cut else np.concatenate([near[:cut, cut:].sum(axis=1), near[cut:, :cut].sum(axis=1)])
        assert joined.partners.tolist() == expected.tolist()


def test_no_vectors(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0


@pytest.mark.parametrize("percent", [80, 95])
def test_crowded_buckets_of_several_groups_equal_all_pairs(spark, monkeypatch, percent):
    # Blocks of three documents leave groups that only pairs of blocks can join.
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 3)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*base[: 7 * i], *(f"new{j}" for j in range(i % 5)), *base[7 * i + i % 5 :]])) for i in range(40)]
    sets = {i: shingle_set(text) for i, text in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(sets, links)
