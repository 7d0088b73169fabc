"""The prefix tree equals one that is grown turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from hashtide.llm.prefix_tree import DoubleArrayTrie, prefix_nodes

COLUMNS = "conv_id long, turn long, role string, text string, depth string"
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def grown(rows, without_turns=()):
    conversations = {conv: [] for conv in without_turns}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        found.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(found, key=str)


def built(spark, rows, without_turns=None):
    ids = None if without_turns is None else spark.createDataFrame([(i,) for i in without_turns], "conv_id long")
    nodes = prefix_nodes(spark.createDataFrame(rows, COLUMNS), ids)
    return sorted((tuple(r[c] for c in RESULT) for r in nodes.collect()), key=str)


def test_equals_a_grown_tree(spark):
    rng = random.Random(3)
    # Made-up turns: few different ones, so that beginnings are shared at every depth.
    rows = [(conv, turn, "user", "a b c"[: rng.choice([1, 3, 5])], "x") for conv in range(150) for turn in range(rng.randrange(1, 7))]
    # Many equal conversations, of which several shards hold a part, and a long one.
    rows += [(conv, turn, None, f"same\t{turn} é", "x") for conv in range(1000, 1200) for turn in range(3)]
    rows += [(5000, turn, "user", "a", "x") for turn in range(60)]
    rng.shuffle(rows)
    assert built(spark, rows, [3, 7000, 7001]) == grown(rows, [3, 7000, 7001])


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "a", ""), (2, None, "", ""), (2, 0, "", "a"), (3, 5, "ab", "c"), (4, -5, "a", "bc"), (4, -5, "a", "bc")]
    rows = [(*r, None)[:5] for r in rows]
    assert built(spark, rows) == grown(rows)
    assert built(spark, []) == []
    assert built(spark, [], [4, 5]) == grown([], [4, 5])
    assert len(built(spark, [(None, 1, "a", "b", None), (2, 1, "a", "b", None)])) == 2


def test_double_array_finds_exactly_its_nodes():
    rng = np.random.default_rng(2)
    trie, level, known = DoubleArrayTrie(), np.zeros(1, np.int64), {}
    for _ in range(5):
        pairs = [(int(node), int(turn)) for node in level for turn in rng.choice(300, rng.choice([0, 1, 2, 9, 40]) if len(known) else 40, replace=False)]
        parents, turns = np.array([p for p, _ in pairs]), np.array([t for _, t in pairs])
        trie.add(parents, turns)
        slots = trie.step(parents, turns)
        assert (slots > 0).all() and len(set(slots.tolist())) == len(slots)
        known.update(zip(pairs, slots.tolist()))
        level = slots[rng.permutation(len(slots))[:60]]
    nodes, turns = np.repeat([0, *known.values()], 300), np.tile(np.arange(300), len(known) + 1)
    found = trie.step(nodes, turns)
    assert {(int(n), int(t)): int(f) for n, t, f in zip(nodes, turns, found) if f >= 0} == known
