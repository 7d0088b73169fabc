"""The tree of shared beginnings of conversations, and what training on it once would save.

Conversations that begin with the same turns share a path from the root. A node stands for one
such beginning: its members are the conversations that start with it.

Every conversation becomes a sequence of turn digests. The sequences are sorted and cut into
shards of neighbouring prefixes, however many conversations share one. For its shard, a task
numbers the turns, packs a double-array trie (Aoe, 1989: the child of node ``s`` by turn ``c`` is
``BASE[s] + c``, which ``CHECK`` confirms) and walks all conversations down it, level by level.

What a node counts is a sum over its members, given how many first turns each of them shares with
the one before it in the order. So nodes at the edges of a shard, which its neighbours hold too,
are added up afterwards; all others are complete.

Texts are only read for their digests. The digests of one conversation are held together (16 bytes
a turn), and Spark samples about a hundred sequences for each shard to find the cuts.

Nulls and odd input: a null role or text is an empty one; null turn numbers come first, and turns
with the same number in a lasting order by their digests; repeated rows are turns each; rows
without a conversation id are one conversation with a null id; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.llm.batches import sorted_groups
from hashtide.session import materialize
from hashtide.sources.tables import core_count

SHARD_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``key`` and ``parent_key`` name nodes that other shards hold too; ``ends`` are their conversations'
# ids, of which all other nodes have the hash.
NODES = (
    "shard int, depth long, conv_id long, parent_conv_id long, key binary, parent_key binary, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string"
)


class DoubleArrayTrie:
    """``base`` and ``check`` over non-negative turn numbers; node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(64, np.int64)
        self.check = np.full(64, -1, np.int64)
        self.check[0] = 0
        self.lowest = 1  # no slot below is free

    def _reserve(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, slots: int) -> np.ndarray:
        """The first free slots."""
        reach = 2 * slots + 64
        while True:
            self._reserve(self.lowest + reach)
            free = self.lowest + np.flatnonzero(self.check[self.lowest : self.lowest + reach] < 0)
            if len(free) >= slots:
                self.lowest = int(free[0])
                return free[:slots]
            reach *= 2

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes without children theirs; those of a parent stand together."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            self._add_siblings(int(parents[start]), turns[start : start + size])
        # Only children fit anywhere and fill the gaps.
        only = starts[sizes == 1]
        if len(only):
            slots = self._free(len(only))
            self.base[parents[only]] = slots - turns[only]
            self.check[slots] = parents[only]

    def _add_siblings(self, parent: int, turns: np.ndarray) -> None:
        apart = turns - turns.min()
        tried, wanted = 0, 16
        while True:
            free = self._free(wanted)
            self._reserve(int(free[-1] + apart.max()) + 1)
            for slot in free[tried:]:
                if (self.check[slot + apart] < 0).all():
                    self.base[parent] = slot - turns.min()
                    self.check[slot + apart] = parent
                    return
            tried, wanted = wanted, 2 * wanted

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == nodes), slots, -1)


def _shared_turns(one: list[bytes], two: list[bytes]) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))


def _path_keys(turns: list[bytes], depth: int) -> list[bytes]:
    """Names of the nodes on a path from the root down to ``depth``; none for a depth of -1."""
    keys = [b""] if depth >= 0 else []
    for turn in turns[: max(depth, 0)]:
        keys.append(hashlib.md5(keys[-1] + turn).digest())
    return keys


def _shard_nodes(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, with what its own conversations add to each."""
    side = shard["side"].to_numpy()
    before, after = (shard.filter(pa.array(side == s))["turns"].to_pylist() for s in (-1, 1))
    shard = shard.filter(pa.array(side == 0)).combine_chunks()
    ids, sequences = shard["conv_id"], shard["turns"].combine_chunks()
    conversation = ids.to_pylist()
    known = ids.is_valid().to_numpy()
    number = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    offsets = sequences.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    turns = sequences.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    words = np.concatenate([[0], np.cumsum(shard["words"].combine_chunks().flatten().to_numpy())]).astype(np.int64)

    # First turns that each conversation shares with the one before it; -1 if there is none.
    common = np.zeros(len(lengths), np.int64)
    same = np.arange(1, len(lengths))
    while len(same):
        depth = common[same[0]]
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[turns[offsets[same] + depth] == turns[offsets[same - 1] + depth]]
        common[same] += 1
    first, last = sequences[0].as_py(), sequences[-1].as_py()
    common[0] = _shared_turns(before[0], first) if before else -1
    following = _shared_turns(last, after[0]) if after else -1
    leaf = np.append(common[1:], following) < lengths
    saved_until = words[offsets[:-1] + np.maximum(common, 0)]
    # Nodes that a neighbour has too, from the root down.
    at_start, at_end = _path_keys(first, int(common[0])), _path_keys(last, following)

    trie = DoubleArrayTrie()
    node = np.zeros(len(lengths), np.int64)
    parent_ids, parent_keys = {}, {}
    rows, depth = np.arange(len(lengths)), 0
    inner = common.copy()
    inner[0] = -1
    while len(rows):
        starts = np.flatnonzero(inner[rows] < depth) if depth else np.zeros(1, np.int64)
        if depth:
            chosen = turns[offsets[rows] + depth - 1]
            above = node[rows[starts]]
            trie.add(above, chosen[starts])
            node[rows] = trie.step(node[rows], chosen)
        else:
            above = np.zeros(1, np.int64)
        longer, shared = lengths[rows] > depth, common[rows] >= depth
        read = words[offsets[rows] + max(depth - 1, 0)]
        values = [np.ones(len(rows), np.int64), longer & (common[rows] <= depth), leaf[rows], np.where(shared, saved_until[rows] - read, 0)]
        sums = [np.add.reduceat(v.astype(np.int64), starts) for v in values]
        smallest = np.minimum.reduceat(number[rows], starts)
        some_known = np.logical_or.reduceat(known[rows], starts)
        stops = np.append(starts[1:], len(rows))
        keys: list[bytes | None] = [None] * len(starts)
        if depth < len(at_start):
            keys[0] = at_start[depth]
        if depth < len(at_end):
            keys[-1] = at_end[depth]
        ended = np.add.reduceat((~longer).astype(np.int64), starts)
        ends = [",".join("" if c is None else str(c) for c in (conversation[r] for r in rows[a : a + n])) if n else "" for a, n in zip(starts, ended)]
        least = [int(c) if k else None for c, k in zip(smallest, some_known)]
        slots = node[rows[starts]].tolist()
        up = [(parent_ids.get(s), parent_keys.get(s)) for s in above.tolist()] if depth else [(None, None)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard["shard"][0].as_py()] * len(starts), pa.int32()), pa.array([depth] * len(starts), pa.int64()),
                pa.array(least, pa.int64()), pa.array([i if k is None else None for i, k in up], pa.int64()),
                pa.array(keys, pa.binary()), pa.array([k for _, k in up], pa.binary()), *[pa.array(s, pa.int64()) for s in sums],
                pa.array([None if k is None else e for k, e in zip(keys, ends)], pa.string()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() if k is None else None for k, e in zip(keys, ends)], pa.string()),
            ],
            names=[field.split()[0] for field in NODES.split(", ")],
        )
        parent_ids, parent_keys = dict(zip(slots, least)), dict(zip(slots, keys))
        rows, depth = rows[longer], depth + 1


def _sequences(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(turns[f"`{role}`"], F.lit("")), F.coalesce(turns[f"`{text}`"], F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(said[0]), F.lit(":"), *said)))
    number = turns[f"`{turn}`"]
    one = F.struct(number.isNotNull().alias("numbered"), number.alias("turn"), digest.alias("digest"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(turns[f"`{conv}`"].cast("long").alias("conv_id"), one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations[f"`{conv}`"].cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("said"))
    return ordered.select("conv_id", F.col("said.digest").alias("turns"), F.col("said.words").alias("words"))


def _hash_ends(pieces: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of the ids that follow each other in the shards of a node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        made = lambda: pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])
        for batch in batches:
            for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
                if state is None or key != last:
                    if state is not None:
                        yield made()
                    last, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.as_py().encode())
        if state is not None:
            yield made()

    ordered = pieces.select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return ordered.mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, conv_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per node: ``conv_id`` (its smallest member) and ``depth``, which name it;
    ``parent_conv_id``; ``n_convs``, ``n_children``; ``n_leaves`` below it or itself;
    ``saved_tokens``, the words that repeat in its subtree; and ``ends_sha256``, the hash of the ids
    of the conversations that end there.

    ``conversations`` may name ones without turns, which end at the root.
    """
    sequences = materialize(_sequences(turns, conversations, conv_column, turn_column, role_column, text_column))
    size = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(core_count(turns.sparkSession) or 1, -(-size // SHARD_TURNS))
    ordered = materialize(sequences.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()))
    edges = ordered.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    along = Window.orderBy("shard")
    neighbours = materialize(edges.select("shard", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after")))
    sides = [neighbours.where(F.col(name).isNotNull()).select("shard", F.lit(side).alias("side"), F.col(name).alias("turns")) for name, side in (("before", -1), ("after", 1))]
    rows = ordered.withColumn("side", F.lit(0)).unionByName(sides[0].union(sides[1]), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in sorted_groups(batches, ["shard"]):
            yield from _shard_nodes(shard)

    order = ["shard", "side", "turns", F.col("conv_id").asc_nulls_first()]
    nodes = materialize(rows.repartition("shard").sortWithinPartitions(*order).mapInArrow(walk, NODES))
    pieces = nodes.where("key is not null")
    ends = _hash_ends(pieces.where("ends <> ''"))
    merged = pieces.groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), *[F.sum(name).alias(name) for name in SUMS]
    )
    merged = materialize(merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))))
    kept = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    own = nodes.where("key is null")
    below = own.where("parent_key is not null").drop("parent_conv_id", "shard", "ends", "key").unionByName(merged.drop("key"))
    return own.where("parent_key is null").select(*kept).union(below.join(parents, "parent_key", "left").select(*kept))
