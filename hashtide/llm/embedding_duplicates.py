"""Groups of nearly equal vectors by an epsilon grid order join.

Two unit vectors have a cosine of at least ``c`` when they lie within ``sqrt(2 - 2 c)`` of each
other, and a projection never moves them further apart. So all vectors are projected onto their
leading principal directions, ordered by the cells of a grid of that width there (Boehm et al.,
2001), and cut into blocks along this order. Only blocks of the same label whose boxes come
close enough are joined: tasks halve both blocks again and again, drop halves that are provably
apart, and compute exact cosines in double precision for what is left.

Equal vectors are joined as one and count with their number. Each task reports how many partners
a vector has and one chain of links per group, never all pairs.

Nulls and odd input: vectors with a null label, and those that are null, empty, zero or hold a
null or non-finite component, link with nothing; so do vectors of different lengths. Repeated
rows are vectors of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.llm.batches import sorted_groups
from hashtide.llm.components import connected_components, roots
from hashtide.session import materialize

LEADING = 6
BLOCK_ROWS = 4096
LEAF_ROWS = 512
# The directions are fitted on about this many vectors. They decide what can be skipped, never
# what is linked.
SAMPLE_VECTORS = 5_000
# Added to distances against rounding.
SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as vectors in double precision; all have the same length."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions of a bounded sample of unit vectors, for each vector length."""
    share = SAMPLE_VECTORS / max(1, vectors.count())
    picked = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").limit(2 * SAMPLE_VECTORS)
    by_length: dict[int, list] = {}
    for row in picked.collect():
        by_length.setdefault(len(row.embedding), []).append(row.embedding)
    found = {}
    for length, rows in by_length.items():
        unit = np.array(rows, np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        found[length] = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:LEADING].T
    return found


def _in_grid_order(vectors: DataFrame, width: float) -> DataFrame:
    """Add ``place`` (leading coordinates) and ``block``, a run of rows in grid order."""
    directions = principal_directions(vectors)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: list = [None] * batch.num_rows
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                unit = _matrix(batch.column("embedding").take(pa.array(rows)))
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for row, place in zip(rows, unit @ directions.get(length, np.eye(length, min(length, LEADING)))):
                    places[row] = place
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))], names=[*batch.schema.names, "place"])

    cells = F.transform("place", lambda x: F.floor(x / width))
    order = ["label", "length", "cells", "node"]
    placed = vectors.mapInArrow(project, f"{fields}, place array<double>").withColumn("cells", cells).withColumn("length", F.size("embedding"))
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cells")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, number = 0, None, -1
        for batch in batches:
            blocks = []
            for key in zip(batch.column("label").to_pylist(), batch.column("length").to_pylist()):
                if key != last or rows == BLOCK_ROWS:
                    rows, last, number = 0, key, number + 1
                rows += 1
                blocks.append(number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], names=[*batch.schema.names, "number"])

    numbered = ordered.mapInArrow(cut, f"{fields}, number long")
    return numbered.withColumn("block", F.spark_partition_id() * F.lit(1 << 32) + F.col("number")).drop("number")


def _near_blocks(ordered: DataFrame, width: float) -> DataFrame:
    """``low, high``: pairs of blocks, each with itself too, whose boxes lie within ``width``."""
    bounds = [F.struct(F.min(F.get("place", F.lit(i))).alias("from"), F.max(F.get("place", F.lit(i))).alias("to")) for i in range(LEADING)]
    boxes = materialize(ordered.groupBy("block", "label", "length").agg(F.array(*bounds).alias("box")))
    first = F.col("box")[0]
    cell = lambda x: F.floor(x / width).cast("long")
    one = boxes.withColumn("cell", F.explode(F.sequence(cell(first["from"]) - 1, cell(first["to"]) + 1)))
    two = boxes.withColumn("cell", F.explode(F.sequence(cell(first["from"]), cell(first["to"])))).select(
        "label", "length", "cell", F.col("block").alias("high"), F.col("box").alias("other")
    )
    gap = lambda a, b: F.coalesce(F.greatest(F.lit(0.0), a["from"] - b["to"], b["from"] - a["to"]), F.lit(0.0))
    squares = F.zip_with("box", "other", lambda a, b: gap(a, b) * gap(a, b))
    apart = F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)
    return (
        one.withColumnRenamed("block", "low").join(two, ["label", "length", "cell"])
        .where((F.col("low") <= F.col("high")) & (apart <= width * width + SLACK)).select("low", "high").distinct()
    )


class _BlockJoin:
    """Exact links between two sequences of vectors in grid order."""

    def __init__(self, vectors: np.ndarray, places: np.ndarray, weights: np.ndarray, cosine: float, width: float):
        self.vectors, self.places, self.weights = vectors, places, weights
        self.norms = np.linalg.norm(vectors, axis=1)
        self.cosine, self.reach = cosine, width * width + SLACK
        self.partners = np.zeros(len(vectors), np.int64)
        self.parent = np.arange(len(vectors))

    def find(self, row: int) -> int:
        while self.parent[row] != row:
            self.parent[row] = self.parent[self.parent[row]]
            row = self.parent[row]
        return row

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Join rows ``a`` with rows ``b``, which are the same or lie behind."""
        one, two = self.places[slice(*a)], self.places[slice(*b)]
        if not len(one) or not len(two):
            return
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > self.reach:
            return
        if max(len(one), len(two)) <= LEAF_ROWS:
            self.link(a, b)
            return
        mid_a, mid_b = sum(a) // 2, sum(b) // 2
        self.join((a[0], mid_a), (b[0], mid_b))
        self.join((a[0], mid_a), (mid_b, b[1]))
        if a != b:
            self.join((mid_a, a[1]), (b[0], mid_b))
        self.join((mid_a, a[1]), (mid_b, b[1]))

    def link(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        one, two = slice(*a), slice(*b)
        cosines = self.vectors[one] @ self.vectors[two].T / (self.norms[one, None] * self.norms[two])
        linked = cosines >= self.cosine
        if a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.partners[one] += linked @ self.weights[two]
        if a != b:
            self.partners[two] += self.weights[one] @ linked
            size = len(linked)
            whole = np.zeros((sum(linked.shape),) * 2, bool)
            whole[:size, size:], whole[size:, :size] = linked, linked.T
            linked, rows = whole, np.concatenate([np.arange(*a), np.arange(*b)])
        else:
            linked, rows = linked | linked.T, np.arange(*a)
        root = roots(linked)
        for row, first in zip(rows[root != np.arange(len(root))], rows[root[root != np.arange(len(root))]]):
            x, y = self.find(row), self.find(first)
            self.parent[max(x, y)] = min(x, y)


def _block_links(paired: DataFrame, cosine: float, width: float) -> DataFrame:
    """``node, partners, root`` for each vector that a pair of blocks links."""
    key_type = paired.schema["node"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["low", "high"]):
            second = group["second"].to_numpy()
            half = int(np.searchsorted(second, True))
            places = _matrix(group["place"])
            joined = _BlockJoin(_matrix(group["embedding"]), places, group["copies"].to_numpy(), cosine, width)
            whole = (0, len(group))
            joined.join(*((0, half), (half, len(group))) if half < len(group) else (whole, whole))
            rows = np.flatnonzero(joined.partners)
            if len(rows):
                nodes = group["node"].combine_chunks()
                root = np.array([joined.find(row) for row in rows])
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(rows)), pa.array(joined.partners[rows]), nodes.take(pa.array(root))], names=["node", "partners", "root"]
                )

    order = ["low", "high", "second", "place", "node"]
    return paired.repartition("low", "high").sortWithinPartitions(*order).mapInArrow(join, f"node {key_type}, partners long, root {key_type}")


def near_vector_groups(
    embeddings: DataFrame, cosine: float, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with the same label and at least
    this ``cosine``), ``component_id`` (the smallest id that links reach) and ``kept``."""
    width = float(np.sqrt(2 - 2 * cosine))
    rows = embeddings.select(
        embeddings[f"`{id_column}`"].alias("key"), embeddings[f"`{label_column}`"].alias("label"), embeddings[f"`{vector_column}`"].alias("embedding")
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = materialize(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )
    ordered = materialize(_in_grid_order(distinct, width))
    pairs = _near_blocks(ordered, width)
    sides = pairs.select("low", "high", F.col("low").alias("block"), F.lit(False).alias("second")).union(
        pairs.where("low <> high").select("low", "high", F.col("high").alias("block"), F.lit(True).alias("second"))
    )
    paired = ordered.join(sides, "block").select("low", "high", "second", "place", "node", "copies", "embedding")
    links = materialize(_block_links(paired, cosine, width))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    named = (
        distinct.join(partners, "node", "left").join(groups, "node", "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    linked = rows.where(usable).join(named, ["label", "embedding"]).select("key", "n_links", "component")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return linked.union(alone).select(
        F.col("key").alias(id_column), "n_links", F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept")
    )
