"""Hard negatives for contrastive training, found by angular triangle filtering.

For each anchor vector the nearest vectors of its label are its positives. For each positive, the
hard negatives are the best vectors of other labels whose score lies in a window below that of the
positive: close enough to teach something, not so close that the label may be wrong.

Scores are inner products of whole numbers, so they are exact and ties are real ties. Every vector
is stored with its angles to a few reference directions. By the triangle inequality, the angle
between two vectors is at least the difference and at most the sum of their angles to the same
reference. That gives an interval for their cosine and, times the norms, for their score. Rows are
kept in the order of their angles, and a run of rows is scored only for anchors whose window its
interval overlaps. The windows shrink as better rows are found.

Anchors are taken a bounded number at a time. Each number makes two passes over all rows, which
never move: tasks return only the best rows of every window.

Nulls and odd input: rows without an id or a label, and vectors that are null, hold a null or
non-finite component or are too long for a 64-bit score (a scaled norm of 2**31), take no part.
Vectors of different lengths never meet. Rows with the same id are candidates each, but never for
an anchor of that id, and one of them is the anchor. Ties go to the smaller id. An empty table, or
one without anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashtide.session import materialize, work_dir

REFERENCES = 12
# The references are chosen among about this many vectors. They decide what can be skipped, never
# what is found.
SAMPLE_VECTORS = 2000
# Components of the anchors that tasks hold at a time.
ANCHOR_NUMBERS = 1 << 20
RUN_ROWS = 2048
SCORED_ANCHORS = 1024
# Added to angles (in radians) against rounding.
SLACK = 1e-6
LARGEST_NORM = float(1 << 31)
NOTHING = -(1 << 62)

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def reference_directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far apart from each other: each next one is the farthest from those before."""
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors[norms > 0] / norms[norms > 0, None]
    chosen = [unit[0] if len(unit) else np.eye(1, vectors.shape[1])[0]]
    nearest = unit @ chosen[0]
    while len(chosen) < min(REFERENCES, len(unit)):
        chosen.append(unit[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    return np.array(chosen)


def _scaled(vectors: DataFrame, references: np.ndarray, scale: int) -> DataFrame:
    """Vectors in whole numbers with their ``norm`` and ``angles``, in the order of the angles."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * _matrix(batch.column("vector")))
            norms = np.linalg.norm(whole, axis=1)
            fits = norms < LARGEST_NORM
            whole, norms = whole[fits], norms[fits]
            angles = np.arccos(np.clip(whole @ references.T / np.maximum(norms, 1)[:, None], -1, 1))
            near = angles.argmin(axis=1)
            kept = [batch.column(name).filter(pa.array(fits)) for name in ("id", "label", "anchor")]
            lists = [pa.array(list(whole.astype(np.int32)), pa.list_(pa.int32())), pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))]
            order = [pa.array(near, pa.int32()), pa.array(angles[np.arange(len(near)), near])]
            yield pa.RecordBatch.from_arrays([*kept, *lists, *order], names=["id", "label", "anchor", "vector", "norm", "angles", "near", "angle"])

    fields = "id long, label long, anchor boolean, vector array<int>, norm double, angles array<double>, near int, angle double"
    order = ["near", "angle", "id"]
    return vectors.mapInArrow(scaled, fields).repartitionByRange(*order).sortWithinPartitions(*order).drop("near", "angle")


@dataclass
class Windows:
    """Score windows of some anchors, those of an anchor next to each other.

    ``owner`` is the anchor's place, ``low`` and ``high`` are inclusive.
    """

    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Vectors:
        ids, labels, norms = (rows.column(name).to_numpy() for name in ("id", "label", "norm"))
        return cls(ids, labels, _matrix(rows.column("vector")), norms, _matrix(rows.column("angles")))


def score_bounds(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds of its scores with any of the rows."""
    least, most = rows.angles.min(axis=0) - SLACK, rows.angles.max(axis=0) + SLACK
    closest = np.maximum(0, np.maximum(anchors.angles - most, least - anchors.angles)).max(axis=1)
    farthest = np.minimum(np.pi, np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least)).min(axis=1)
    upper, lower = np.cos(np.maximum(0, closest - SLACK)), np.cos(np.minimum(np.pi, farthest + SLACK))
    short, long = rows.norms.min() * anchors.norms, rows.norms.max() * anchors.norms
    margin = 1 + 1e-9 * long
    return np.where(lower < 0, long, short) * lower - margin, np.where(upper < 0, short, long) * upper + margin


class WindowSearch:
    """The best ``take`` rows of every window among those given so far."""

    def __init__(self, anchors: Vectors, windows: Windows, take: int, same_label: bool):
        self.anchors, self.windows, self.take, self.same_label = anchors, windows, take, same_label
        self.low = windows.low.copy()
        self.first = np.searchsorted(windows.owner, np.arange(len(anchors.ids)))
        self.count = np.bincount(windows.owner, minlength=len(anchors.ids))
        self.scores = np.full((len(windows.low), take), NOTHING, np.int64)
        self.ids = np.zeros((len(windows.low), take), np.int64)

    def add(self, rows: Vectors) -> None:
        with_windows = np.flatnonzero(self.count)
        low = np.minimum.reduceat(self.low, self.first[with_windows])
        high = np.maximum.reduceat(self.windows.high, self.first[with_windows])
        lower, upper = score_bounds(self.anchors, rows)
        overlap = (upper[with_windows] >= low) & (lower[with_windows] <= high)
        owners, low, high = with_windows[overlap], low[overlap], high[overlap]
        # Below this bound every partial sum is a whole number that a double holds exactly.
        exact = self.anchors.norms.max() * rows.norms.max() < 1 << 53
        kind = np.float64 if exact else np.int64
        candidates = rows.vectors.astype(kind).T
        for start in range(0, len(owners), SCORED_ANCHORS):
            part = slice(start, start + SCORED_ANCHORS)
            some = owners[part]
            scores = self.anchors.vectors[some].astype(kind) @ candidates
            wanted = (scores >= low[part, None]) & (scores <= high[part, None])
            wanted &= (self.anchors.labels[some, None] == rows.labels) == self.same_label
            owner, row = np.nonzero(wanted)
            self._keep(some[owner], scores[owner, row].astype(np.int64), rows.ids[row])

    def _keep(self, owner: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        other = self.anchors.ids[owner] != ids
        owner, scores, ids = owner[other], scores[other], ids[other]
        order = np.lexsort((ids, -scores, owner))
        owner, scores, ids = owner[order], scores[order], ids[order]
        for nth in range(int(self.count.max())):
            window = np.minimum(self.first[owner] + nth, len(self.low) - 1)
            inside = (nth < self.count[owner]) & (scores >= self.low[window]) & (scores <= self.windows.high[window])
            if not inside.any():
                continue
            window, found, names = window[inside], scores[inside], ids[inside]
            starts = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(window))))
            place = np.arange(len(window)) - starts[group]
            best = place < self.take
            new_scores = np.full((len(starts), self.take), NOTHING, np.int64)
            new_ids = np.zeros_like(new_scores)
            new_scores[group[best], place[best]], new_ids[group[best], place[best]] = found[best], names[best]
            changed = window[starts]
            both = np.hstack([self.scores[changed], new_scores]), np.hstack([self.ids[changed], new_ids])
            order = np.lexsort((both[1], -both[0]), axis=1)[:, : self.take]
            self.scores[changed], self.ids[changed] = (np.take_along_axis(x, order, axis=1) for x in both)
            self.low[changed] = np.maximum(self.low[changed], self.scores[changed, -1])

    def found(self) -> pa.RecordBatch:
        window, place = np.nonzero(self.scores > NOTHING)
        w = self.windows
        columns = [self.anchors.ids[w.owner[window]], w.positive_id[window], w.positive_score[window], self.ids[window, place], self.scores[window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _search(rows: DataFrame, anchors: Vectors, windows: Windows, take: int, same_label: bool) -> DataFrame:
    """The best ``take`` of all rows for every window, with their ``rank`` from 1."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = WindowSearch(anchors, windows, take, same_label)
        for batch in batches:
            for start in range(0, batch.num_rows, RUN_ROWS):
                best.add(Vectors.of(batch.slice(start, RUN_ROWS)))
        yield best.found()

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector", "norm", "angles").mapInArrow(search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def _windows_below(anchors: Vectors, positives: pa.Table, low_percent: int, high_percent: int) -> Windows:
    """A window for each anchor and positive: ``low_percent`` to ``high_percent`` of its score."""
    by_id = np.argsort(anchors.ids)
    owner = by_id[np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy(), sorter=by_id)]
    order = np.argsort(owner, kind="stable")
    ids, scores = positives["id"].to_numpy()[order], positives["score"].to_numpy()[order]
    # A hundred times a score may not fit 64 bits, its hundreds and the rest do.
    hundreds, rest = scores // 100, scores % 100
    low = hundreds * low_percent - (-rest * low_percent) // 100
    return Windows(owner[order], low, hundreds * high_percent + rest * high_percent // 100, ids, scores)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors.

    Scores are inner products of the components times ``scale``, rounded down. A negative's score
    is between ``low_percent`` and ``high_percent`` of that of the positive. Ids and labels are
    integers.
    """
    rows = embeddings.select(
        embeddings[f"`{id_column}`"].cast("long").alias("id"), embeddings[f"`{label_column}`"].cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), embeddings[f"`{vector_column}`"].cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    spark, out = embeddings.sparkSession, work_dir(embeddings.sparkSession, "hard-negatives", fresh=True)
    spark.createDataFrame([], NEGATIVES).write.parquet(out)
    for length, count in usable.groupBy(F.size("vector")).count().collect():
        alike = usable.where(F.size("vector") == length)
        share = min(1.0, SAMPLE_VECTORS / count)
        sample = alike.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= share * (1 << 20)).select("vector").limit(2 * SAMPLE_VECTORS)
        vectors = sample.toArrow()["vector"]
        references = reference_directions(_matrix(vectors) if len(vectors) else np.eye(1, length))
        ordered = materialize(_scaled(alike, references, scale))
        anchors = materialize(
            ordered.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "norm", "angles")).alias("row")).select("id", "row.*")
        )
        parts = -(-anchors.count() * length // ANCHOR_NUMBERS)
        for part in range(parts):
            some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
            if not len(some):
                continue
            given = Vectors.of(some)
            each = np.arange(len(given.ids))
            anything = Windows(each, np.full(len(each), NOTHING + 1), np.full(len(each), -NOTHING), 0 * each, 0 * each)
            nearest = _search(ordered, given, anything, positives, same_label=True).select("anchor_id", "id", "score").toArrow()
            if not len(nearest):
                continue
            below = _windows_below(given, nearest, low_percent, high_percent)
            _search(ordered, given, below, negatives, same_label=False).select(
                "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"),
            ).write.mode("append").parquet(out)
    return spark.read.schema(NEGATIVES).parquet(out)
