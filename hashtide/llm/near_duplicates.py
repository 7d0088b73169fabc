"""Groups of documents that share most of their five-word shingles.

1. Every document gets a sketch of its shingle set by fast similarity sketching (Dahlgaard,
   Knudsen and Thorup, 2017): in each round all shingles are hashed into the sketch's bins and
   empty bins take the smallest value that falls into them; rounds after the first ``SKETCH``
   send every shingle to one fixed bin, so that every coordinate is filled. Two sketches agree in
   a coordinate with a probability equal to the similarity of their sets.
2. Documents with the same set are one from here on. Sketches are cut into bands, and documents
   that agree in a whole band share a bucket.
3. Inside a bucket the full shingle sets are compared and every pair above the threshold is
   linked; only links that join parts of the bucket are passed on, so large groups of copies do
   not turn into all their pairs.
4. Crowded buckets are dealt out in blocks, each with the bucket's first document beside its own,
   so that a large group of near copies is joined by work that grows with its size, not with its
   square. Pairs of blocks are compared only where that leaves a bucket in several groups, and
   never inside the largest of them.
5. Linked documents form groups, named by their smallest id.

A pair of similarity 0.8 shares no bucket with a probability of about 3 in a million, one of
0.85 with 2 in 100 million.

Words are runs of characters other than ASCII white space, with A-Z lowered. A text of fewer
words than a shingle has one shingle of all its words. Nulls and odd input: a text that is null
or has no words has no shingles and is linked with nothing; rows that repeat an id count as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.llm.batches import sorted_groups, text_slices
from hashtide.llm.components import connected_components, roots
from hashtide.session import materialize

SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]"
BAND_ROWS = 5
BANDS = 32
SKETCH = BAND_ROWS * BANDS
# A block of a crowded bucket has about this many documents and shingles.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000

_U = np.uint64
_SEEDS = np.random.default_rng(2017).integers(1, 1 << 63, 2 * SKETCH + SHINGLE_WORDS + BAND_ROWS, np.uint64) | _U(1)
_ROUND_SEEDS = _SEEDS[: 2 * SKETCH]
_WORD_SEEDS = _SEEDS[2 * SKETCH : 2 * SKETCH + SHINGLE_WORDS]
_BAND_SEEDS = _SEEDS[-BAND_ROWS:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(count, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for offset in range(min(len(words), SHINGLE_WORDS)):
        total += hashes[offset : offset + count] * _WORD_SEEDS[offset]
    return np.unique(_mixed(total))


def sketch(items: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` coordinates of a set of at least one 64-bit hash."""
    filled = np.zeros(SKETCH, np.uint64)
    empty = np.ones(SKETCH, bool)
    # So many rounds fill nearly all bins; one pass does them all.
    step = int(np.clip(1.2 * SKETCH * np.log(SKETCH) / len(items), 1, SKETCH))
    first = 0
    while first < SKETCH and empty.any():
        seeds = _ROUND_SEEDS[first : min(first + step, SKETCH), None]
        hashes = _mixed(items ^ seeds)
        bins = (hashes >> _U(32)) * _U(SKETCH) >> _U(32)
        rounds = np.arange(first, first + len(seeds), dtype=np.uint64)[:, None]
        # Bin, then round, then value: the first entry of each bin is its coordinate.
        entries = np.sort((bins << _U(56) | rounds << _U(47) | hashes & _U((1 << 47) - 1)).ravel())
        bins = entries >> _U(56)
        heads = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        at = bins[heads].astype(np.int64)
        new = empty[at]
        filled[at[new]] = entries[heads[new]]
        empty[at] = False
        first += len(seeds)
    for bin_ in np.flatnonzero(empty):
        filled[bin_] = _mixed(items ^ _ROUND_SEEDS[SKETCH + bin_]).min()
    return filled


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = (coordinates.reshape(BANDS, BAND_ROWS) * _BAND_SEEDS).sum(axis=1, dtype=np.uint64)
    return _mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketch_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key, n_shingles``, a ``digest`` of the shingle set and its band ``buckets``, per row."""
    rows = documents.select(documents[f"`{id_column}`"].alias("key"), documents[f"`{text_column}`"].alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            sets = [shingles(text) for text in texts.to_pylist()]
            buckets = [band_keys(sketch(s)) if len(s) else np.zeros(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(buckets))),
                ],
                names=["key", "n_shingles", "digest", "buckets"],
            )

    return rows.mapInArrow(sketches, f"key {key_type}, n_shingles long, digest binary, buckets array<long>")


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """``digest`` and shingle ``items`` (packed 64-bit hashes) of rows with ``text``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text"):
            packed = [shingles(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s) for s in packed], pa.binary()), pa.array([s.tobytes() for s in packed], pa.binary())],
                names=["digest", "items"],
            )

    return documents.select("text").mapInArrow(sets, "digest binary, items binary")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of sets whose intersection has ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    starts = np.append(True, items[1:] != items[:-1])
    number = np.cumsum(starts) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    cuts = np.searchsorted(number, np.arange(0, number[-1] + 1 + width, width)) if len(number) else []
    for chunk, (start, end) in enumerate(zip(cuts, cuts[1:])):
        member = np.zeros((width, len(sets)), np.float32)
        member[number[start:end] - chunk * width, owner[start:end]] = 1
        common += member.T @ member
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _links(crowd: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``bucket, a, b`` of the documents of each ``bucket, low, high`` to the smallest ``b``
    that similar ones reach there."""
    key_type = crowd.schema["node"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "low", "high"]):
            if len(group) > 1:
                root = roots(similar([np.frombuffer(s, np.uint64) for s in group["items"].to_pylist()], percent))
                moved = np.flatnonzero(root != np.arange(len(root)))
                if len(moved):
                    nodes, buckets = group["node"].combine_chunks(), group["bucket"].combine_chunks()
                    columns = [buckets.take(pa.array(moved)), nodes.take(pa.array(moved)), nodes.take(pa.array(root[moved]))]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "a", "b"])

    # These ids grow with the corpus, so they are never broadcast.
    wanted = crowd.select("node").distinct().hint("merge")
    items = _shingle_sets(texts.join(wanted, "node", "left_semi")).dropDuplicates(["digest"])
    keys = ["bucket", "low", "high"]
    filled = crowd.join(items, "digest").repartition(*keys).sortWithinPartitions(*keys, "node")
    return filled.mapInArrow(compare, f"bucket long, a {key_type}, b {key_type}")


def _blocks(documents: Column, total: Column) -> Column:
    return F.greatest(F.ceil(documents / BLOCK_DOCUMENTS), F.ceil(total / BLOCK_SHINGLES))


def _numbers(count: Column) -> Column:
    """The numbers from 0 to below ``count``, which is at least 1."""
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _block_pairs(crowd: DataFrame, links: DataFrame) -> DataFrame:
    """Block pairs of the buckets whose documents their ``links`` do not join into one group.

    The documents outside a bucket's largest group are compared with each other and with that
    group; documents of the largest group need no further links among themselves.
    """
    # The first document of a bucket is the smallest of every block, so its group has one name in all.
    joined = links.select("bucket", F.col("a").alias("node"), F.col("b").alias("component"))
    grouped = crowd.join(joined, ["bucket", "node"], "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("total"))
    largest = F.max(F.struct("documents", "total", "component"))
    split = (
        sizes.groupBy("bucket")
        .agg(F.count("*").alias("groups"), F.sum("documents").alias("documents"), F.sum("total").alias("total"), largest.alias("main"))
        .where("groups > 1")
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            _blocks(F.col("main.documents"), F.col("main.total")).alias("main_blocks"),
            _blocks(F.col("documents") - F.col("main.documents"), F.col("total") - F.col("main.total")).alias("rest_blocks"),
        )
    )
    in_main = F.col("component").eqNullSafe(F.col("main"))
    place = F.xxhash64("digest")
    own = F.when(in_main, F.col("rest_blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "rest_blocks"))
    others = _numbers(F.col("rest_blocks") + F.when(in_main, 0).otherwise(F.col("main_blocks")))
    return (
        grouped.join(split, "bucket")
        .select("bucket", "digest", "node", own.alias("own"), F.explode(others).alias("other"))
        .select("bucket", "digest", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicate_groups(
    documents: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id that links
    of at least ``percent`` similarity reach, itself included) and ``kept`` (it has that id)."""
    sketched = materialize(sketch_documents(documents, id_column, text_column))
    # Each distinct set once, under its smallest id.
    sets = materialize(
        sketched.where("n_shingles > 0").groupBy("digest", "n_shingles", "buckets").agg(F.min("key").alias("node"))
    )
    members = sets.select("digest", "node", "n_shingles", F.explode("buckets").alias("bucket"))
    # Close copies meet in many buckets. Of those that hold the same documents one is enough.
    held = F.xxhash64("digest")
    content = ["documents", "total", "sum", "xor", "first"]
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_shingles").alias("total"),
            F.sum(F.shiftright(held, 31)).alias("sum"),
            F.bit_xor(held).alias("xor"),
            F.min("node").alias("first"),
        )
        .where("documents > 1").groupBy(*content).agg(F.min("bucket").alias("bucket"))
    )
    crowd = materialize(
        members.join(buckets, "bucket").select(
            "bucket", "digest", "node", "n_shingles", (F.col("node") == F.col("first")).alias("is_first"),
            _blocks(F.col("documents"), F.col("total")).alias("blocks"),
        )
    )
    texts = documents.select(documents[f"`{id_column}`"].alias("node"), documents[f"`{text_column}`"].alias("text"))
    own = F.when(F.col("is_first"), _numbers(F.col("blocks"))).otherwise(F.array(F.pmod(held, "blocks")))
    blocks = crowd.select("bucket", "digest", "node", F.explode(own).alias("low")).withColumn("high", F.col("low"))
    links = materialize(_links(blocks, texts, percent))
    crowded = crowd.where("blocks > 1")
    if not crowded.isEmpty():
        apart = materialize(_block_pairs(crowded, links))
        if not apart.isEmpty():
            links = links.union(_links(apart, texts, percent))
    groups = connected_components(links)
    named = sets.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "key")
    return sketched.join(named, "digest", "left").select(
        F.col("key").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without those that a group keeps under a smaller id. Where ids are missing or
    repeated, rows are told apart by their ids and texts together."""
    name = documents[f"`{id_column}`"]
    if documents.groupBy(name).count().where((F.col("count") > 1) | F.col(f"`{id_column}`").isNull()).isEmpty():
        return _without_copies(documents, percent, id_column, text_column)
    text = documents[f"`{text_column}`"]
    told_apart = F.md5(F.to_json(F.struct(name.alias("id"), text.alias("text"))))
    rows = _without_copies(documents.withColumn("row id", told_apart), percent, "row id", text_column)
    # Of equal rows one stays, unless there is no word in them.
    worded = F.coalesce(F.col(f"`{text_column}`").rlike(WORD), F.lit(False))
    return rows.where(worded).dropDuplicates(["row id"]).union(rows.where(~worded)).drop("row id")


def _without_copies(documents: DataFrame, percent: int, id_column: str, text_column: str) -> DataFrame:
    groups = near_duplicate_groups(documents, percent, id_column, text_column)
    dropped = groups.where("not kept").select(F.col(f"`{id_column}`").alias("dropped id"))
    return documents.join(dropped, documents[f"`{id_column}`"] == dropped["dropped id"], "left_anti")
