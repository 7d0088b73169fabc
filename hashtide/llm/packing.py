"""Documents cut and packed into token sequences of fixed length.

Texts become token ids with an end mark. A document longer than a sequence is cut into whole
sequences, of which only the first piece may be shorter. All shorter pieces are then packed by
bin completion: the largest piece left opens a sequence, and the fillings of the rest that no other
filling dominates are enumerated, those that waste least first. The first packing found is a best
fit. The search then goes back over its choices as long as the space they waste leaves a chance to
beat the best packing so far. It ends when a packing needs no more sequences than the tokens do, or
after ``SEARCH_STEPS`` choices, as the number of packings has no practical bound.

Only the number of pieces of each length matters for that, and there are at most as many lengths
as a sequence has tokens. So one histogram is packed whatever the size of the corpus, a filling is
used as often as its pieces last, and every piece finds its place from its number among the
pieces of its length. No task or sequence depends on how many documents have the same length.

Nulls and odd input: a null text is an empty one, and an empty text is an end mark; texts that
hold the string of a special token get the ids of ordinary text; repeated rows are packed each;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashtide.llm.batches import text_slices
from hashtide.session import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
# Words whose ids a task keeps; beyond that it drops the half that it used least.
CACHED_WORDS = 1_500_000
# Words that are encoded as one text, and how byte-level tokenizers write a space.
JOINED_WORDS = 1000
BYTE_SPACE = "\u0120"
# Choices tried before the best packing so far is taken.
SEARCH_STEPS = 5_000

Filling = tuple[int, ...]


class WordEncoder:
    """Token ids of texts, with those of repeated words computed once.

    The tokenizer never joins a token across a space that a visible character follows, so text
    can be encoded from one such space to the next. Texts with other white space after a space
    are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.after_space = np.array([token[0] == BYTE_SPACE for token in tokens])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.uses = np.zeros(0, np.int64)

    def _drop_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        words, sizes = list(self.known), np.diff(self.starts)
        self.known = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.ids = self.ids[np.repeat(np.isin(np.arange(len(sizes)), kept), sizes)]
        self.starts = np.concatenate([[0], np.cumsum(sizes[kept])])
        self.uses = self.uses[kept] // 2

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = {w: w[:1] == " " and not w[1:2].isspace() and len(w) > 1 for w in words if w not in self.known}
        # Words after a space are encoded as one text and told apart by the tokens with a space.
        spaced, other = [w for w in new if new[w]], [w for w in new if not new[w]]
        texts = ["".join(spaced[i : i + JOINED_WORDS]) for i in range(0, len(spaced), JOINED_WORDS)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts + other, add_special_tokens=False)]
        if new:
            joined = np.concatenate([np.zeros(0, np.uint32), *ids[: len(texts)]])
            ends = np.append(np.flatnonzero(self.after_space[joined])[1:], len(joined)) if spaced else np.zeros(0, np.int64)
            more = len(joined) + np.cumsum([len(i) for i in ids[len(texts) :]], dtype=np.int64)
            self.known.update(zip([*spaced, *other], range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + ends, len(self.ids) + more])
            self.ids = np.concatenate([self.ids, joined, *ids[len(texts) :]])
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        return np.array([self.known[w] for w in words], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self._drop_rare()
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        parts = lists.flatten()
        encoded = parts.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        numbers = self._numbers([f" {w}" for w in distinct])[encoded.indices.to_numpy()]
        numbers[offsets[:-1]] = self._numbers(parts.take(pa.array(offsets[:-1])).to_pylist())
        unsafe = np.array([not w or w[0].isspace() for w in distinct])[encoded.indices.to_numpy()]
        unsafe[offsets[:-1]] = False
        unsafe = np.logical_or.reduceat(unsafe, offsets[:-1])
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        starts, sizes = self.starts[numbers], np.diff(self.starts)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        found = np.split(flat, ends[offsets[1:-1]])
        rows = np.flatnonzero(unsafe)
        whole = self.tokenizer.encode_batch_fast([texts[int(row)].as_py() for row in rows], add_special_tokens=False)
        for row, encoding in zip(rows, whole):
            found[row] = np.array(encoding.ids, np.uint32)
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python process, which runs one task after the other."""
    return WordEncoder(tokenizer_path)


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    id_column: str = "doc_id", text_column: str = "text", keep_words: bool = False,
) -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, its ``ids`` (unsigned 32-bit, little-endian), and its ``number`` among the pieces
    of that length in its ``task``.

    With ``keep_words``, Python processes keep the words they know from task to task. That is
    faster, but takes memory from whatever else the session runs later.
    """
    rows = documents.select(documents[f"`{id_column}`"], documents[f"`{text_column}`"].alias("packed text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = _encoder(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        try:
            for batch, texts in text_slices(batches, "packed text"):
                owner, pieces = [], []
                for row, ids in enumerate(encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(row)
                        pieces.append((piece, start, end - start, ids[start:end].tobytes(), seen[end - start], task))
                        seen[end - start] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *columns], names=[id_column, "piece", "start", "length", "ids", "number", "task"]
                )
        finally:
            if not keep_words:
                encoder.forget()

    key = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(tokenize, f"`{id_column}` {key}, piece int, start long, length long, ids binary, number long, task int")


def _holds(larger: Filling, smaller: Filling) -> bool:
    """Whether the pieces of ``smaller`` fit into the places of those of ``larger``."""
    if not smaller:
        return True
    for place in set(larger):
        if place >= smaller[0]:
            rest = list(larger)
            rest.remove(place)
            if _holds((*rest, place - smaller[0]), smaller[1:]):
                return True
    return False


def fillings(counts: dict[int, int], space: int) -> Iterator[Filling]:
    """The undominated ways to fill ``space`` with pieces that are left, the fullest first.

    ``counts`` says how many pieces of each length there are. Which totals the shorter pieces can
    reach is known beforehand, so every step leads to a filling. A filling is dominated when a
    piece that is left still goes in, or when its pieces fit into the places of one given before
    (which is only checked for few pieces, as it takes long for many).
    """
    sizes = sorted((size for size, count in counts.items() if count and size <= space), reverse=True)
    mask = (2 << space) - 1
    reached = [1]  # bit t: the pieces from here on can total t
    for size in reversed(sizes):
        totals, copies, most = reached[-1], 1, min(counts[size], space // size)
        while most:
            more = min(copies, most)
            totals |= totals << more * size & mask
            most, copies = most - more, copies + more
        reached.append(totals)
    reached.reverse()

    def of_total(total: int, index: int) -> Iterator[Filling]:
        if not total:
            yield ()
        while total and reached[index] >> total & 1:
            size, index = sizes[index], index + 1
            for copies in range(min(counts[size], total // size), 0, -1):
                if reached[index] >> total - copies * size & 1:
                    for rest in of_total(total - copies * size, index):
                        yield (size,) * copies + rest

    given: list[Filling] = []
    for total in range(space, -1, -1):
        for filling in of_total(total, 0) if reached[0] >> total & 1 else ():
            waste = space - total
            if any(size <= waste and counts[size] > filling.count(size) for size in reversed(sizes)):
                continue
            if len(filling) <= 5:
                if any(_holds(other, filling) for other in given):
                    continue
                given.append(filling)
            yield filling


def complete_bins(histogram: dict[int, int], length: int) -> list[tuple[Filling, int]]:
    """Fillings of sequences of ``length`` and how often each is used, for all pieces."""
    counts = {size: count for size, count in histogram.items() if count}
    total = sum(size * count for size, count in counts.items())
    least = -(-total // length)
    best: list[tuple[Filling, int]] = []
    best_bins: float = float("inf")
    path: list[tuple[Filling, int]] = []
    untried: list[Iterator[Filling]] = []  # for each choice of the path, the fillings left
    bins = waste = 0

    def use(filling: Filling, times: int) -> None:
        nonlocal bins, waste
        for size in filling:
            counts[size] = counts.get(size, 0) - times
            if not counts[size]:
                del counts[size]
        bins += times
        waste += times * (length - sum(filling))

    for step in count():
        # A better packing has a sequence less, and so this much space to waste.
        if counts and waste <= (best_bins - 1) * length - total:
            top = max(counts)
            untried.append(map(partial(add, (top,)), fillings(counts | {top: counts[top] - 1}, length - top)))
        else:
            if not counts and bins < best_bins:
                best, best_bins = list(path), bins
            if best_bins == least or not path:
                return best
            use(path[-1][0], -path.pop()[1])
        while (filling := next(untried[-1], None)) is None:
            untried.pop()
            if not path:
                return best
            use(path[-1][0], -path.pop()[1])
        if best and step > SEARCH_STEPS:
            return best
        times = min(counts[size] // filling.count(size) for size in set(filling))
        use(filling, times)
        path.append((filling, times))


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces and drop their numbers."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    histogram = {row.length: row.pieces for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places, used, sequence = [], defaultdict(int), 0
    for filling, times in complete_bins(histogram, length):
        offset = 0
        for size in dict.fromkeys(filling):
            each = filling.count(size)
            places.append((size, used[size], used[size] + each * times, each, sequence, offset))
            used[size] += each * times
            offset += each * size
        sequence += times
    plan = pieces.sparkSession.createDataFrame(places, "length long, from long, to long, each long, sequence long, at long")
    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    inside = (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to"))
    placed = ranked.join(F.broadcast(plan), "length").where(inside).withColumn("nth", F.col("rank") - F.col("from"))
    return placed.select(
        *[c for c in pieces.columns if c not in ("number", "task")],
        (F.col("sequence") + F.floor(F.col("nth") / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.col("nth") % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """All pieces of the documents with their token ids and places."""
    return place_pieces(materialize(tokenize_pieces(documents, tokenizer_path, length, end_id)), length)
