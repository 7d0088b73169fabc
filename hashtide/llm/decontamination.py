"""Benchmark passages in training documents, found with an FM-index of every training shard.

A phrase is a window of consecutive words of a benchmark item. Tasks gather the documents they
read into shards, build for each shard the Burrows-Wheeler transform of its words with a wavelet
matrix over it, and look all phrases up by backward search: a phrase of m words takes m pairs of
rank lookups, whatever the size of the shard. Text positions of the matches come from a sample
of the suffix array, and overlapping matches are merged into the spans to remove.

Words outside the benchmark's vocabulary can be part of no phrase. Each of them ends the suffix
it stands in, which keeps the sort short on repetitive texts.

Nulls and odd input: texts without words, null ones included, have no spans; an item without
words gives no phrase and one shorter than a window gives one phrase of its whole length;
repeated rows are searched each; documents longer than a shard are searched in overlapping
parts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtide.llm.batches import text_slices

WINDOW = 13
# Words of a shard. Sort keys hold a position in up to 20 bits beside the symbols.
SHARD_WORDS = 1 << 19
POSITION_BITS = 20
# At least one text position in so many is kept in the sample of the suffix array.
SAMPLE_EVERY = 16
# Benchmark text whose phrases are sent to the tasks at once; more is searched in several passes.
BLOCK_CHARACTERS = 4_000_000

# ASCII letters and digits and all other characters from U+0080 on make words; A-Z count as a-z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """Distinct phrases as rows of word numbers from 1 on, padded with 0, and their items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for start in range(max(1, len(ids) - window + 1)) if ids else ():
                found.setdefault(tuple(ids[start : start + window]), set()).add(item)
        self.items = [sorted(names) for names in found.values()]
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.words = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.words[row, : len(phrase)] = phrase


class FMIndex:
    """Backward search over a sequence of symbols; symbol 0 matches nothing, itself included."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols) + 1
        text = np.append(symbols, 0)  # the end of the text
        self.bits = max(1, int(text.max()).bit_length())
        order = _suffix_order(text, self.bits)
        self.last = text[order - 1]  # symbol before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        # A step back over a 0 has no defined row, so positions behind one are always kept.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1
        # Wavelet matrix: for each bit, from the highest, the ones before each row; rows are then
        # ordered by that bit for the next.
        self.ones, level = [], self.last
        for bit in range(self.bits - 1, -1, -1):
            is_one = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(is_one, dtype=np.int32)]))
            level = np.concatenate([level[~is_one], level[is_one]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in ``last`` before each row."""
        start = np.zeros_like(rows)
        for ones, bit in zip(self.ones, range(self.bits - 1, -1, -1)):
            one = (symbols >> bit & 1).astype(bool)
            a, b = ones[start], ones[rows]
            zeros = self.size - int(ones[-1])
            start, rows = np.where(one, zeros + a, start - a), np.where(one, zeros + b, rows - b)
        return rows - start

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last row of the suffixes that start with each phrase."""
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.size, np.int64)
        for at in range(words.shape[1] - 1, -1, -1):
            open_ = np.flatnonzero((at < lengths) & (low < high))
            symbols = words[open_, at]
            known = symbols < 1 << self.bits
            high[open_[~known]] = low[open_[~known]]
            open_, symbols = open_[known], symbols[known]
            first = self.before[symbols]
            low[open_], high[open_] = (
                first + self.rank(symbols, low[open_]),
                first + self.rank(symbols, high[open_]),
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back through the text to the next sampled position."""
        steps = np.zeros_like(rows)
        rows = rows.copy()
        while len(on := np.flatnonzero(~self.sampled[rows])):
            symbols = self.last[rows[on]]
            rows[on] = self.before[symbols] + self.rank(symbols, rows[on])
            steps[on] += 1
        return self.samples[self.sample_rank[rows]] + steps


def _suffix_order(text: np.ndarray, bits: int) -> np.ndarray:
    """Suffix array by sorting prefixes of doubling length.

    Sort keys carry the position in their low bits. So equal prefixes stay in text order, and
    for suffixes that reach a 0, which stands for a different symbol each time, that is final.
    """
    n = len(text)
    reach = max(1, (63 - POSITION_BITS) // bits)
    padded = np.append(text, np.zeros(reach, text.dtype))
    key, alive = np.zeros(n, np.int64), np.ones(n, bool)
    for step in range(reach):
        symbol = padded[step : step + n]
        alive &= symbol > 0
        key = key << bits | np.where(alive, symbol, 0)
    ordered = np.sort(key << POSITION_BITS | np.arange(n))
    order = ordered & (1 << POSITION_BITS) - 1
    prefix = ordered >> POSITION_BITS
    fresh = np.ones(n, bool)
    fresh[1:] = (prefix[1:] != prefix[:-1]) | ~alive[order[1:]]
    rank = np.empty(n, np.int64)
    while not fresh.all():
        group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank[order] = group
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        rows = np.flatnonzero(tied)
        at = order[rows]
        # A tied suffix has no 0 among its first symbols, so it goes on inside the text.
        keys = np.sort((group[rows] << POSITION_BITS | rank[at + reach]) << POSITION_BITS | at)
        order[rows] = keys & (1 << POSITION_BITS) - 1
        prefix = keys >> POSITION_BITS
        fresh[rows[1:]] = prefix[1:] != prefix[:-1]
        fresh[rows[0]] = True
        reach *= 2
    return order


def search_words(numbers: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and phrase of every match in a sequence of word numbers.

    Sequences longer than a shard are indexed in parts that overlap by a phrase.
    """
    found = []
    window = phrases.words.shape[1]
    for start in range(0, max(1, len(numbers) - window + 1), SHARD_WORDS - window):
        index = FMIndex(numbers[start : start + SHARD_WORDS - 1])
        low, high = index.search(phrases.words, phrases.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(phrase))
        first = index.locate(rows) + start
        found.append((first, first + phrases.lengths[phrase], phrase))
    return tuple(np.concatenate(part) for part in zip(*found))


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as disjoint ranges in order."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    opens = np.ones(len(first), bool)
    opens[1:] = first[1:] > reach[:-1]
    return first[opens], reach[np.append(np.flatnonzero(opens)[1:], len(first)) - 1] if len(first) else reach


class _Shard:
    """Documents of one index: their rows and their word numbers with a 0 after each."""

    def __init__(self, key_type: pa.DataType):
        self.key_type = key_type
        self.rows: list[dict] = []
        self.numbers: list[np.ndarray] = []
        self.ends = [0]

    def add(self, row: dict, numbers: np.ndarray) -> None:
        self.rows.append(row)
        self.numbers += [numbers, np.zeros(1, np.int64)]
        self.ends.append(self.ends[-1] + len(numbers) + 1)

    def search(self, phrases: Phrases) -> None:
        """Add the found items and the merged word ranges to the rows."""
        first, last, phrase = search_words(np.concatenate(self.numbers), phrases)
        ends = np.array(self.ends)
        document = np.searchsorted(ends, first, side="right") - 1
        for pair in np.unique(document * len(phrases.items) + phrase).tolist():
            at, which = divmod(pair, len(phrases.items))
            self.rows[at]["items"].update(phrases.items[which])
        first, last = merged(first, last)
        document = np.searchsorted(ends, first, side="right") - 1
        for at, start, end in zip(document.tolist(), (first - ends[document]).tolist(), (last - ends[document]).tolist()):
            self.rows[at]["ranges"].append((start, end))


def _shards(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[_Shard]:
    shard = None
    number = phrases.vocabulary.get
    for rows, texts in text_slices(batches, "searched text"):
        shard = shard or _Shard(rows.column(0).type)
        keys, texts = rows.column(0).to_pylist(), texts.to_pylist()
        earlier = zip(rows.column("ranges").to_pylist(), rows.column("items").to_pylist())
        for key, text, (ranges, items) in zip(keys, texts, earlier):
            words = [number(word, 0) for word in words_of(text)]
            if shard.rows and shard.ends[-1] + len(words) + 1 >= SHARD_WORDS:
                yield shard
                shard = _Shard(rows.column(0).type)
            row = {"key": key, "text": text, "ranges": [(r["start"], r["end"]) for r in ranges], "items": set(items)}
            shard.add(row, np.array(words, np.int64))
    if shard:
        yield shard


def _removal_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges, of which some may overlap, as disjoint spans of characters."""
    if not ranges:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    first, last = merged(*np.array(ranges, np.int64).T)
    return [
        {"start": places[a][0], "end": places[b - 1][1], "words": b - a} for a, b in zip(first.tolist(), last.tolist())
    ]


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, the ``spans`` to remove as (start, end) in
    characters with the number of ``words`` of each, and the ``items`` (ids as strings, sorted)
    that have a phrase in it."""
    items = benchmark.select(
        F.coalesce(benchmark[f"`{item_column}`"].cast("string"), F.lit("")).alias("item"),
        F.coalesce(benchmark[f"`{item_text_column}`"], F.lit("")).alias("text"),
    )
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-characters // block_characters))
    found = documents.select(
        documents[f"`{id_column}`"].alias("key"),
        documents[f"`{text_column}`"].alias("searched text"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("ranges"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _search_block(found, part, window, final=block == blocks - 1)
    return found.withColumnRenamed("key", id_column)


def _search_block(found: DataFrame, items: DataFrame, window: int, final: bool) -> DataFrame:
    """Search one block of the benchmark, whose size is bounded, in all documents."""
    phrases = Phrases([(item, words_of(text)) for item, text in items.collect()], window)
    shared = found.sparkSession.sparkContext.broadcast(phrases)
    integers = [T.StructField(name, T.IntegerType()) for name in ("start", "end", "words")]
    schema = T.StructType([
        found.schema["key"],
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType(integers))),
        found.schema["items"],
    ]) if final else found.schema
    pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shared.value):
            if shared.value.items:
                shard.search(shared.value)
            items = pa.array([sorted(r["items"]) for r in shard.rows], pa.list_(pa.string()))
            keys = pa.array([r["key"] for r in shard.rows], shard.key_type)
            if final:
                lengths = pa.array(np.diff(shard.ends) - 1, pa.int64())
                removed = pa.array([_removal_spans(r["text"], r["ranges"]) for r in shard.rows], spans)
                columns = [keys, lengths, removed, items]
            else:
                ranges = [[{"start": a, "end": b} for a, b in r["ranges"]] for r in shard.rows]
                columns = [keys, pa.array([r["text"] for r in shard.rows]), pa.array(ranges, pairs), items]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(search, schema)
