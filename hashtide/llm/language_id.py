"""Language of every word and document by a linear-chain conditional random field.

A word speaks for a language through the sum of learned weights of its features: its beginnings
and endings, the letter groups inside it, and the word itself if it is in the lexicon of frequent
words. Learned transition weights say how likely the language changes from one word to the next.
The forward-backward algorithm combines both into the probability of each language for each word,
so a text that switches between languages is labelled word by word. A document's language is the
one with the largest share of its words, and its score is that share.

The model is fitted on at most ``documents_each`` documents and ``characters_each`` characters
per language, chosen by a hash of the id. A document longer than all these characters gives a run
of words from its middle. Documents are in one language, so their texts are cut
into short runs and these are strung together at random; this teaches the transitions.

Words are runs of letters, lowered. Nulls and odd input: a text that is null or has no letter is
``und`` with score 0; ties go to the first language in alphabetical order; documents with a null
language teach nothing; without any training document all texts are ``und``; repeated rows are
labelled each; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.llm.batches import text_slices

UNDETERMINED = "und"
DOCUMENTS_EACH = 300
CHARACTERS_EACH = 500_000
FEATURE_ROWS = 1 << 17
LEXICON_EACH = 1000
GROUPS = (2, 3, 4)
RUN_WORDS = (4, 40)
SEQUENCE = 64
# Longer texts are labelled part by part.
PART_CHARACTERS = 1 << 20
NOT_LETTERS = r"[^\pL\pM]+"
# The first and last word of a run, which may be cut, unless the run is one word.
CUT_WORDS = r"^[\pL\pM]+(?=[^\pL\pM])|(?<=[^\pL\pM])[\pL\pM]+$"


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Number of each word of the texts, the distinct words, and the n + 1 offsets of the texts."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), NOT_LETTERS, " ")
    lists = pc.split_pattern(pc.ascii_trim(letters, " "), " ")
    encoded = lists.flatten().dictionary_encode()
    numbers, distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    # Empty strings, and marks without a letter as emoji have them, are no words.
    real = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(zero_copy_only=False)
    if not real.all():
        full = real[numbers]
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        numbers = (np.cumsum(real) - 1)[numbers[full]]
        distinct = [word for word, is_real in zip(distinct, real) if is_real]
    return numbers, distinct, offsets


def parts_of(text: str) -> Iterator[str]:
    """A text in parts of about ``PART_CHARACTERS``, cut between words."""
    start = 0
    while start < len(text):
        stop = start + PART_CHARACTERS
        while stop < len(text) and unicodedata.category(text[stop])[0] in "LM":
            stop += 1
        yield text[start:stop]
        start = stop


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all letter groups of the words, and where each word's groups begin.

    Words stand between spaces, so groups at their ends, which hold a space, are their affixes.
    """
    letters = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = letters == 32
    word = np.cumsum(space) - 1
    owners, features = [], []
    for size in GROUPS:
        count = len(letters) - size + 1
        if count <= 0:
            continue
        inside = np.ones(count, bool)
        value = np.full(count, size, np.uint64)
        for i in range(size):
            part = slice(i, i + count)
            value = (value ^ letters[part]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
            if 0 < i < size - 1:
                inside &= ~space[part]
        inside &= ~(space[:count] & space[size - 1 :]) if size == 2 else True
        owners.append(word[:count][inside])
        features.append((value[inside] >> np.uint64(20)).astype(np.int64) % FEATURE_ROWS)
    owner, feature = np.concatenate(owners), np.concatenate(features)
    order = np.argsort(owner, kind="stable")
    return feature[order], np.searchsorted(owner[order], np.arange(len(words)))


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def carried(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """What the words of one text do to any distribution before or behind them, as a matrix."""
    through, move = np.eye(emissions.shape[1]), np.exp(transitions)
    segments = -(-len(emissions) // SEQUENCE)
    weights = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    each = np.broadcast_to(through, (segments, *through.shape))
    for step in range(SEQUENCE):
        here = weights[step::SEQUENCE]
        moved = (each[: len(here)].reshape(-1, len(move)) @ move).reshape(-1, *through.shape) * here[:, None]
        each = np.concatenate([moved / moved.sum(axis=(1, 2), keepdims=True), each[len(here) :]])
    for matrix in each:
        through = through @ matrix
        through /= through.sum()
    return through


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray, moves: np.ndarray | None = None,
    ends: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Probability of each label for each word, by the forward-backward algorithm.

    The expected number of moves from each label to each between neighbouring words is added to
    ``moves``, if given. ``ends`` are the messages from before and behind the text, if it is a part
    of a longer one.

    Texts are cut into segments of equal length. What a segment does to any distribution before
    or behind it is a small matrix, found for all segments at once; these carry the messages from
    segment to segment, and a last pass goes through the words of all segments at once.
    """
    labels = emissions.shape[1]
    if not len(emissions):
        return emissions
    segments = -(-np.diff(offsets) // SEQUENCE)
    first = np.concatenate([[0], np.cumsum(segments)])
    owner = np.repeat(np.arange(len(segments)), segments)
    place = np.arange(len(emissions)) - np.repeat(offsets[:-1], np.diff(offsets))
    at = (np.repeat(first[:-1], np.diff(offsets)) + place // SEQUENCE, place % SEQUENCE)
    weights = np.ones((first[-1], SEQUENCE, labels))
    weights[at] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    used = np.zeros((first[-1], SEQUENCE), bool)
    used[at] = True
    move = np.exp(transitions)
    through = np.broadcast_to(np.eye(labels), (first[-1], labels, labels))
    for step in range(SEQUENCE):
        moved = (through.reshape(-1, labels) @ move).reshape(through.shape) * weights[:, None, step]
        moved /= moved.sum(axis=(1, 2), keepdims=True)
        through = np.where(used[:, step, None, None], moved, through)
    before = np.full((first[-1], labels), 1 / labels)
    behind = np.full((first[-1], labels), 1 / labels)
    if ends:
        before[0], behind[-1] = ends
    longest = int(segments.max())
    for step in range(1, longest):
        now = first[:-1][segments > step] + step
        before[now] = _scaled(np.einsum("ni,nij->nj", before[now - 1], through[now - 1]))
    for step in range(2, longest + 1):
        now = first[1:][segments >= step] - step
        behind[now] = _scaled(np.einsum("nij,nj->ni", through[now + 1], behind[now + 1]))
    entry, forward = before, np.empty_like(weights)
    continued = np.ones(first[-1], bool)
    continued[first[:-1][segments > 0]] = False
    for step in range(SEQUENCE):
        before = np.where(used[:, step, None], _scaled((before @ move) * weights[:, step]), before)
        forward[:, step] = before
    for step in range(SEQUENCE - 1, -1, -1):
        forward[:, step] *= behind
        ahead = behind * weights[:, step]
        if moves is not None:
            paired = used[:, step] if step else continued
            reached, following = (forward[:, step - 1] if step else entry)[paired], ahead[paired]
            total = ((reached @ move) * following).sum(axis=1, keepdims=True)
            moves += move * (reached.T @ (following / total))
        behind = np.where(used[:, step, None], _scaled(ahead @ move.T), behind)
    return _scaled(forward[at])


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray  # letter groups, then words of the lexicon, then none
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros((0, len(self.languages)))
        features, starts = letter_features(words)
        sums = np.add.reduceat(self.weights[features], starts, axis=0)
        get, none = self.lexicon.get, len(self.weights) - 1
        return sums + self.weights[[get(w, none) for w in words]]

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Label of each word, offsets of the texts, and each text's label and score (label -1 for
        texts without words)."""
        if not self.languages:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64), np.full(len(texts), -1), np.zeros(len(texts))
        if len(texts) == 1 and len(text := texts[0].as_py()) > PART_CHARACTERS:
            words, sums = self._label_parts(text)
            offsets, sums = np.array([0, len(words)]), sums[None]
        else:
            numbers, distinct, offsets = words_of(texts)
            chances = marginals(self.emissions(distinct)[numbers], self.transitions, offsets)
            words = chances.argmax(axis=1)
            until = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chances, axis=0)])[offsets]
            sums = until[1:] - until[:-1]
        count = np.diff(offsets)
        shares = sums / np.maximum(count, 1)[:, None]
        best = shares.argmax(axis=1)
        return words, offsets, np.where(count > 0, best, -1), np.clip(np.where(count > 0, shares.max(axis=1), 0), 0, 1)

    def _label_parts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Label of each word and sums of all chances, with one part of the text held at a time.

        Parts are labelled from their last to their first; what comes before each is known from a
        first pass.
        """
        parts = list(parts_of(text))

        def emissions(part: str) -> np.ndarray:
            numbers, distinct, _ = words_of(pa.array([part]))
            return self.emissions(distinct)[numbers]

        even = np.full(len(self.languages), 1 / len(self.languages))
        matrices, before = [], [even]
        for part in parts:
            found = emissions(part)
            matrices.append(carried(found, self.transitions) if len(found) else np.eye(len(even)))
            before.append(_scaled(before[-1] @ matrices[-1]))
        words, sums, behind = [], np.zeros(len(even)), even
        for part, matrix, entry in zip(reversed(parts), reversed(matrices), reversed(before[:-1])):
            found = emissions(part)
            chances = marginals(found, self.transitions, np.array([0, len(found)]), ends=(entry, behind))
            words.append(chances.argmax(axis=1).astype(np.int32))
            sums += chances.sum(axis=0)
            behind = _scaled(matrix @ behind)
        return np.concatenate(words[::-1]), sums


def fit(texts: list[str], languages: list[str], rounds: int = 15, rate: float = 0.3) -> LanguageModel:
    """Fit the field to texts in known languages by gradient steps over all of them at once."""
    names = sorted(set(languages))
    numbers, distinct, offsets = words_of(pa.array(texts, pa.string()))
    if not names or not len(numbers):
        return LanguageModel([], {}, np.zeros((1, 0)), np.zeros((0, 0)))
    label = np.repeat(np.searchsorted(names, languages), np.diff(offsets))
    lexicon: dict[str, int] = {}
    for language in range(len(names)):
        counts = Counter(numbers[label == language].tolist())
        for number, _ in sorted(counts.items(), key=lambda x: (-x[1], distinct[x[0]]))[:LEXICON_EACH]:
            lexicon.setdefault(distinct[number], FEATURE_ROWS + len(lexicon))
    # Runs of a few words of one text each, in random order.
    random = np.random.default_rng(11)
    runs = []
    for start, end in zip(offsets, offsets[1:]):
        while start < end:
            stop = min(end, start + random.integers(*RUN_WORDS))
            runs.append(np.arange(start, stop))
            start = stop
    order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
    numbers, label = numbers[order], label[order]
    ends = np.append(np.arange(0, len(order), SEQUENCE), len(order))
    truth = np.eye(len(names))[label]
    follows = np.ones(len(order) - 1, bool)
    follows[ends[1:-1] - 1] = False

    model = LanguageModel(names, lexicon, np.zeros((FEATURE_ROWS + len(lexicon) + 1, len(names))), np.zeros((len(names),) * 2))
    features, starts = letter_features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(starts, len(features))))
    entry = np.array([lexicon.get(w, len(model.weights) - 1) for w in distinct])
    squares, moved = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    counted = np.zeros_like(model.transitions)
    np.add.at(counted, (label[:-1][follows], label[1:][follows]), 1)
    for _ in range(rounds):
        expected = np.zeros_like(model.transitions)
        guess = marginals(model.emissions(distinct)[numbers], model.transitions, ends, expected)
        error = (truth - guess) / len(order)
        slope = np.zeros_like(model.weights)
        for k in range(len(names)):
            word = np.bincount(numbers, error[:, k], len(distinct))
            slope[:, k] = np.bincount(features, word[owner], len(slope)) + np.bincount(entry, word, len(slope))
        slope[-1] = 0
        squares += slope**2
        model.weights += rate * slope / np.sqrt(squares)
        change = (counted - expected) / len(order)
        moved += change**2
        model.transitions += rate * change / np.sqrt(moved)
    return model


def fit_language_model(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    documents_each: int = DOCUMENTS_EACH, characters_each: int = CHARACTERS_EACH,
) -> LanguageModel:
    """Fit on a bounded sample of the documents with a language."""
    rows = documents.select(
        documents[f"`{id_column}`"].alias("id"), documents[f"`{text_column}`"].alias("text"), documents[f"`{language_column}`"].alias("language")
    ).where("text is not null and language is not null")
    order = F.xxhash64("id")
    ranked = rows.select("id", "language", F.length("text").alias("size")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("language").orderBy(order, "id", "size"))
    )
    room, chosen = Counter(), []
    for row in ranked.where(F.col("rank") <= documents_each).orderBy("language", "rank").collect():
        taken = row.size if row.size <= characters_each else max(1, characters_each // documents_each)
        if room[row.language] + taken <= characters_each:
            room[row.language] += taken
            chosen.append((row.id, row.language, row.size, taken))
    if not chosen:
        return fit([], [])
    key = rows.schema["id"].dataType.simpleString()
    wanted = rows.sparkSession.createDataFrame(chosen, f"id {key}, language string, size int, taken int").distinct()
    run = F.substring("text", F.floor((F.col("size") - F.col("taken")) / 2).cast("int") + 1, F.col("taken"))
    text = F.when(F.col("taken") < F.col("size"), F.regexp_replace(run, CUT_WORDS, "")).otherwise(F.col("text"))
    picked = (
        rows.withColumn("size", F.length("text")).join(F.broadcast(wanted), ["id", "language", "size"])
        .select("id", text.alias("text"), "language").collect()
    )
    picked.sort(key=lambda row: (row.language, row.id, row.text))
    return fit([row.text for row in picked], [row.language for row in picked])


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id of every document, its ``language``, ``score``, and the ``runs`` of its words in one
    language, as (language, words) in order."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(documents[f"`{id_column}`"], F.coalesce(documents[f"`{text_column}`"], F.lit("")).alias("read text"))
    run_type = pa.struct([("language", pa.string()), ("words", pa.int32())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch, texts in text_slices(batches, "read text"):
            label, offsets, best, score = shared.value.label(texts)
            heads = np.ones(len(label), bool)
            heads[1:] = label[1:] != label[:-1]
            heads[offsets[:-1][np.diff(offsets) > 0]] = len(label) > 0
            at = np.flatnonzero(heads)
            runs = pa.StructArray.from_arrays(
                [pa.array(names[label[at]], pa.string()), pa.array(np.diff(np.append(at, len(label))), pa.int32())], fields=list(run_type)
            )
            ends = pa.array(np.searchsorted(at, offsets), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(ends, runs)],
                names=[id_column, "language", "score", "runs"],
            )

    key = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(identify, f"`{id_column}` {key}, language string, score double, runs array<struct<language:string,words:int>>")
