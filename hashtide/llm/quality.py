"""A quality score per document, learned from labelled ones.

1. Words get vectors by random indexing: each word form has a fixed sparse random vector, and a
   word's own vector is the sum of those of its neighbours in the training texts. Words that are
   rare there share the form of their shape (``Thing!!`` and ``Stone!!`` are both ``a!!``), so
   texts with new words are scored as well.
2. A document is the mean of its word vectors with three measures: how often a word repeats the
   one before it, how far the vectors agree, and the number of words.
3. A two-layer network turns this into a probability. It is fitted on four fifths of the training
   documents; the rest sets a temperature that makes its probabilities match the outcomes.

The model is fitted on at most ``sample`` labelled documents, chosen by a hash of their id, and
its vocabulary holds at most ``VOCABULARY`` forms; that bounds what is sent to the tasks. Every
document is then scored over its whole text.

Nulls and odd input: a null text is an empty one; an empty text has the score of no words;
labelled rows with a null label or without a document teach nothing; labels of one kind alone, or
none, give every document their share (0.5 for none); repeated rows are scored each; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.llm.batches import text_slices
from hashtide.session import materialize

SAMPLE = 12_000
VOCABULARY = 20_000
LEAST_COUNT = 5
DIMENSIONS = 64
NONZERO = 8
NEIGHBOURS = (1, 2)
HIDDEN = 32
# Tasks that share the fitting of the word vectors; each returns one matrix of them.
FIT_TASKS = 8
# Words whose vectors are held at once.
CHUNK_WORDS = 100_000

_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def shape(word: str) -> str:
    """The word with letters as ``a``, numbers as ``0``, and a mark for capitals throughout."""
    plain = _DIGITS.sub("0", _LETTERS.sub("a", word))
    return f"{plain} caps" if len(word) > 1 and word.isupper() else f"{plain} shape"


def _words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Number of each word of the texts, the distinct words, and the n + 1 offsets of the texts."""
    lists = pc.utf8_split_whitespace(texts)
    # White space at either end of a text leaves an empty word, which has no vector.
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return encoded.indices.to_numpy(), encoded.dictionary.to_pylist(), offsets - offsets[0]


def index_vectors(forms: list[str]) -> np.ndarray:
    """The fixed random vector of each form: a few entries of 1 or -1, placed by its hash."""
    vectors = np.zeros((len(forms), DIMENSIONS), np.float32)
    bits = np.array([xxhash.xxh3_64_intdigest(form) for form in forms], np.uint64)
    rows = np.arange(len(forms))
    for entry in range(NONZERO):
        place = (bits >> np.uint64(7 * entry)).astype(np.int64)
        vectors[rows, (place >> 1) % DIMENSIONS] = 1 - 2 * (place & 1)
    return vectors


@dataclass
class WordVectors:
    """Forms and their vectors; the last row, of zeros, stands for words without one."""

    forms: dict[str, int]
    vectors: np.ndarray

    def rows(self, words: list[str]) -> np.ndarray:
        get, unknown = self.forms.get, len(self.forms)
        found = (get(w, -1) if w else unknown for w in words)
        return np.array([row if row >= 0 else get(shape(w), unknown) for row, w in zip(found, words)], np.int64)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Features of each text, from all its words."""
        numbers, distinct, offsets = _words(texts)
        rows = self.rows(distinct)[numbers] if len(numbers) else np.zeros(0, np.int64)
        count = np.diff(offsets)
        owner = np.repeat(np.arange(len(texts)), count)
        sums = np.zeros((len(texts), DIMENSIONS))
        for start in range(0, len(rows), CHUNK_WORDS):
            part = owner[start : start + CHUNK_WORDS]
            heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums[part[heads]] += np.add.reduceat(self.vectors[rows[start : start + CHUNK_WORDS]], heads, axis=0)
        again = (numbers[1:] == numbers[:-1]) & (owner[1:] == owner[:-1])
        repeats = np.bincount(owner[1:], again, len(texts))
        means = sums / np.maximum(count, 1)[:, None]
        return np.column_stack([means, repeats / np.maximum(count, 1), np.square(means).sum(axis=1), np.log1p(count)])


@dataclass
class QualityModel:
    words: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = (self.words.pooled(texts) - self.centre) / self.scale
        return _sigmoid(_logits(self.layers, features)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logits(layers: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def fit_network(features: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-4) -> list[np.ndarray]:
    """Two layers fitted to 0/1 labels by Adam over all rows at once."""
    random = np.random.default_rng(7)
    width = features.shape[1]
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden, logits = _logits(layers, features)
        error = (_sigmoid(logits) - labels) / len(labels)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [features.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + decay * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(labels == 1, -1, 1) * logits / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _fit_words(texts: DataFrame) -> WordVectors:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, slice_ in text_slices(batches, "text"):
            numbers, distinct, _ = _words(slice_)
            for word, times in zip(distinct, np.bincount(numbers, minlength=len(distinct)).tolist()):
                if word:
                    found[word] += times
                    found[shape(word)] += times
        yield pa.RecordBatch.from_pydict({"form": pa.array(found.keys(), pa.string()), "times": pa.array(found.values(), pa.int64())})

    counted = texts.select("text").mapInArrow(count, "form string, times long").groupBy("form").agg(F.sum("times").alias("times"))
    common = counted.where(F.col("times") >= LEAST_COUNT).orderBy(F.desc("times"), "form").limit(VOCABULARY)
    forms = {row.form: i for i, row in enumerate(common.collect())}
    words = WordVectors(forms, np.zeros((len(forms) + 1, DIMENSIONS), np.float32))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.vstack([index_vectors(list(forms)), np.zeros((1, DIMENSIONS), np.float32)])
        sums = np.zeros_like(own)
        for _, slice_ in text_slices(batches, "text", 1 << 20):
            numbers, distinct, offsets = _words(slice_)
            if not len(numbers):
                continue
            rows, owner = words.rows(distinct)[numbers], np.repeat(np.arange(len(slice_)), np.diff(offsets))
            for step in NEIGHBOURS:
                near = np.flatnonzero(owner[step:] == owner[:-step])
                for word, neighbour in ((near, near + step), (near + step, near)):
                    word = word[np.argsort(rows[word], kind="stable")] if len(word) else word
                    shift = step if neighbour is not near else -step
                    if len(word):
                        heads = np.flatnonzero(np.append(True, np.diff(rows[word]) != 0))
                        sums[rows[word[heads]]] += np.add.reduceat(own[rows[word + shift]], heads, axis=0)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    total = np.zeros_like(words.vectors)
    for row in texts.select("text").repartition(FIT_TASKS).mapInArrow(gather, "sums binary").collect():
        total += np.frombuffer(row.sums, np.float32).reshape(total.shape)
    total[:-1] /= np.maximum(np.linalg.norm(total[:-1], axis=1, keepdims=True), 1e-9)
    # What all words have in common tells nothing apart.
    if len(forms):
        total[:-1] -= total[:-1].mean(axis=0)
        total[:-1] /= np.maximum(np.linalg.norm(total[:-1], axis=1, keepdims=True), 1e-9)
    words.vectors = total
    return words


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample: int = SAMPLE
) -> QualityModel:
    """A model of the 0/1 ``label_column`` of ``labels``, which shares ``id_column`` with the
    documents. Only ids, labels and texts are read."""
    known = labels.select(labels[f"`{id_column}`"].alias("id"), labels[f"`{label_column}`"].cast("int").alias("label"))
    chosen = known.where("label in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    texts = documents.select(documents[f"`{id_column}`"].alias("id"), F.coalesce(documents[f"`{text_column}`"], F.lit("")).alias("text"))
    training = materialize(texts.join(F.broadcast(chosen), "id"))
    words = _fit_words(training)
    shared = training.sparkSession.sparkContext.broadcast(words)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_ in text_slices(batches, "text"):
            features = pa.array(list(shared.value.pooled(slice_)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column("label"), features], names=["label", "features"])

    rows = training.select("label", "text", "id").mapInArrow(pool, "label int, features array<double>").toPandas()
    targets = rows["label"].to_numpy(np.float64)
    width = DIMENSIONS + 3
    if len(set(targets)) < 2:
        share = float(np.clip(targets.mean(), 1e-6, 1 - 1e-6)) if len(targets) else 0.5
        flat = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return QualityModel(words, np.zeros(width), np.ones(width), flat, 1.0)
    features = np.vstack(rows["features"].to_list())
    order = np.lexsort([*features.T, targets])  # the order in which tasks finish must not matter
    order = np.random.default_rng(5).permutation(order)
    features, targets = features[order], targets[order]
    centre, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-6)
    features = (features - centre) / scale
    cut = max(1, len(targets) * 4 // 5)
    layers = fit_network(features[:cut], targets[:cut])
    temperature = fit_temperature(_logits(layers, features[cut:])[1], targets[cut:]) if cut < len(targets) else 1.0
    return QualityModel(words, centre, scale, layers, temperature)


def score_quality(
    documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id of every document and its ``score``, the probability of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(documents[f"`{id_column}`"], documents[f"`{text_column}`"].alias("scored text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "scored text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(texts), pa.float64())], names=[id_column, "score"])

    return rows.mapInArrow(score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_quality(documents: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text_column):
            yield batch.filter(pa.array(shared.value.scores(texts) >= least))

    return documents.mapInArrow(keep, documents.schema)
