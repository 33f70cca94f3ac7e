"""Score the quality of documents: random-indexing word vectors, pooled, and a two-layer network.

A word's vector is the sum of fixed random index vectors of the words beside it, over the whole corpus, so
words used alike get like vectors.  Words are kept in a table of hashed rows, whose size is a parameter and
does not follow the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.llm.labels import held_out, sum_arrays, training_labels
from coalflow.llm.words import BY_KIND, Words, mix, scan_words
from coalflow.llm.workers import ship_package

ROW_BITS = 15
WIDTH = 32
REACH = 2
FEATURES = 2 * WIDTH + 2


def _rows(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def count_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sums of the neighbours' index vectors for each row of the word table.

    An index vector has a single +1 or -1, at a place drawn from the neighbour's hash and its distance.
    """
    size = WIDTH << ROW_BITS
    total = np.zeros(size)
    for _, words in scan_words(batches, BY_KIND):
        rows, count = _rows(words), len(words.hashes)
        text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        for distance in range(1, REACH + 1):
            if count <= distance:
                continue
            together = text_of[distance:] == text_of[:-distance]
            for near, far, side in ((slice(distance, None), slice(None, -distance), 0), (slice(None, -distance), slice(distance, None), 1)):
                drawn = mix(words.hashes[far][together] + np.uint64(2 * distance + side))
                place = (drawn >> np.uint64(40)).astype(np.int64) % WIDTH
                sign = 1.0 - 2.0 * (drawn & np.uint64(1))
                total += np.bincount(rows[near][together] * WIDTH + place, sign, size)
    return total


def word_table(total: np.ndarray) -> np.ndarray:
    """Unit vectors from context sums; rows without contexts are zero."""
    table = total.reshape(-1, WIDTH)
    table = np.sign(table) * np.sqrt(np.abs(table))  # frequent neighbours would drown the others
    norm = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(norm > 0, norm, 1)).astype(np.float32)


def pool(words: Words, table: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its words' vectors, share of words that are not letters, log length."""
    counts = np.diff(words.bounds)
    out = np.zeros((len(counts), FEATURES), np.float32)
    some = np.flatnonzero(counts)
    if len(some):
        first = words.bounds[:-1][some]
        vectors = table[_rows(words)]
        share = 1 / counts[some, None]
        mean = np.add.reduceat(vectors, first) * share
        square = np.add.reduceat(np.square(vectors, out=vectors), first) * share
        out[some, :WIDTH] = mean
        out[some, WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(square - mean**2, 0))
        out[some, -2] = np.add.reduceat((words.kinds != 1).astype(np.float32), first) * share[:, 0]
        out[some, -1] = np.log1p(counts[some]) / 10
    return out


class Network:
    """One hidden layer and a sigmoid, with its output divided by a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        self.weights = [
            draw.normal(0, np.sqrt(2 / features.shape[1]), (features.shape[1], hidden)), np.zeros(hidden),
            draw.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1),
        ]
        self.temperature = 1.0
        order = draw.permutation(len(labels))
        tuning, training = order[: len(order) // 5], order[len(order) // 5 :]
        self._train(features[training], labels[training], epochs, draw)
        if len(set(labels[tuning].tolist())) == 2:
            self._calibrate(self.logits(features[tuning]), labels[tuning])

    def _forward(self, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(scaled @ self.weights[0] + self.weights[1], 0)
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale)[1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))

    def _train(self, features: np.ndarray, labels: np.ndarray, epochs: int, draw: np.random.Generator) -> None:
        """Adam on the log loss, with a little weight decay."""
        scaled = (features - self.mean) / self.scale
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for epoch in range(epochs):
            rate = 3e-3 * (1 - epoch / epochs) + 1e-4
            order = draw.permutation(len(labels))
            for at in range(0, len(order), 256):
                rows = order[at : at + 256]
                hidden, logits = self._forward(scaled[rows])
                slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
                back = slope[:, None] * self.weights[2] * (hidden > 0)
                slopes = [scaled[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
                step += 1
                for weight, slope, m, v in zip(self.weights, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        """The temperature with the least log loss on rows that were not trained on."""
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, logits / t) - labels * logits / t) for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])


class Scorer:
    """Word vectors and network together: scores for the texts of a batch."""

    def __init__(self, table: np.ndarray, network: Network | None) -> None:
        self.table, self.network = table, network

    def __call__(self, words: Words) -> np.ndarray:
        known = pool(words, self.table)
        return self.network.score(known).astype(np.float64) if self.network else np.full(len(known), 0.5)


def fit_scorer(docs: DataFrame, labels: DataFrame, sample: int) -> Scorer:
    """Word vectors of all documents, and the network fitted on at most ``sample`` labelled ones."""
    ship_package(docs.sparkSession)
    table = word_table(sum_arrays(docs, count_contexts, WIDTH << ROW_BITS))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan_words(batches, BY_KIND):
            rows = [row.tobytes() for row in pool(words, shared.value)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(rows, pa.binary())], names=["doc_id", "label", "features"])

    chosen = F.broadcast(training_labels(labels, "quality", sample))
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
        .select("doc_id", "label", "text").mapInArrow(pooled, "doc_id long, label int, features binary")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    )
    labelled = rows["label"].to_numpy().astype(np.float32)
    if len(np.unique(labelled)) < 2:
        return Scorer(table, None)
    known = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return Scorer(table, Network(known, labelled))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better), ``predicted``.

    Word vectors cover all documents; the network is fitted on at most ``sample`` labelled ones outside the
    test fold.  Only the text enters a score.  A null or empty text has no words and gets the network's score
    for that; repeated rows get equal scores; without labels of both kinds every score is 0.5.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, labels, sample))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan_words(batches, BY_KIND):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scorer.value(words))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, as they are."""
    scorer = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, labels, sample))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan_words(batches, BY_KIND):
            yield part.filter(pa.array(scorer.value(words) >= threshold))

    return docs.mapInArrow(good, docs.schema)
