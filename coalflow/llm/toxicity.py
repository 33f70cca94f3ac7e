"""Score toxicity after undoing disguises: leetspeak, spaced-out letters and drawn-out letters.

Disguised words are read as a noisy channel.  Each character may stand for itself or for letters that it
resembles, a run of one letter may stand for one or two, a single separator may part words or the letters of one
word, and a Viterbi search finds the likeliest spelling under a character model counted from the whole corpus.  The restored text is then scored by words and word
beginnings that labelled toxic documents use far more than clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.llm.encoding import slices
from coalflow.llm.labels import held_out, sum_arrays, training_labels
from coalflow.llm.words import BY_KIND, LETTER, Words, text_bytes
from coalflow.llm.workers import ship_package

# Characters that may stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Log cost of a disguised character, of a shortened run, and of a stand-in read as itself.
DISGUISE, SHORTEN, LITERAL = -1.0, -0.5, -12.0
# Log cost of a separator dropped between lone characters, of one dropped between longer parts, and of a stand-in
# that is itself behind the last letter; "!" and rows of three or more often are.
JOIN, JOIN_PARTS, TRAILING = -2.0, -6.0, -6.0
SEPARATORS = " .-_"
# Character classes of the model: 0 for the edge of a word, 1 to 26 for a to z, 27 for any other letter.
CLASSES = 28
_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
_CLASS = np.select([(_LOWER >= 97) & (_LOWER <= 122), _CODES >= 128], [_LOWER - 96, 27], 0)
_IS_LETTER = (_CLASS > 0) & (_CLASS < 27)
_IS_STAND_IN = np.isin(_CODES, [ord(c) for c in LOOKALIKES])
_IS_SEPARATOR = np.isin(_CODES, [ord(c) for c in SEPARATORS])
_GUESS = _CLASS.copy()
for _char, _letters in LOOKALIKES.items():
    _GUESS[ord(_char)] = ord(_letters[0]) - 96
_IS_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
# Letters of a word's beginning that count as features, beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
BUCKET_BITS = 22


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Counts of three neighbouring character classes over whole texts."""
    total = np.zeros(CLASSES**3)
    for batch in batches:
        for part in slices(batch, "text"):
            known = _CLASS[text_bytes(part["text"])[0]]
            if len(known) > 2:
                total += np.bincount((known[:-2] * CLASSES + known[1:-1]) * CLASSES + known[2:], minlength=CLASSES**3)
    return total


class Restorer:
    """Finds disguised words and spells them out."""

    def __init__(self, trigrams: np.ndarray) -> None:
        counts = trigrams.reshape(CLASSES, CLASSES, CLASSES) + 0.1
        model = np.log(counts / counts.sum(2, keepdims=True))
        self.model = model.tolist()
        # By two characters before a separator and two behind it: is one word likelier than two?
        apart = model[:, :, 0, None, None] + model[None, :, 0, :, None] + model[None, None, 0]
        self.joins = model[:, :, :, None] + model[None] + JOIN_PARTS > apart
        self.word = lru_cache(maxsize=200_000)(self._word)

    def _word(self, word: str) -> str:
        """The likeliest spelling of a word, or of several with single separators; marks around them stay."""
        core = word.lower()
        start, end = 0, len(core)
        while start < end and not core[start].isalnum() and core[start] not in LOOKALIKES:
            start += 1
        while end > start and not core[end - 1].isalnum() and core[end - 1] not in LOOKALIKES:
            end -= 1
        inside = [False] * (end + 1)  # a letter stands here or later in the same word
        for at in range(end - 1, start - 1, -1):
            inside[at] = core[at].isalpha() or core[at] != " " and inside[at + 1]
        best = {(0, 0): (0.0, None)}
        at = start
        while at < end:
            char, run = core[at], 1
            while at + run < end and core[at + run] == char:
                run += 1
            itself = 0.0 if char.isalpha() or char in SEPARATORS else LITERAL if inside[at + run] else 0.0 if char == "!" or run > 2 else TRAILING * run
            letters = [(char, itself)] + [(c, DISGUISE) for c in LOOKALIKES.get(char, "")]
            lengths = {run: 0.0} if run < 3 else {1: SHORTEN, 2: SHORTEN}
            parts = core[max(at - 2, start) : at - 1] + core[at + 2 : min(at + 3, end)]
            join = JOIN_PARTS if any(c.isalnum() or c in LOOKALIKES for c in parts) else JOIN
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (one, two), (score, path) in best.items():
                if char in SEPARATORS and run == 1 and ((one, two) not in reached or score + join > reached[one, two][0]):
                    reached[one, two] = score + join, path
                for letter, cost in letters:
                    kind = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                    for length, more in lengths.items():
                        total, a, b = score + cost + more, one, two
                        for _ in range(length):
                            total += self.model[a][b][kind]
                            a, b = b, kind
                        if (a, b) not in reached or total > reached[a, b][0]:
                            reached[a, b] = total, (letter * length, path)
            best = reached
            at += run
        _, path = max(((score + self.model[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])
        parts = []
        while path:
            parts.append(path[0])
            path = path[1]
        return word[:start] + "".join(reversed(parts)) + word[end:]

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts (as bytes, each ending in white space) with their disguised words spelled out.

        Only words in which a disguise may lie are looked at; everything between them is copied.
        """
        pieces, at, grown_at, growth = [], 0, [0], [0]
        for start, end in disguised_spans(data, self.joins):
            found = data[start:end].tobytes().decode()
            if any(c.isalpha() for c in found):
                spelled = self.word(found).encode()
                pieces += [data[at:start].tobytes(), spelled]
                at = end
                grown_at.append(end)
                growth.append(growth[-1] + len(spelled) - (end - start))
        if not pieces:
            return data, offsets
        moved = offsets + np.array(growth)[np.searchsorted(grown_at, offsets, "right") - 1]
        return np.frombuffer(b"".join([*pieces, data[at:].tobytes()]), np.uint8), moved


def disguised_spans(data: np.ndarray, joins: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of words that may be disguised: with a look-alike next to a letter, or before another one and a
    letter; with a letter three times in a row; spelled in three or more lone characters; or in parts that are
    likelier as one word.  Words with such a separator between them share a span."""
    codes = np.concatenate([[32] * 4, data, [32] * 4])
    letter, stand_in, lower = _IS_LETTER[codes], _IS_STAND_IN[codes], _LOWER[codes]

    def near(values: np.ndarray, distance: int) -> np.ndarray:
        """For each byte of ``data``, the value so many bytes later."""
        return values[4 + distance : len(values) - 4 + distance]

    odd = near(stand_in, 0) & (near(letter, -1) | near(letter, 1) | near(stand_in, 1) & near(letter, 2))
    odd |= near(letter, 0) & (near(lower, 0) == near(lower, 1)) & (near(lower, 1) == near(lower, 2))

    sign = letter | stand_in
    between = np.zeros(len(codes), bool)
    between[1:-1] = _IS_SEPARATOR[codes[1:-1]] & sign[:-2] & sign[2:]
    lone = np.zeros(len(codes), bool)
    lone[2:-2] = between[2:-2] & ~sign[:-4] & ~sign[4:]
    linked = near(lone, 0) & (near(lone, -2) | near(lone, 2))
    touching = letter.copy()
    touching[1:-1] |= stand_in[1:-1] & (letter[:-2] | letter[2:])
    kind = np.where(touching, _GUESS[codes], np.where(codes >= 128, 27, 0))
    places = np.flatnonzero(near(between, 0) & near(touching, -1) & near(touching, 1))
    linked[places] |= joins[tuple(near(kind, distance)[places] for distance in (-2, -1, 1, 2))]

    places = np.flatnonzero(odd | linked)
    spaces = np.concatenate([[-1], np.flatnonzero(_IS_SPACE[data] & ~linked), [len(data)]])
    nearest = np.unique(np.searchsorted(spaces, places))
    return np.stack([spaces[nearest - 1] + 1, spaces[nearest]], 1).tolist()


def restored_words(batches: Iterator[pa.RecordBatch], restorer: Restorer) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Words of the column ``text`` after restoring disguised ones."""
    for batch in batches:
        for part in slices(batch, "text"):
            ended = pa.compute.binary_join_element_wise(
                pa.compute.fill_null(part["text"], "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
            yield part, Words(*restorer.restore(*text_bytes(ended)), BY_KIND)


def word_features(words: Words) -> np.ndarray:
    """A row of features per word: hashes of the word and of its beginnings; 0 where the word is shorter."""
    whole = np.where(words.kinds == LETTER, words.hashes, 0)
    return np.stack([whole, *(words.beginnings(length) for length in BEGINNINGS)], 1)


class Lexicon:
    """Features that toxic documents use more than clean ones, with their log odds."""

    def __init__(self, features: np.ndarray, odds: np.ndarray) -> None:
        self.features, self.odds = features, odds.astype(np.float32)
        self.buckets = np.zeros(1 << BUCKET_BITS, bool)
        self.buckets[features >> np.uint64(64 - BUCKET_BITS)] = True

    def evidence(self, words: Words) -> np.ndarray:
        """Per text: total and greatest evidence of its words, number of words with evidence, and length."""
        features = word_features(words)
        per_word = np.zeros(len(features), np.float32)
        row, column = np.nonzero(self.buckets[features >> np.uint64(64 - BUCKET_BITS)] & (features > 0))
        if len(row) and len(self.features):
            found = features[row, column]
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            np.maximum.at(per_word, row, np.where(self.features[place] == found, self.odds[place], 0))
        sums = np.concatenate([[0], np.cumsum(per_word, dtype=np.float64)])
        hits = np.concatenate([[0], np.cumsum(per_word > 0)])
        counts = np.diff(words.bounds)
        greatest = np.zeros(len(counts))
        some = np.flatnonzero(counts)
        if len(some):
            greatest[some] = np.maximum.reduceat(per_word, words.bounds[:-1][some])
        total, hit = (np.diff(x[words.bounds]) for x in (sums, hits))
        return np.stack([np.log1p(total), greatest, np.log1p(hit), np.log1p(counts), hit / np.maximum(counts, 1)], 1)


def build_lexicon(toxic: Iterator[Words], clean: Iterator[Words], least: int = 4, least_odds: float = 2.0) -> Lexicon:
    """Compare how many toxic and clean documents hold each feature; each item is one document."""
    held = [np.unique(word_features(words)) for words in toxic]
    features, counts = np.unique(np.concatenate(held), return_counts=True)
    features, counts = features[(counts >= least) & (features > 0)], counts[(counts >= least) & (features > 0)]
    among_clean, n_clean = np.zeros(len(features)), 0
    for words in clean:
        among_clean += np.isin(features, word_features(words))
        n_clean += 1
    odds = np.log((counts + 0.5) / (len(held) + 1)) - np.log((among_clean + 0.5) / (n_clean + 1))
    return Lexicon(features[odds >= least_odds], odds[odds >= least_odds])


def fit_logistic(features: np.ndarray, labels: np.ndarray, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (the last is the constant), means and scales of a logistic regression, by Newton's method."""
    mean, scale = features.mean(0), features.std(0) + 1e-6
    rows = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (chance * (1 - chance) + 1e-6)[:, None]).T @ rows / len(rows) + decay * np.eye(len(weights))
        weights -= np.linalg.solve(curve, rows.T @ (chance - labels) / len(rows) + decay * weights)
    return weights, mean, scale


def fit_model(docs: DataFrame, labels: DataFrame, restorer: Restorer, sample: int):
    """A lexicon from one half of the labelled sample and a logistic regression on the other half; None
    without documents of both kinds in each half."""
    chosen = F.broadcast(training_labels(labels, "toxic", sample))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    toxic = rows["label"].to_numpy().astype(bool)

    def texts(chosen: np.ndarray) -> Iterator[Words]:
        for row in np.flatnonzero(chosen).tolist():
            text = pa.array([rows["text"][row].as_py()], pa.string())
            yield from (words for _, words in restored_words(iter([pa.RecordBatch.from_pydict({"text": text})]), restorer))

    half = np.arange(len(toxic)) % 2 == 0
    if any(len(set(toxic[part].tolist())) < 2 for part in (half, ~half)):
        return None
    lexicon = build_lexicon(texts(half & toxic), texts(half & ~toxic))
    evidence = np.concatenate([lexicon.evidence(words) for words in texts(~half)])
    return lexicon, fit_logistic(evidence, toxic[~half].astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = 12_000) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic), ``predicted``.

    The character model counts all documents; the lexicon and the regression are fitted on at most ``sample``
    labelled ones outside the test fold.  Only the text enters a score.  A null or empty text has no evidence
    and gets the score of that; repeated rows get equal scores; without labels of both kinds every score is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    restorer_counts = sum_arrays(docs, count_trigrams, CLASSES**3)
    model = spark.sparkContext.broadcast((restorer_counts, fit_model(docs, labels, Restorer(restorer_counts), sample)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, fitted = model.value
        for part, words in restored_words(batches, Restorer(counts)):
            if fitted is None:
                scores = np.zeros(part.num_rows)
            else:
                lexicon, (weights, mean, scale) = fitted
                logits = (lexicon.evidence(words) - mean) / scale @ weights[:-1] + weights[-1]
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
