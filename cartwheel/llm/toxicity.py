"""Score texts for toxicity with a chain of linear classifiers.

The chain predicts one category after the other.  Each classifier sees the text and the
probabilities of all categories before its own, so that what is known of one informs the next.  For
training, these probabilities come from models that have not seen the text (out-of-fold), as they
would for new texts; otherwise later classifiers would trust them too much.

A text's features are which words it has, and which beginnings of words, of those that mark the
category in the training sample, and a few measures of style.  Whole texts count, and a single word
weighs the same in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import mix, word_hashes

#: Labelled documents to learn from, at most; chosen by their ids' hashes.
TRAINING_ROWS = 5_000

FOLDS = 4
BEGINNING_BYTES = 5
STYLE_MEASURES = 5

#: How clearly a word must mark a category: log-likelihood ratio of its counts with and without it.
LEAST_EVIDENCE = 15.0

PENALTY = 0.1
FIT_STEPS = 300
TEXTS_AT_A_TIME = 400


@dataclass
class Link:
    """One classifier of the chain; ``words`` is sorted, ``weights`` belongs to it."""

    words: np.ndarray
    weights: np.ndarray
    measure_weights: np.ndarray
    bias: float
    threshold: float

    def probabilities(self, texts: Features, measures: np.ndarray) -> np.ndarray:
        owner, column = texts.present(self.words)
        score = np.bincount(owner, weights=self.weights[column], minlength=len(measures))
        return _logistic(score + measures @ self.measure_weights + self.bias)


@dataclass
class Features:
    """The distinct hashed words and beginnings of texts, one text after the other, and their style."""

    owner: np.ndarray
    words: np.ndarray
    style: np.ndarray

    def present(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which text has which entry of the sorted ``vocabulary``."""
        if not len(vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)
        known = vocabulary[at] == self.words
        return self.owner[known], at[known]

    def some(self, rows: np.ndarray) -> Features:
        """The features of the texts where ``rows`` is true, numbered anew."""
        kept = rows[self.owner]
        return Features((np.cumsum(rows) - 1)[self.owner[kept]], self.words[kept], self.style[rows])


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str],
              training_rows: int = TRAINING_ROWS) -> list[Link]:
    """Learn a classifier for each of ``categories``, columns of ``labels`` (doc_id, 0 or 1 each).

    Rows without a text, an id or any of the labels are not used.  At most ``training_rows`` are.
    A category without examples of both kinds is never predicted.
    """
    sample = (labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("int") for c in categories))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    names = ", ".join(f"`{c}` int" for c in categories)
    # The sample's size is bounded by training_rows, so it can go to every task and to the driver.
    rows = (texts.join(F.broadcast(sample), "doc_id").mapInArrow(
        _featurizer(categories), f"doc_id long, {names}, words array<long>, style array<double>")
        .toArrow().sort_by("doc_id"))
    words = rows["words"].combine_chunks()
    counts = np.diff(words.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
    features = Features(np.repeat(np.arange(len(rows), dtype=np.int32), counts),
                        words.flatten().to_numpy().view(np.uint64),
                        np.array(rows["style"].to_pylist()).reshape(len(rows), STYLE_MEASURES))
    fold = (mix(rows["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(FOLDS)).astype(int)
    chain, measures = [], features.style
    for category in categories:
        truth = rows[category].to_numpy() > 0
        unseen = np.zeros(len(truth))
        for number in range(FOLDS):
            out = fold == number
            link = fit_link(features.some(~out), measures[~out], truth[~out])
            unseen[out] = link.probabilities(features.some(out), measures[out])
        link = fit_link(features, measures, truth)
        link.threshold = best_threshold(unseen, truth)
        chain.append(link)
        measures = np.column_stack([measures, unseen])
    return chain


def fit_link(features: Features, measures: np.ndarray, truth: np.ndarray) -> Link:
    """Penalised logistic regression on the words that mark the category and on ``measures``."""
    share = truth.mean() if len(truth) else 0.0
    if share in (0.0, 1.0):
        return Link(np.zeros(0, np.uint64), np.zeros(0), np.zeros(measures.shape[1]),
                    30.0 if share else -30.0, 0.5)
    words, place = np.unique(features.words, return_inverse=True)
    with_word = np.bincount(place, minlength=len(words)).astype(float)
    marked = np.bincount(place, weights=truth[features.owner], minlength=len(words))
    expected = with_word * share
    evidence = 2 * (marked * np.log(np.maximum(marked, 1e-9) / expected) + (with_word - marked)
                    * np.log(np.maximum(with_word - marked, 1e-9) / (with_word - expected)))
    words = words[(marked > expected) & (evidence > LEAST_EVIDENCE)]
    owner, column = features.present(words)
    center, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    scaled = (measures - center) / spread

    def scores(weights: np.ndarray) -> np.ndarray:
        return (np.bincount(owner, weights=weights[column], minlength=len(truth))
                + scaled @ weights[len(words):-1] + weights[-1])

    def gathered(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(column, weights=values[owner], minlength=len(words)),
                               values @ scaled, [values.sum()]])

    direction = np.ones(len(words) + measures.shape[1] + 1)
    for _ in range(20):  # the largest curvature, which bounds the step
        direction = gathered(scores(direction))
        size = np.linalg.norm(direction)
        direction /= size
    weights = previous = np.zeros(len(direction))
    penalty = np.append(np.full(len(direction) - 1, PENALTY), 0.0)
    for step in range(FIT_STEPS):  # accelerated gradient descent
        ahead = weights + step / (step + 3) * (weights - previous)
        slope = gathered(_logistic(scores(ahead)) - truth) + penalty * ahead
        previous, weights = weights, ahead - slope / (0.3 * size + PENALTY)
    of_measures = weights[len(words):-1] / spread
    return Link(words, weights[:len(words)], of_measures, float(weights[-1] - center @ of_measures), 0.5)


def best_threshold(probabilities: np.ndarray, truth: np.ndarray) -> float:
    """The cut with the best F1 score; amid the gap between the two texts that it parts."""
    if not truth.any():
        return 2.0  # never reached
    order = np.argsort(-probabilities, kind="stable")
    ranked = probabilities[order]
    hits = np.cumsum(truth[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + truth.sum())
    score[:-1][ranked[:-1] == ranked[1:]] = 0  # equal probabilities can't be parted
    best = int(np.argmax(score))
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0.0)) / 2)


def score_documents(documents: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """``documents`` with, for each category, its probability and whether it is reached.

    The new columns are ``<category>_probability`` (double) and ``is_<category>`` (boolean); they
    replace any of that name.  A null text is scored like an empty one.
    """
    kinds = {f"{c}_probability": "double" for c in categories} | {f"is_{c}": "boolean" for c in categories}
    rest = documents.drop(*kinds)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema),
                        *(f"`{name}` {kind}" for name, kind in kinds.items())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)
                features = text_features(some["text"].to_pylist())
                measures, found = features.style, []
                for link in chain:
                    found.append(link.probabilities(features, measures))
                    measures = np.column_stack([measures, found[-1]])
                reached = [p >= link.threshold for p, link in zip(found, chain)]
                yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, found + reached)],
                                                 names=[*some.schema.names, *kinds])
    return rest.mapInArrow(score, fields)


def text_features(texts: list[str | None]) -> Features:
    """Features of a few texts."""
    words, counts = word_hashes(texts)
    beginnings, _ = word_hashes(texts, BEGINNING_BYTES)
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = np.concatenate([owner, owner]), np.concatenate([words, mix(beginnings + np.uint64(1))])
    order = np.lexsort(pairs[::-1])
    owner, words = pairs[0][order], pairs[1][order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])
    owner, words = owner[new], words[new]
    style = np.array([_style(text or "") for text in texts]).reshape(len(texts), 4)
    distinct = np.bincount(owner, minlength=len(texts)) / np.maximum(2 * counts, 1)
    return Features(owner, words, np.column_stack([style, distinct]))


def _style(text: str) -> tuple[float, float, float, float]:
    """Shares of marks, capitals and spaces in the text, and the order of its length."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=4) / max(len(raw), 1)
    return kinds[1], kinds[2], kinds[3], np.log1p(len(raw))


_KINDS = np.array([3 if chr(b).isspace() else 2 if chr(b).isupper() else 0 if chr(b).isalnum() else 1
                   for b in range(128)] + [0] * 128)


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _featurizer(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)
                features = text_features(some["text"].to_pylist())
                ends = np.searchsorted(features.owner, np.arange(some.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *(some[c] for c in categories),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(features.words.view(np.int64))),
                     pa.array(list(features.style), pa.list_(pa.float64()))],
                    names=["doc_id", *categories, "words", "style"])
    return run
