"""Toxic documents and sentences by multiple-instance learning.

Labels say which documents are toxic, not where.  Every sentence gets a score
from its words and word beginnings, and a document is toxic if any sentence is:
the sentence scores are combined by noisy-or.  Fitting that to document labels
teaches the sentence scores, which then locate the offending sentences.

The model is fitted in one process on at most ``max_documents`` labelled texts;
scoring reads every text in parallel.

Defined cases: a NULL or empty text is scored like one sentence without telling
words; rows without a label aren't learned from; repeated rows get equal scores;
without examples of both classes every score is the share of toxic labels (0.5
without labels).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
_EDGES = re.compile(r"^\W+|\W+$")
_SIGNIFICANT = 4.0  # standard errors between the classes for a feature to be learned
_STEPS = 300


def features(word: str) -> list[str]:
    """A word in lower case without surrounding punctuation, and its first three to six letters."""
    word = _EDGES.sub("", word.lower())
    return [word, *(f"{word[:k]}*" for k in range(3, 7) if len(word) > k)] if word else []


class Model(dict):
    """Remembers the weight of every word it has met."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return value

    def sentences(self, text: str | None) -> np.ndarray:
        """The probability of being toxic of each sentence."""
        sums = [sum(map(self.__getitem__, s.split())) for s in _SENTENCE.findall(text or "") if s] or [0.0]
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -50, 50)))

    def score(self, text: str | None) -> float:
        """The probability that at least one sentence is toxic."""
        return float(-np.expm1(np.log1p(-np.minimum(self.sentences(text), 1 - 1e-12)).sum()))


def fit(texts: list[str | None], toxic: list[int]) -> Model:
    """Learn sentence weights from document labels by gradient descent on the noisy-or likelihood."""
    labels = np.array(toxic, float)
    if not 0 < labels.sum() < len(labels):
        share = min(max(labels.mean() if len(labels) else 0.5, 1e-6), 1 - 1e-6)
        return Model({}, float(np.log(share / (1 - share))))
    known: dict[str, list[str]] = {}

    def of(word: str) -> list[str]:
        if word not in known:
            known[word] = features(word)
        return known[word]

    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels):
        seen[int(label)].update({f for word in set((text or "").split()) for f in of(word)})
    n_1, n_0 = labels.sum(), len(labels) - labels.sum()
    chosen: dict[str, int] = {}
    for name in sorted(seen[0].keys() | seen[1].keys()):
        a, b = seen[1][name], seen[0][name]
        share = (a + b) / (n_0 + n_1)
        error = (share * (1 - share) * (1 / n_1 + 1 / n_0)) ** 0.5
        if a + b >= 3 and error and abs(a / n_1 - b / n_0) > _SIGNIFICANT * error:
            chosen[name] = len(chosen)
    owner, sentence, column = [], [], []
    for document, text in enumerate(texts):
        for part in _SENTENCE.findall(text or "") or [""]:
            found = [chosen[f] for word in part.split() for f in of(word) if f in chosen]
            sentence.extend([len(owner)] * len(found))
            column.extend(found)
            owner.append(document)
    owner, sentence, column = (np.array(x, np.int64) for x in (owner, sentence, column))
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        z = np.bincount(sentence, weights[column], len(owner)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        none = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels)))
        pull = np.where(labels == 1, -none / np.maximum(1 - none, 1e-9), 1.0)
        slope = p * pull[owner]
        gradient = np.append(np.bincount(column, slope[sentence], len(chosen)), slope.sum()) / len(labels)
        gradient[:-1] += 1e-5 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model({name: float(weights[k]) for name, k in chosen.items()}, float(weights[-1]))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 8000) -> Model:
    """Fit to ``labels`` (``doc_id, toxic``), using a repeatable sample of at most ``max_documents``."""
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").toPandas()
    return fit(list(rows["text"]), list(rows["toxic"]))


def score(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``documents`` (``doc_id, text``).

    ``sentences`` locates the offending sentences of documents that reach
    ``threshold``: start and end (exclusive) in characters, and score, for
    sentences that are likelier toxic than not.
    """
    weights, bias = model.weights, model.bias
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(weights, bias)
        for batch in batches:
            scores, located = [], []
            for text in batch.column("text").to_pylist():
                scores.append(own.score(text))
                found = []
                if text and scores[-1] >= threshold:
                    parts = [m.span() for m in _SENTENCE.finditer(text) if m[0]]
                    found = [{"start": a, "end": b, "score": float(p)}
                             for (a, b), p in zip(parts, own.sentences(text)) if p >= 0.5]
                located.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()),
                                              pa.array(located, spans)], names=["doc_id", "score", "sentences"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")
