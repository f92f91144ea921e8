"""Scores texts for quality, learnt from trusted texts and unlabelled ones.

Positive-unlabelled learning: trusted good texts are known, bad ones are not. The
risk of calling unlabelled texts bad, less the share of it that the good ones
among them cause, estimates the risk on bad texts. That share needs the class
prior, which is estimated too. A finite sample can make the difference negative,
which no real risk is; then the step goes the other way instead of rewarding it.

Features are surface statistics of the whole text: how kinds of characters follow
each other, and how often words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import text_slices
from macrospark.llm.words import split_words

#: Trusted and unlabelled texts that training reads at most, each.
TRAINING_TEXTS = 6_000
STEPS, RATE, DECAY = 600, 0.05, 1e-3

#: Kinds of bytes: 0 other marks, 1 lower case, 2 upper case, 3 digits, 4 white space,
#: 5 line ends, 6 sentence marks, 7 letters beyond ASCII.
_KINDS = np.zeros(256, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 7
_KINDS[[9, 11, 12, 13, 32]], _KINDS[10] = 4, 5
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 6


def features(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text; an empty text has zeros but for its length."""
    words = split_words(texts)
    kinds = _KINDS[np.frombuffer(words.data, np.uint8)]
    of = np.repeat(np.arange(len(texts)), np.diff(words.text_starts))
    pairs = np.bincount(of[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=64 * len(texts)).reshape(-1, 64)
    size = np.diff(words.text_starts)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    share = lambda x: x / np.maximum(n_words, 1)
    repeats = np.column_stack([share(np.bincount(owner[1:], again, len(texts))),
                               share(distinct), np.log1p(n_words) - np.log1p(distinct), np.log1p(size)])
    shares = np.sqrt(pairs / size[:, None])
    return np.column_stack([shares, repeats, repeats ** 2])


@dataclass
class Classifier:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(np.clip((x - self.mean) / self.spread, -6, 6) @ self.weights[1:] + self.weights[0])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(gradient, width: int) -> np.ndarray:
    """Adam from zero weights."""
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        g = gradient(w) + DECAY * np.append(0, w[1:])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good texts among unlabelled ones, from scores that tell the
    two samples apart: good texts hold at most P(unlabelled above t) / P(good above t)
    of them for any t, and about that much where bad texts score lower."""
    best = 1.0
    for t in np.quantile(good, np.linspace(0, 0.5, 26)):  # with half of the good texts, the ratio is still sure enough
        best = min(best, (unlabelled >= t).mean() / (good >= t).mean())
    return float(np.clip(best, 0.02, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Classifier:
    """Trains on feature rows; without trusted texts every text scores one half."""
    width = (good if len(good) else unlabelled).shape[-1]
    if not len(good) or not len(unlabelled):
        return Classifier(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    scaled = lambda x: np.column_stack([np.ones(len(x)), np.clip((x - mean) / spread, -6, 6)])
    p, u = scaled(good), scaled(unlabelled)

    # Half of both samples teaches what tells them apart, the other half gives the prior.
    apart = _descend(lambda w: (p[::2].T @ (_sigmoid(p[::2] @ w) - 1)) / len(p[::2])
                     + (u[::2].T @ _sigmoid(u[::2] @ w)) / len(u[::2]), width + 1)
    prior = class_prior(p[1::2] @ apart, u[1::2] @ apart) if min(len(p), len(u)) > 1 else 0.5

    def gradient(w: np.ndarray) -> np.ndarray:
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        as_good = prior * (p.T @ (sp - 1)) / len(p)
        as_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        return as_good + as_bad if risk >= 0 else -as_bad

    return Classifier(mean, spread, _descend(gradient, width + 1), prior)


def _feature_rows(docs: DataFrame, column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(column), pa.array(list(features(texts)), pa.list_(pa.float64()))], [column, "x"])

    return docs.select(column, "text").mapInArrow(run, f"{column} {dict(docs.dtypes)[column]}, x array<double>")


def train(docs: DataFrame, trusted: DataFrame) -> Classifier:
    """Trains on at most ``TRAINING_TEXTS`` documents of ``trusted`` (doc_id) and as
    many of all documents, both chosen by a hash of doc_id."""
    order = F.xxhash64("doc_id")
    chosen = (trusted.select("doc_id").where("doc_id is not null").orderBy(order).limit(TRAINING_TEXTS)
              .withColumn("good", F.lit(1))
              .unionByName(docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id", F.lit(1)))
                           .limit(TRAINING_TEXTS).withColumn("good", F.lit(0))))
    rows = _feature_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "good").toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(len(rows), features([b""]).shape[-1])  # there may be no rows
    # The order of rows depends on tasks; training must not. Mixed, both halves are alike.
    order = np.lexsort(x.T)[np.random.default_rng(3).permutation(len(x))]
    x, good = x[order], rows["good"].to_numpy()[order]
    return fit(x[good == 1], x[good == 0])


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score)`` for every row: from 0 to 1, higher where a text is likelier
    good. Whole texts are read; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(features(texts)))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
