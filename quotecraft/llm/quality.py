"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse index vector.  A word's own vector is the sum of the
index vectors of its neighbours over all documents, which partial sums over the
corpus give in one pass, without a training loop.  A document is the mean and the
spread of its words' vectors, and a two-layer network tells good from poor ones.
Its outputs are divided by a temperature, fitted on rows it didn't learn from, so
that they can be read as probabilities.

Words fall into a fixed number of slots by hash, so the table of vectors has the
same few megabytes whatever the corpus.  Signs count as words of their own, and
capitals are kept: both say much about quality.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.tables import python_ready

_TOKENS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
_OFFSETS = (1, 2)


@dataclass(frozen=True)
class QualitySettings:
    """``max_rows`` bounds the labelled rows that are learned from; word vectors use all texts."""

    slots: int = 1 << 15
    size: int = 32
    marks: int = 4
    hidden: int = 32
    epochs: int = 60
    max_rows: int = 16_000
    seed: int = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by slot, the network's layers, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def word_slots(text: str | None, slots: int) -> np.ndarray:
    found = _TOKENS.findall((text or "").encode("utf-8", "replace"))
    return np.fromiter(map(crc32, found), np.int64, len(found)) % slots


def word_vectors(texts: DataFrame, s: QualitySettings) -> np.ndarray:
    """Random-indexing vectors of all slots from every row of ``texts`` (text), at unit length."""
    places = np.random.default_rng(s.seed).integers(0, 2 * s.size, (s.slots, s.marks))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(s.slots * s.size)
        for batch in batches:
            for text in batch["text"]:
                at = word_slots(text, s.slots)
                for k in _OFFSETS:
                    for word, near in ((at[k:], at[:-k]), (at[:-k], at[k:])):
                        mark = places[near]
                        np.add.at(total, (word[:, None] * s.size + mark // 2).ravel(), (mark % 2 * 2.0 - 1).ravel())
        total = total.reshape(s.slots, s.size)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[used].astype(np.float32), columns=names).assign(slot=used)

    names = [f"d{i}" for i in range(s.size)]
    partial = python_ready(texts).select("text").mapInPandas(neighbours, ", ".join([*(f"{n} float" for n in names), "slot int"]))
    summed = partial.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((s.slots, s.size), np.float32)
    table[summed["slot"].to_numpy(int)] = summed[names].to_numpy(np.float32)
    used = table.any(axis=1)
    if used.any():
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
        table[used] -= table[used].mean(axis=0)
    return table


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a whole text's word vectors, and its length on a log scale."""
    counts = np.bincount(word_slots(text, len(vectors)), minlength=1)
    at = np.flatnonzero(counts)
    n = max(1, counts.sum())
    rows, share = vectors[at], (counts[at] / n)[:, None]
    mean = (rows * share).sum(axis=0)
    spread = np.sqrt(np.maximum((rows * rows * share).sum(axis=0) - mean * mean, 0))
    return np.concatenate([mean, spread, [np.log(n), np.log1p(len(at))]])


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_network(x: np.ndarray, y: np.ndarray, s: QualitySettings) -> tuple[np.ndarray, ...]:
    """Two layers trained by Adam on the logistic loss."""
    rng = np.random.default_rng(s.seed)
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], s.hidden)), np.zeros(s.hidden),
              rng.normal(0, np.sqrt(1 / s.hidden), s.hidden), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(s.epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            step += 1
            at = order[i:i + 64]
            hidden, out = _forward(x[at], tuple(layers))
            error = (_sigmoid(out) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = (x[at].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()]))
            for p, g, (m, v) in zip(layers, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_temperature(out: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the outputs with the least logistic loss; 1 without rows."""
    if not len(y):
        return 1.0
    tried = np.geomspace(0.25, 16, 61)
    loss = [np.logaddexp(0, np.where(y > 0, -out, out) / t).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train_quality(texts: DataFrame, examples: DataFrame, settings: QualitySettings | None = None) -> QualityModel:
    """Word vectors from all ``texts`` (text), the network from ``examples`` (key, text, label 0/1).

    A fifth of the examples, chosen by key, fits the temperature only.  Without
    examples every score is one half.
    """
    s = settings or QualitySettings()
    vectors = word_vectors(texts, s)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "label": b["label"], "x": [pooled(t, vectors) for t in b["text"]]})

    rows = (python_ready(examples).where(F.col("label").isNotNull())
            .select("key", F.col("label").cast("double").alias("label"), "text")
            .mapInPandas(pool, "key long, label double, x array<double>").toPandas())
    if rows.empty:
        width = 2 * s.size + 2
        return QualityModel(vectors, np.zeros(width), np.ones(width),
                            (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 1.0)
    place = np.array([crc32(str(k).encode(), s.seed) for k in rows["key"]])
    order = np.argsort(place, kind="stable")
    x, y, place = np.stack(rows["x"].to_list())[order], rows["label"].to_numpy()[order], place[order]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / scale
    aside = place % 5 == 0
    layers = fit_network(x[~aside], y[~aside], s)
    return QualityModel(vectors, centre, scale, layers, fit_temperature(_forward(x[aside], layers)[1], y[aside]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a whole text is of good quality; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        x = (np.stack([pooled(t, model.vectors) for t in texts]) - model.centre) / model.scale
        return pd.Series(_sigmoid(_forward(x, model.layers)[1] / model.temperature))

    return score(text)
