"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained online with the FTRL-proximal
update: every coordinate has its own learning rate, and the L1 term keeps most
weights at exactly zero, so the model is a short list of (slot, weight) pairs
that travels to every task.

Texts are lower-cased and cut at white space and ASCII punctuation.  A feature
is present or absent, however often it occurs, so repeated rows or a very long
text don't outweigh others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.tables import python_ready

_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_STEM_BYTES = (4, 6)
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_rows`` bounds the labelled rows that are learned from; they are chosen by hash."""

    slots: int = 1 << 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    passes: int = 4
    max_rows: int = 16_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by slot, and the intercept."""

    slots: int
    indices: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        dense = np.zeros(self.slots, np.float32)
        dense[self.indices] = self.weights
        return dense


def text_features(text: str | None, slots: int) -> np.ndarray:
    """Slots of the words, their stems, word pairs and pairs with one word left out.

    Stems (a word's first bytes) tie inflected and compound forms together, which
    matters for languages with few labelled rows.  Repeats are included.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    stems = np.fromiter((crc32(w[:n], n) for n in _STEM_BYTES for w in words if len(w) > n), np.uint64)
    grams = np.concatenate([
        h * np.uint64(0x9E3779B97F4A7C15),
        stems * np.uint64(0xFF51AFD7ED558CCD),
        h[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[1:] * np.uint64(0x165667B19E3779F9),
        h[:-2] * np.uint64(0xD6E8FEB86659FD93) + h[2:] * np.uint64(0xA0761D6478BD642F),
    ])
    return ((grams >> np.uint64(32)) % np.uint64(slots)).astype(np.int32)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, s: ToxicitySettings) -> tuple[np.ndarray, float]:
    """Dense weights and intercept after ``passes`` rounds over the rows, in the order given.

    The intercept starts at the smoothed log-odds of the labels, so that with
    few rows or one class only the model leans to the more frequent answer, and
    without any rows to "not toxic".
    """
    z, n = np.zeros(s.slots), np.zeros(s.slots)
    share = (labels.sum() + 0.1) / (len(labels) + 1.0)
    bias, bias_n = float(np.log(share / (1 - share))), 1.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        active = np.sign(zi) * np.maximum(np.abs(zi) - s.l1, 0.0)
        return -active / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.passes):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            squared = gradient * gradient
            rate = (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / s.alpha
            z[at] += gradient - rate * w
            n[at] += squared
            bias_n += squared
            bias -= 0.1 * gradient / np.sqrt(bias_n)
    return weights(slice(None)), bias


def train_toxicity(examples: DataFrame, settings: ToxicitySettings | None = None) -> ToxicityModel:
    """Learn from ``examples`` (key, text, label 0/1); rows with a null label are left out.

    Features are computed where the texts lie; only the bounded sample's slots
    meet in the one task that runs the sequential update.
    """
    s = settings or ToxicitySettings()

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "label": b["label"],
                                "slots": [np.unique(text_features(t, s.slots)) for t in b["text"]]})

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort([crc32(str(k).encode()) for k in sample["key"]], kind="stable")
        rows = [sample["slots"].iloc[i] for i in order]
        w, bias = fit_ftrl(rows, sample["label"].to_numpy(float)[order], s)
        kept = np.flatnonzero(w)
        return pd.DataFrame({"slot": np.append(kept, -1), "weight": np.append(w[kept], bias)})

    sample = (python_ready(examples).where(F.col("label").isNotNull())
              .select("key", F.col("label").cast("double").alias("label"), "text")
              .mapInPandas(featurise, "key long, label double, slots array<int>"))
    learned = sample.groupBy().applyInPandas(fit, "slot long, weight double").toPandas()
    if learned.empty:
        w, bias = fit_ftrl([], np.zeros(0), s)
        return ToxicityModel(s.slots, np.zeros(0, np.int64), np.zeros(0, np.float32), bias)
    model = learned[learned["slot"] >= 0]
    return ToxicityModel(s.slots, model["slot"].to_numpy(np.int64),
                         model["weight"].to_numpy(np.float32),
                         float(learned.loc[learned["slot"] < 0, "weight"].iloc[0]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null and empty texts get the intercept's."""
    dense: list[np.ndarray] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not dense:
            dense.append(model.table())
        table = dense[0]

        def margin(text: str | None) -> float:
            at = text_features(text, model.slots)
            return table[np.unique(at[table[at] != 0])].sum(dtype=np.float64) + model.intercept

        return 1.0 / (1.0 + np.exp(-texts.map(margin, na_action=None).astype(float).clip(-35, 35)))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """(key, text, label) of at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    The choice is made on ids alone.  They are broadcast, at most ``max_rows`` longs, so
    that texts which weren't chosen aren't moved.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").alias("key"), "text", "label"))
