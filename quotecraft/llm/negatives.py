"""Hard-negative mining with a tree of split points that knows how far its parts are from each other.

Scores are inner products of vectors with whole components.  One more component, chosen
so that all candidates have the same length, turns a range of scores into a range of
distances: candidates for a window of scores lie in a ring around the anchor.

The tree is that of a geometric near-neighbour access tree.  A node has several split points
and hands each vector to the nearest of them.  For each split point it stores the smallest and
largest distance to the vectors of every sibling's part.  By the triangle inequality, a ring
leaves out a part as soon as the distances that one split point allows don't meet that range.
What remains are leaves, which are compared in full: the result is exact.

A bounded sample places the split points; the ranges come from all vectors, and every
vector is in a leaf.  Each search looks into the anchor's own leaf first.  What it finds there
narrows the window, and with it the ring in which other leaves can matter.

Neighbouring leaves lie in one pack.  An anchor goes to a pack once, with the numbers of the leaves
that it asks there, so what is shuffled grows with packs, not with leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.neighbours import paired_blocks, rows_of
from quotecraft.llm.tables import python_ready, stored

_WINDOWS = "array<struct<key:bigint,low:double,high:double>>"


@dataclass(frozen=True)
class NegativeSettings:
    """Each anchor's ``positives`` best rows of its label get ``negatives`` rows of other labels each, whose
    score is between ``low`` and ``high`` percent of the positive's.

    ``leaf`` is the number of vectors aimed at in a leaf, so the tree grows with the table until
    ``sample``, the most vectors that place split points, gives no more leaves.  ``pack``
    leaves are dealt together, and compared in groups of about ``block`` rows.
    """

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    splits: int = 8
    leaf: int = 2048
    block: int = 16_384
    pack: int = 32
    sample: int = 65_536
    seed: int = 37


@dataclass
class SplitTree:
    """Nodes of split points; ``children`` holds node numbers, or -1 - leaf for leaves.

    ``nearest`` and ``farthest`` [node][i, j] are the distances from split point i to the vectors of part j.
    """

    length: float  # squared length that every candidate is brought to
    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    nearest: list[np.ndarray] = field(default_factory=list)
    farthest: list[np.ndarray] = field(default_factory=list)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Candidates with the component that brings them to the common length."""
        return np.column_stack([x, np.sqrt(np.maximum(self.length - (x * x).sum(axis=1), 0))])

    def walk(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node the rows of ``x`` (lifted) that reach it, their distances to its points, and the part they go to."""
        waiting = [(0, np.arange(len(x)))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            far = distances(x[rows], self.points[node])
            part = far.argmin(axis=1)
            yield node, rows, far, part
            waiting += [(child, rows[part == j]) for j, child in enumerate(self.children[node]) if child >= 0 and (part == j).any()]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros(len(x), np.int64)
        for node, rows, _, part in self.walk(x):
            child = np.array(self.children[node])[part]
            found[rows[child < 0]] = -1 - child[child < 0]
        return found

    def reached(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves can hold candidates that score between ``low`` and ``high`` with each anchor in ``x``."""
        size = (x * x).sum(axis=1) + self.length
        slack = 1e-6 * np.sqrt(size)
        outer = np.sqrt(np.maximum(size - 2 * low, 0)) + slack
        inner = np.sqrt(np.maximum(size - 2 * high, 0)) - slack
        x = np.column_stack([x, np.zeros(len(x))])
        met = np.zeros((len(x), max(self.leaves, 1)), bool)
        met[:, 0] = not self.points
        waiting = [(0, np.flatnonzero(low <= high))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            far = distances(x[rows], self.points[node])[:, :, None]
            least = np.maximum(far - outer[rows, None, None], inner[rows, None, None] - far)
            alive = ((least <= self.farthest[node]) & (far + outer[rows, None, None] >= self.nearest[node])).all(axis=1)
            for j, child in enumerate(self.children[node]):
                if child < 0:
                    met[rows[alive[:, j]], -1 - child] = True
                elif alive[:, j].any():
                    waiting.append((child, rows[alive[:, j]]))
        return met


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T, 0))


def planted_tree(sample: np.ndarray, length: float, leaf: float, s: NegativeSettings) -> SplitTree:
    """A tree whose leaves get at most ``leaf`` rows of ``sample``, if these differ."""
    tree, rng = SplitTree(length), np.random.default_rng(s.seed)
    x = tree.lifted(sample)
    waiting = [(None, 0, np.arange(len(x)))]
    while waiting:
        parent, place, rows = waiting.pop()
        # Split points far from each other: each next one is the row farthest from those chosen.
        chosen = [rows[rng.integers(len(rows))]] if len(rows) > leaf else []
        while chosen and len(chosen) < s.splits:
            far = distances(x[rows], x[chosen]).min(axis=1)
            if far.max() <= 1e-3:
                break
            chosen.append(rows[far.argmax()])
        if len(chosen) < 2:
            number, tree.leaves = -1 - tree.leaves, tree.leaves + 1
        else:
            number = len(tree.points)
            tree.points.append(x[chosen])
            tree.children.append([0] * len(chosen))
            part = distances(x[rows], x[chosen]).argmin(axis=1)
            waiting += [(number, j, rows[part == j]) for j in range(len(chosen))]
        if parent is not None:
            tree.children[parent][place] = number
    return tree


def with_ranges(tree: SplitTree, points: DataFrame) -> SplitTree:
    """``tree`` with the ranges of distances over all ``points``; parts without vectors have an empty range."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, _, far, part in tree.walk(tree.lifted(rows_of(batch["point"]))):
                for j in np.unique(part):
                    held = far[part == j]
                    yield pd.DataFrame({"node": node, "part": j, "split": range(held.shape[1]),
                                        "nearest": held.min(axis=0), "farthest": held.max(axis=0)})

    # One row for each pair of split points of a node: a number bounded by the sample.
    ranges = points.mapInPandas(measure, "node int, part int, split int, nearest double, farthest double").groupBy(
        "node", "part", "split").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")).collect()
    tree.nearest = [np.full((len(p), len(p)), np.inf) for p in tree.points]
    tree.farthest = [np.full((len(p), len(p)), -np.inf) for p in tree.points]
    for r in ranges:
        tree.nearest[r["node"]][r["split"], r["part"]] = r["nearest"]
        tree.farthest[r["node"]][r["split"], r["part"]] = r["farthest"]
    return tree


def dealt_to_packs(batches: Iterator[pd.DataFrame], tree: SplitTree, pack: int) -> Iterator[pd.DataFrame]:
    """Each anchor once for every pack in which it asks leaves besides its own, a few anchors at a time."""
    for anchors in (b.iloc[i:i + 256].reset_index(drop=True) for b in batches for i in range(0, len(b), 256)):
        windows = anchors["windows"].explode()
        at = windows.index.to_numpy()
        met = np.zeros((len(anchors), max(tree.leaves, 1)), bool)
        found = tree.reached(rows_of(anchors["point"])[at], np.array([w["low"] for w in windows]), np.array([w["high"] for w in windows]))
        np.logical_or.at(met, at, found)
        met[np.arange(len(anchors)), anchors["leaf"]] = False
        for first in range(0, met.shape[1], pack):
            part = met[:, first:first + pack]
            row = np.flatnonzero(part.any(axis=1))
            if len(row):
                yield anchors.iloc[row].assign(leaves=[first + np.flatnonzero(part[r]) for r in row], list=first // pack)[
                    ["vec_id", "label", "point", "leaves", "list", "windows"]]


def best_in_windows(asked: DataFrame, leaves: DataFrame, tree: SplitTree, k: int, same: bool, s: NegativeSettings) -> DataFrame:
    """anchor_id, key, vec_id and score of the ``k`` best rows in each window of scores of ``asked``.

    ``asked`` has vec_id, label, point, leaf (the own one) and windows.  Rows of the same label are
    looked for, or with ``same`` false those of others; ties go to smaller ids.
    """
    columns = ["vec_id", "label", "point", "leaf", "windows"]
    schema = f"vec_id long, label long, point array<double>, leaves array<int>, list int, windows {_WINDOWS}"
    pack = F.expr(f"cast(leaf div {s.pack} as int)")
    packs = leaves.withColumn("list", pack)

    def compare(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        asker, key, size, found, score = [], [], [], [np.zeros(0, np.int64)], [np.zeros(0)]
        block = block.sort_values("vec_id")
        # Neighbouring anchors ask much the same leaves.
        anchors = anchors.iloc[np.argsort([a[0] for a in anchors["leaves"]], kind="stable")]
        points = rows_of(block["point"]) if len(block) else None
        for i in range(0, len(anchors) if len(block) else 0, 64):
            some = anchors.iloc[i:i + 64]
            held = np.flatnonzero(np.isin(block["leaf"], np.concatenate(some["leaves"].to_list())))
            ids, labels = (block[c].to_numpy()[held] for c in ("vec_id", "label"))
            names, leaf = np.unique(block["leaf"].to_numpy()[held], return_inverse=True)
            # Whole numbers below 2 ** 53, so sums of products are exact.
            scores = rows_of(some["point"]) @ points[held].T
            for row, anchor in zip(scores, some.itertuples(), strict=True):
                low, high = ([w[end] for w in anchor.windows] for end in ("low", "high"))
                fit = np.flatnonzero((row >= min(low)) & (row <= max(high)))
                fit = fit[((labels[fit] == anchor.label) == same) & (ids[fit] != anchor.vec_id) & np.isin(names, anchor.leaves)[leaf[fit]]]
                fit = fit[np.argsort(-row[fit], kind="stable")]
                down = -row[fit]
                first, last = down.searchsorted(np.negative(high)), down.searchsorted(np.negative(low), side="right")
                for w, start, end in zip(anchor.windows, first, np.minimum(last, first + k), strict=True):
                    if start < end:
                        asker.append(anchor.vec_id)
                        key.append(w["key"])
                        size.append(end - start)
                        found.append(ids[fit[start:end]])
                        score.append(-down[start:end])
        return pd.DataFrame({"anchor_id": np.repeat(np.array(asker, np.int64), size), "key": np.repeat(np.array(key, np.int64), size),
                             "vec_id": np.concatenate(found), "score": np.concatenate(score)})

    def searched(anchors: DataFrame) -> DataFrame:
        pair = ["list", "part", "turn"]
        dealt, blocks = paired_blocks(anchors, packs, s.block)
        return stored(dealt.groupBy(*pair).cogroup(blocks.groupBy(*pair)).applyInPandas(
            compare, "anchor_id long, key long, vec_id long, score double"), "negatives")

    asked = stored(asked.select(columns), "anchors")
    own = searched(asked.select("vec_id", "label", "point", F.array("leaf").alias("leaves"), pack.alias("list"), "windows"))
    full = own.groupBy(F.col("anchor_id").alias("vec_id"), "key").agg(F.count("*").alias("n"), F.min("score").alias("worst")).where(f"n >= {k}")
    narrowed = (asked.select(*columns[:-1], F.explode("windows").alias("w")).withColumn("key", F.col("w.key"))
                .join(full, ["vec_id", "key"], "left").groupBy("vec_id").agg(
                    *[F.first(c).alias(c) for c in columns[1:-1]],
                    F.collect_list(F.struct("key", F.greatest("w.low", "worst").alias("low"), "w.high")).alias("windows")))
    found = own.unionByName(searched(python_ready(narrowed).select(columns).mapInPandas(
        lambda batches: dealt_to_packs(batches, tree, s.pack), schema)))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, settings: NegativeSettings | None = None) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding, whose components are taken as they are and should be
    whole numbers.  Rows with a null id, label, vector or component or a non-finite component take no part, nor do
    vectors of another length than most.  Repeated rows of an id count as one, the smallest by
    label and components.  A positive without negatives in its window has no rows.
    """
    s = settings or NegativeSettings()
    sound = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = vectors.where("vec_id is not null and label is not null").where(F.forall("embedding", sound)).groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("point"))).alias("row"),
        F.max(is_anchor).alias("anchor")).select("vec_id", "row.*", "anchor")
    rows = stored(rows, "vectors")
    size = rows.groupBy(F.size("point").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("point") == (size["size"] if size else 0))
    count = size["count"] if size else 0
    length = rows.agg(F.max(F.aggregate("point", F.lit(0.0), lambda a, v: a + v * v))).first()[0] or 0.0
    # About 16 sampled rows for each leaf.
    wanted = min(s.sample, 16 * -(-count // s.leaf))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("point").toPandas()["point"]
    tree = planted_tree(rows_of(sample), length, 16, s) if count > s.leaf else SplitTree(length)
    points = python_ready(rows)
    if tree.points:
        tree = with_ranges(tree, points)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaf_of(tree.lifted(rows_of(batch["point"]))))

    leaves = stored(points.mapInPandas(placed, "vec_id long, label long, point array<double>, anchor boolean, leaf int"), "leaves")
    anchors, leaves = leaves.where("anchor").drop("anchor"), leaves.drop("anchor")
    windows = lambda key, low, high: F.array(F.struct(key.alias("key"), low.alias("low"), high.alias("high"))).cast(_WINDOWS)
    everything = windows(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    positives = stored(best_in_windows(anchors.withColumn("windows", everything), leaves, tree, s.positives, True, s).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")), "positives")
    # Scores are whole, so the window's ends are rounded inwards; below 0 it is empty.
    share = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("key"), F.expr(f"cast(({s.low} * positive_score + 99) div 100 as double)").alias("low"),
        F.expr(f"cast({s.high} * positive_score div 100 as double)").alias("high"))).alias("windows"))
    negatives = best_in_windows(anchors.join(share, "vec_id"), leaves, tree, s.negatives, False, s)
    return negatives.withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id"}).join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").cast("long").alias("negative_score"))
