"""Near-duplicate vectors by lattice hashing.

In each of several tables, vectors are projected to a few groups of eight dimensions, shifted, and each
group is decoded to the nearest point of the E8 lattice, whose cells are rounder than cubes and so
part fewer close neighbours.  The points together name a cell.  Each vector is also entered in the
cells that it nearly fell into.  Vectors that share a cell are compared by their cosine.

Cells get narrower as the table grows, so that a vector meets about as many strangers in a large table as
in a small one.  Close pairs then need more tables to meet; how many follows from the width.

Equal vectors are compared as one.  Links of a pair are counted once, whatever number of tables found it:
members of a component are compared once more, in blocks, after the components are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.buckets import compare_cells, link_labels, shared_buckets
from quotecraft.llm.components import connected_components
from quotecraft.llm.tables import python_ready, stored


# Variance, in each dimension, of the difference of two vectors in one cell or a probed one; measured.
CELL_SPREAD = 0.25


@dataclass(frozen=True)
class LatticeSettings:
    """``width`` is the size of a cell for tables of up to ``wide_until`` vectors; ``recall`` is the share of
    pairs at exactly the threshold that must meet."""

    cosine: float = 0.9
    recall: float = 0.998
    points: int = 3
    probes: int = 10
    width: float = 2.5
    wide_until: int = 20_000
    narrowest: float = 1.5
    seed: int = 23

    def width_for(self, vectors: int) -> float:
        """The width at which a vector of a larger table still meets about as many strangers.

        Strangers lie the root of 2 apart.  Taking distances and cells as normal, they share a cell with a
        chance of (2 / width² + CELL_SPREAD) to the power of minus half the dimensions; a fifth is added
        for the tables that narrower cells take.  From ``narrowest`` on, more tables would cost more than strangers do.
        """
        growth = max(1.0, vectors / self.wide_until) ** (1.2 / (4 * self.points))
        return max(self.narrowest, (2 / ((2 / self.width**2 + CELL_SPREAD) * growth - CELL_SPREAD)) ** 0.5)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to the cells around it."""
    whole = np.zeros((112, 8))
    places = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((-1, 1), repeat=2)]
    for row, (i, j, a, b) in zip(whole, places, strict=True):
        row[i], row[j] = a, b
    halves = [signs for signs in product((-0.5, 0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.concatenate([whole, np.array(halves)])


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for each row of ``x``: of all-integer and all-half points with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.round(y)
        rest = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _cells(groups: list[np.ndarray], probes: int, seed: int) -> np.ndarray:
    """Hashes of the cell that the projected rows fall into and of the ``probes`` cells they are nearest to."""
    around = e8_neighbours()
    mixer = np.random.default_rng(seed).integers(1, 1 << 62, (len(groups), 8)).astype(np.uint64) | np.uint64(1)
    hashed = lambda points, mix: ((2 * points).astype(np.int64).astype(np.uint64) * mix).sum(axis=1)
    home, gains, steps = np.uint64(0), [], []
    for x, mix in zip(groups, mixer, strict=True):
        near = nearest_e8(x)
        home = home + hashed(near, mix)
        gains.append((x - near) @ around.T)
        steps.append(hashed(around, mix))
    best = np.argpartition(-np.concatenate(gains, axis=1), probes, axis=1)[:, :probes]
    key = np.concatenate([home[:, None], home[:, None] + np.concatenate(steps)[best]], axis=1)
    return (key ^ (key >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def tables_needed(s: LatticeSettings, width: float, pairs: int = 4000) -> int:
    """Tables in which pairs at the threshold meet at least once with a chance of ``s.recall``.

    A random projection turns the distance of a pair into normal deviates whatever the
    vectors are, so made-up pairs tell how often one table brings a pair together.
    """
    rng = np.random.default_rng(s.seed)
    one = [rng.uniform(0, 2, (pairs, 8)) for _ in range(s.points)]
    other = [x + rng.normal(size=x.shape) * np.sqrt(2 - 2 * s.cosine) / width for x in one]
    a, b = (_cells(x, s.probes, s.seed) for x in (one, other))
    met = min((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean(), 0.999)
    return int(np.ceil(np.log(1 - s.recall) / np.log(1 - max(met, 1 / pairs))))


def lattice_cells(unit: np.ndarray, s: LatticeSettings, width: float, tables: int) -> np.ndarray:
    """Hashes of the cells of each unit vector: (rows, tables * (1 + probes))."""
    rng, cells = np.random.default_rng(s.seed), []
    for table in range(tables):
        groups = [unit @ rng.normal(size=(unit.shape[1], 8)) / width + rng.uniform(0, 2, 8) for _ in range(s.points)]
        cells.append(_cells(groups, s.probes, s.seed + table))
    return np.concatenate(cells, axis=1).view(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite component, not all zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_groups(vectors: DataFrame, settings: LatticeSettings | None = None) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors link at a cosine of ``settings.cosine`` or more.  Unusable vectors (see ``usable``)
    link with nothing; so do vectors of a length that no other has.  Repeated rows of an id
    count as one vector, the smallest of its values, and get the same result.
    """
    s = settings or LatticeSettings()
    given = stored(vectors.where(usable(F.col("embedding"))).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")), "vectors")
    points = stored(given.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    width = s.width_for(points.count())
    tables = tables_needed(s, width)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                found = lattice_cells(unit_rows(rows["embedding"]), s, width, tables)
                yield pd.DataFrame({"vec_id": np.repeat(rows["vec_id"].to_numpy(), found.shape[1]),
                                    "bucket": (found + size).ravel()})

    def close(cell: pd.DataFrame) -> np.ndarray:
        lengths = cell["embedding"].map(len)
        if lengths.nunique() > 1:  # different lengths met by a chance hash
            near = np.zeros((len(cell), len(cell)), bool)
            for size in lengths.unique():
                at = np.flatnonzero(lengths == size)
                near[np.ix_(at, at)] = close(cell.iloc[at])
            return near
        x = unit_rows(cell["embedding"])
        return x @ x.T >= s.cosine

    def compare(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        cell = cell.sort_values("vec_id")
        low, ids = link_labels(close(cell)), cell["vec_id"].to_numpy()
        tied = low != np.arange(len(cell))
        return ids[tied], ids[low[tied]]

    def linked(batch: pd.DataFrame):
        ids, vectors = batch["vec_id"].to_numpy(), batch["embedding"]
        lengths = vectors.map(len).to_numpy()
        unit = np.zeros((len(batch), lengths.max()))
        for size in np.unique(lengths):
            unit[lengths == size, :size] = unit_rows(vectors[lengths == size])

        def pairs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            near = (lengths[i] == lengths[j]) & (np.einsum("ij,ij->i", unit[i], unit[j]) >= s.cosine)
            return ids[i[near]], ids[j[near]]

        return pairs

    def count(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        near, own = close(cell), cell["own"].to_numpy()
        near &= (own[:, None] != own[None, :]) | cell["same"].to_numpy()[:, None]
        np.fill_diagonal(near, False)
        return cell["vec_id"].to_numpy(), near @ cell["copies"].to_numpy()

    members = python_ready(points.select("vec_id", "embedding")).mapInPandas(cells, "vec_id long, bucket long")
    shared = shared_buckets(members, "vec_id").select("vec_id", "cell").distinct().join(points, "vec_id")
    roots = stored(connected_components(compare_cells(shared, compare, "a long, b long", linked)), "vectors")
    inside = roots.select(F.col("node").alias("vec_id"), F.col("component").alias("bucket"))
    inside = inside.unionByName(inside.select(F.col("bucket").alias("vec_id"), "bucket").distinct())
    blocks = shared_buckets(inside, "vec_id").join(points, "vec_id")
    links = compare_cells(blocks, count, "a long, b long").groupBy(F.col("a").alias("vec_id")).agg(F.sum("b").alias("n_links"))
    first = given.join(points.withColumnRenamed("vec_id", "first"), "embedding").select("vec_id", "first", "copies")
    return (vectors.select("vec_id").join(first, "vec_id", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
            .join(links.withColumnRenamed("vec_id", "first"), "first", "left")
            .select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
                    F.coalesce("component", "first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
