"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again into groups of equal size; their
centres stand for the posting lists.  A vector goes to the list of its nearest
centre, and a vector near a border to the neighbouring lists as well.  A query
finds centres by walking an in-memory graph of them, and searches the lists whose
centre isn't much farther than the nearest: the ratio decides, so easy queries read
few lists and hard ones many.

The lists hold every vector.  Long ones are cut into blocks, and so are the queries
that chose a list, so that a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.tables import python_ready, stored
from quotecraft.llm.vectors import usable


@dataclass(frozen=True)
class SearchSettings:
    """``sample`` bounds the vectors that place the centres, and with ``leaf`` the number of lists.

    ``border`` is the distance ratio up to which a vector is entered in further lists, and
    ``copies`` limits how often it is repeated.  The ratio up to which a query searches further
    lists is fitted to find the share ``recall`` of the sample's own nearest neighbours.
    """

    sample: int = 8192
    leaf: int = 64
    border: float = 1.02
    copies: int = 3
    recall: float = 0.97
    links: int = 12
    block: int = 4096
    seed: int = 29


def rows_of(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def balanced_centres(x: np.ndarray, leaf: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of groups of at most ``leaf`` rows, made by halving at the median between two far rows."""
    groups, done = [x], []
    while groups:
        g = groups.pop()
        if len(g) <= leaf:
            done.append(g.mean(axis=0))
            continue
        far = g[((g - g[rng.integers(len(g))]) ** 2).sum(axis=1).argmax()]
        other = g[((g - far) ** 2).sum(axis=1).argmax()]
        order = np.argsort(g @ (far - other), kind="stable")
        groups += [g[order[:len(g) // 2]], g[order[len(g) // 2:]]]
    return np.array(done)


def centre_graph(centres: np.ndarray, links: int, rng: np.random.Generator) -> np.ndarray:
    """Neighbours of each centre: its nearest ones, the next in line (so that all are reached) and random ones."""
    n = len(centres)
    near = ((centres[:, None] - centres[None]) ** 2).sum(axis=2).argsort(axis=1, kind="stable")[:, 1:links + 1]
    return np.concatenate([near, ((np.arange(n) + 1) % n)[:, None], rng.integers(0, n, (n, 3))], axis=1)


def near_centres(x: np.ndarray, centres: np.ndarray, graph: np.ndarray, ratio: float) -> np.ndarray:
    """Distances to the centres within ``ratio`` of the nearest that the walk found; others are infinite.

    All rows walk together.  A row goes on from every centre it has seen within the
    ratio, until it has seen all their neighbours.
    """
    seen = np.full((len(x), len(centres)), np.inf)
    walked = np.zeros(seen.shape, bool)
    seen[:, 0] = np.linalg.norm(x - centres[0], axis=1)
    while True:
        row, at = np.nonzero((seen <= seen.min(axis=1, keepdims=True) * ratio) & ~walked)
        if not len(row):
            return np.where(seen <= seen.min(axis=1, keepdims=True) * ratio, seen, np.inf)
        walked[row, at] = True
        fresh = np.zeros(seen.shape, bool)
        fresh[row[:, None], graph[at]] = True
        row, at = np.nonzero(fresh & np.isinf(seen))
        seen[row, at] = np.sqrt(((x[row] - centres[at]) ** 2).sum(axis=1))


def entries(x: np.ndarray, centres: np.ndarray, graph: np.ndarray, ratio: float, copies: int) -> np.ndarray:
    """Which lists each row belongs to: those within ``ratio``, the nearest ``copies`` of them."""
    found = near_centres(x, centres, graph, ratio)
    if copies < len(centres):
        found[found > np.partition(found, copies - 1, axis=1)[:, copies - 1:copies]] = np.inf
    return np.isfinite(found)


def fitted_reach(x: np.ndarray, centres: np.ndarray, graph: np.ndarray, k: int, s: SearchSettings) -> float:
    """The distance ratio up to which lists must be searched, by comparing with an exact search of the sample."""
    held = np.concatenate([entries(x[i:i + 1024], centres, graph, s.border, s.copies) for i in range(0, len(x), 1024)])
    needed = []
    for i in range(min(len(x), 256)):
        far = ((x - x[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        ratios = np.linalg.norm(centres - x[i], axis=1)
        ratios = ratios / max(ratios.min(), 1e-12)
        needed += [ratios[held[j]].min() for j in np.argsort(far, kind="stable")[:k] if j != i]
    return float(np.quantile(needed, s.recall)) + 1e-9 if needed else 1.0


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest rows of ``x``, ties to smaller ids."""
    rough = (x * x).sum(axis=1) - 2 * queries @ x.T + (queries * queries).sum(axis=1)[:, None]
    rough[query_ids[:, None] == ids] = np.inf
    for q, row in zip(queries, rough, strict=True):
        edge = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
        near = np.flatnonzero((row <= edge + 1e-9 * (1 + (q * q).sum())) & (row < np.inf))
        exact = np.sqrt(((x[near] - q) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))[:k]
        yield ids[near][order], exact[order]


def paired_blocks(asked: DataFrame, lists: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Queries and candidates (vec_id, list, ...) with ``part`` and ``turn``, such that each query meets each
    candidate of its list under one pair of them, in groups of about ``block`` rows at most."""

    def blocks(rows: DataFrame) -> Column:
        # At most twice sample / leaf sizes come to the driver, whatever the number of vectors.
        sizes = dict(rows.groupBy("list").count().collect())
        return F.array(*[F.lit(-(-sizes.get(i, 1) // block)) for i in range(max(sizes, default=0) + 1)])

    def own(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    at = F.col("list")
    parts, turns = (F.coalesce(F.get(blocks(rows), at), F.lit(1)) for rows in (lists, asked))
    return (asked.withColumn("turn", own(turns)).withColumn("part", each(parts)),
            lists.withColumn("part", own(parts)).withColumn("turn", each(turns)))


def search(vectors: DataFrame, is_query: Column, k: int = 10, settings: SearchSettings | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's ``k`` nearest found.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which rows are looked up, all usable
    ones are candidates, and a row isn't its own neighbour.  Unusable vectors (see
    ``vectors.usable``) take no part, nor do those of another length than most.  Repeated
    rows of an id count as one vector, the smallest of its values.
    """
    s = settings or SearchSettings()
    points = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))
    size = points.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    points = stored(points.where(F.size("embedding") == (size["size"] if size else 0)), "search")
    empty = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], empty)
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(s.sample).toPandas()
    rng = np.random.default_rng(s.seed)
    x = rows_of(sample["embedding"])
    centres = balanced_centres(x, s.leaf, rng)
    graph = centre_graph(centres, s.links, rng)
    reach = fitted_reach(x, centres, graph, k, s)

    def assigned(ratio: float, copies: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 1024):
                    part = batch.iloc[i:i + 1024]
                    row, at = np.nonzero(entries(rows_of(part["embedding"]), centres, graph, ratio, copies))
                    yield part.iloc[row].assign(list=at)
        return run

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            x, ids = rows_of(block["embedding"]), block["vec_id"].to_numpy()
            for i in range(0, len(queries), 512):
                q = queries.iloc[i:i + 512]
                near = nearest_in(rows_of(q["embedding"]), q["vec_id"].to_numpy(), x, ids, k)
                found += [pd.DataFrame({"query_id": i, "vec_id": at, "score": far})
                          for i, (at, far) in zip(q["vec_id"], near, strict=True)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    schema = f"vec_id long, embedding {dict(points.dtypes)['embedding']}, list int"
    lists = stored(python_ready(points).mapInPandas(assigned(s.border, s.copies), schema), "search")
    asked, blocks = paired_blocks(points.where(is_query).mapInPandas(assigned(reach, len(centres)), schema), lists, s.block)
    pair = ["list", "part", "turn"]
    found = asked.groupBy(*pair).cogroup(blocks.groupBy(*pair)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
