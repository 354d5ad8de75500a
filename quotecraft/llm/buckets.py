"""Comparing the members of hash buckets in blocks of bounded size.

Hashing puts likely matches into the same bucket, but one bucket may hold a
large share of all members.  A bucket above the block size is dealt out over
several blocks, and every pair of blocks is compared in a task of its own, so no
pair is lost and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.tables import python_ready

BLOCK = 1024
# Cells of up to this many rows are compared together, a batch at a time.
SMALL = 8


def shared_buckets(members: DataFrame, member: str, block: int = BLOCK) -> DataFrame:
    """Rows of ``members`` (bucket, ``member``, ...) whose bucket others share, with ``cell``.

    Rows with the same ``cell`` are to be compared.  A bucket of n members is
    dealt over g = ceil(n / block) blocks; a row then appears in g cells.  ``own`` is the
    row's block, and ``same`` tells that the cell compares this block with itself.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    g = F.ceil(F.col("size") / block).cast("int")
    dealt = (members.join(sizes, "bucket").withColumn("blocks", g)
             .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (dealt.withColumn("with", other)
            .withColumn("cell", F.xxhash64("bucket", F.least("own", "with"), F.greatest("own", "with")))
            .withColumn("same", F.col("own") == F.col("with")).drop("size", "blocks", "with"))


def link_labels(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest position it reaches."""
    labels = np.arange(len(close))
    while True:
        lowest = np.where(close, labels, len(close)).min(axis=1)
        lowest = np.minimum(lowest, labels)
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def compare_cells(rows: DataFrame, compare: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]],
                  schema: str, linked: Callable[[pd.DataFrame], Callable] | None = None) -> DataFrame:
    """Links found by ``compare`` among the rows of each cell.

    Cells are small and many, so a task reads its partition sorted by cell and
    hands over one run of equal cells after another.  ``compare`` gets the rows of a
    cell and returns the two ends of each link it found.  With ``linked``, the pairs of all small cells
    in a batch are compared at once: it gets the batch and returns a function of two arrays of positions, which
    returns the two ends of those pairs that link.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            cells = batch["cell"].to_numpy()
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            yield from compared(batch, starts[:-1], starts[1:])
            rest = batch.iloc[starts[-1]:]
        if rest is not None:
            yield from compared(rest.reset_index(drop=True), np.array([0]), np.array([len(rest)]))

    def compared(batch: pd.DataFrame, starts: np.ndarray, ends: np.ndarray) -> Iterator[pd.DataFrame]:
        sizes = ends - starts
        several = sizes > (1 if linked is None else SMALL)
        found = []
        if linked is not None and (small := (sizes > 1) & ~several).any():
            cell = np.repeat(np.flatnonzero(small), sizes[small])
            at = np.repeat(starts[small], sizes[small]) + np.arange(len(cell)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
            pairs_of = linked(batch.iloc[at])
            for step in range(1, SMALL):
                one = np.flatnonzero(cell[step:] == cell[:-step])
                found.append(pairs_of(one, one + step))
        found += [compare(batch.iloc[i:j]) for i, j in zip(starts[several], ends[several], strict=True)]
        if found:
            yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]),
                                "b": np.concatenate([f[1] for f in found])})

    return (python_ready(rows).repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(walk, schema))
