"""Connected components of a graph given as a table of links.

Links are rewired in rounds until every node points at the smallest node of its
component (the large-star, small-star method).  A round costs a few shuffles of
the links; their number falls or stays, and the number of rounds grows with the
logarithm of the longest path.  Minima are taken by partial aggregation and come
back by a join that adaptive execution can split, so a node that holds a large
share of all links doesn't load one task.  Each round is written to the shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.tables import stored


def _to_minimum(links: DataFrame, keep_self: bool) -> DataFrame:
    """Tie each node's neighbours (``node``, ``other``) to the smallest of them and the node itself.

    With ``keep_self``, only smaller neighbours were given and the node is tied too;
    otherwise only larger neighbours are.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    tied = links.join(lowest, "node")
    if keep_self:
        tied = tied.select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(
            lowest.select("node", F.col("low").alias("other")))
    else:
        tied = tied.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return tied.where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest reachable node) for every node of ``links`` (a, b).

    Links may repeat, run either way, tie a node to itself (ignored) or be absent.
    Rows with a null end are ignored.  A node that is its component's smallest isn't listed.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("other")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 40))).first()
        if now == state or now[0] == 0:
            return links.withColumnRenamed("other", "component")
        state = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = stored(_to_minimum(_to_minimum(both, keep_self=False), keep_self=True), "links")
