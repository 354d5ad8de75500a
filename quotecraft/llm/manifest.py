"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Each row is a leaf.  The leaves of a source are hashed in runs of 16 neighbours, these
hashes again, and so on until one is left, the source's subroot; the subroots make the
root in the same way.  Whoever holds the root can check a single row by its proof: the
digests beside its path to the root.

Proofs come from pointer jumping.  Every node points at its parent and holds the digests
of its siblings.  A self-join then takes each node on to where its parent points and joins
their segments, so the distance covered doubles with each join until all point at the root.
Leaves jump last, straight from their run, so whole proofs are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.tables import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree of the subroots; trees of sources are numbered from 0.
_TOP = -1
_SEGMENT = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values' lengths and contents, so that no two rows give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 by the columns ``order``, nulls first.

    Rows are sorted by range, so no task holds more than its share.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("place", 33)
    # One row for each task of the sort.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    starts = sizes.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return (ordered.withColumn("task", task).join(F.broadcast(starts), "task")
            .withColumn("place", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("task", "start"))


def hashed_runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The runs of ``nodes`` (tree, at, left, digest and ``carried``), themselves nodes one level up.

    ``left`` counts the nodes of the tree on this level.  A single node is already its tree's
    root: its run has the same digest, and ``joined`` is false.
    """
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried)))
    runs = nodes.groupBy("tree", F.floor(F.col("at") / RUN).alias("up"), "left").agg(members.alias("members"))
    joined = F.col("left") > 1
    return runs.select(
        "tree", F.col("up").alias("at"), F.ceil(F.col("left") / RUN).alias("left"), joined.alias("joined"), "members",
        F.struct("tree", F.lit(level).alias("level"), F.col("up").alias("at")).alias("node"),
        F.when(joined, F.sha2(F.array_join("members.digest", ""), 256)).otherwise(F.col("members")[0]["digest"]).alias("digest"))


def members_of(runs: DataFrame, *kept: str) -> DataFrame:
    """Each member of ``runs`` with columns ``kept`` of the run and its siblings as a ``segment`` of one step."""
    side = lambda start, length: F.array_join(F.slice("members.digest", start, length), "")
    step = F.array(F.struct(side(F.lit(1), F.col("i")).alias("before"), side(F.col("i") + 2, F.lit(RUN)).alias("after")))
    segment = F.when(F.col("joined"), step).otherwise(F.array()).cast(_SEGMENT)
    return runs.select("members", "joined", *kept, F.posexplode("members").alias("i", "member")).select(
        "member", *kept, segment.alias("segment"))


def levels_above(nodes: DataFrame, count: int, *carried: str) -> list[DataFrame]:
    """The runs of ``nodes``, the runs of these, and so on up to the roots; no tree has more than ``count`` nodes."""
    levels = [stored(hashed_runs(nodes, 1, *carried), "manifest")]
    while count > RUN:
        count = -(-count // RUN)
        levels.append(stored(hashed_runs(levels[-1].where("left > 1"), len(levels) + 1, "node"), "manifest"))
    return levels


def paths_to_root(levels: list[DataFrame], top: list[DataFrame]) -> DataFrame:
    """``node`` and ``path``, all siblings from it to the root, for every node above the leaves."""
    hops = [members_of(level, "node").select("member.node", F.col("node").alias("up"), "segment") for level in [*levels[1:], *top]]
    paths, covered = stored(reduce(DataFrame.unionByName, hops), "paths"), 1
    while covered < len(hops):
        # Only nodes so many levels up are pointed at; they are few, so the join needn't move the others.
        ahead = paths.where((F.col("node.level") > covered) | (F.col("node.tree") == _TOP)).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("segment").alias("more"))
        paths = stored(paths.join(ahead, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"),
            F.concat("segment", F.coalesce("more", F.array().cast(_SEGMENT))).alias("segment")), "paths")
        covered *= 2
    return paths.select("node", F.col("segment").alias("path"))


def merkle_manifest(rows: DataFrame, current: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, proof, folded_root and verified for each row of ``rows`` (FIELDS).

    ``proof`` lists, from the leaf up, the digests before and after the path.  ``current`` is the
    text as found now; ``folded_root`` is what it leads to with the proof, and ``verified`` tells
    whether that is the root.  Without ``current``, the text itself is checked.

    Sources come by their bytes, null first, and rows by doc_id, null first; rows of
    one id by their digest, each a leaf of its own.  Nulls, empty texts and texts of any
    length are hashed as they are.  An empty table has no root and gives no rows.
    """
    others, text = [F.col(c) for c in FIELDS[:-1]], F.col("text")
    current = text if current is None else current
    digest = leaf_digest(*others, text)
    leaves = in_order(stored(rows.select("source", "doc_id", digest.alias("digest"), F.when(
        current.eqNullSafe(text), digest).otherwise(leaf_digest(*others, current)).alias("found")), "leaves"),
        "source", "doc_id", "digest", "found")
    # A tree is named by the place of its first leaf, so trees are in the order of their sources.
    trees = stored(leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("left")), "trees")
    largest, count = trees.agg(F.coalesce(F.max("left"), F.lit(0)), F.count("*")).first()
    placed = leaves.join(trees, leaves["source"].eqNullSafe(trees["source"])).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "left", "digest", "doc_id", "found")
    levels = levels_above(placed, largest, "doc_id", "found")
    subroots = in_order(reduce(DataFrame.unionByName, [x.where("left = 1").select("tree", "node", "digest") for x in levels]), "tree")
    top = levels_above(subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("place").alias("at"),
                                       F.lit(count).alias("left"), "digest", "node"), count, "node")
    root = top[-1].select("digest").first()

    runs = levels[0].join(paths_to_root(levels, top), "node").join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    proven = members_of(runs, "subroot", "path").select(
        "member.doc_id", F.col("member.digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
        F.concat("segment", "path").alias("proof"), "member.found")
    folded = F.aggregate("proof", F.col("found"), lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))
    return proven.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root")).drop("found")
