"""Cycles in the bill of materials.

Links that can't lie on a cycle go first.  What is left is split into strongly connected
components: every node takes the lowest name that reaches it along the links, and the
nodes of that colour from which its bearer can be reached are the bearer's component.
Shortest cycles are then searched within each component alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.session import frozen


def node_links(bom: DataFrame) -> DataFrame:
    """Distinct links ``a`` to ``b`` between nodes (part_number, revision) that are fully known."""
    node = lambda side: F.struct(F.col(f"{side}_part").alias("part_number"), F.col(f"{side}_revision").alias("revision"))
    return bom.where("parent_revision is not null and component_revision is not null").select(
        node("parent").alias("a"), node("component").alias("b")).distinct()


def without_ends(links: DataFrame) -> DataFrame:
    """``links`` left after repeatedly removing those from a node nothing points at or to one that points nowhere.

    All links on cycles stay; without cycles nothing does, after as many rounds as the structure is deep.
    """
    links = frozen(links)
    size, before = links.count(), None
    while size and size != before:
        links = frozen(links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                       .join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi"))
        size, before = links.count(), size
    return links


def _coloured(links: DataFrame) -> DataFrame:
    """``node`` and ``colour``, the lowest node from which it can be reached (itself included)."""
    colours = frozen(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("colour", F.col("node")))
    while True:
        offered = links.join(colours.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("offered"))
        colours = frozen(colours.join(offered, "node", "left").select(
            "node", F.least("colour", "offered").alias("colour"), (F.col("offered") < F.col("colour")).alias("changed")))
        if colours.where("changed").isEmpty():
            return colours.select("node", "colour")
        colours = colours.select("node", "colour")


def strong_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for every node that lies on a cycle of ``links``."""
    parts, left = [], without_ends(links)
    while not left.isEmpty():
        colours = _coloured(left)
        inside = frozen(left.join(colours.withColumnRenamed("node", "a"), "a")
                        .join(colours.select(F.col("node").alias("b"), F.col("colour").alias("other")), "b")
                        .where("colour = other").select("a", "b", "colour"))
        found = [colours.where("node = colour")]
        while not found[-1].isEmpty():
            back = inside.join(found[-1].withColumnRenamed("node", "b"), ["b", "colour"]).select(F.col("a").alias("node"), "colour").distinct()
            found.append(frozen(back.join(reduce(DataFrame.unionByName, found), ["node", "colour"], "left_anti")))
        whole = frozen(reduce(DataFrame.unionByName, found))
        parts.append(whole)
        left = without_ends(left.join(whole.select(F.col("node").alias("a")), "a", "left_anti")
                            .join(whole.select(F.col("node").alias("b")), "b", "left_anti"))
    if not parts:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    every = reduce(DataFrame.unionByName, parts).withColumnRenamed("colour", "component")
    # A node between two cycles is a component of its own, but without a link inside.
    tied = links.join(every.withColumnRenamed("node", "a"), "a").join(
        every.select(F.col("node").alias("b"), F.col("component").alias("other")), "b").where("component = other")
    return tied.select(F.col("a").alias("node"), "component").distinct()


def cycle_nodes(bom: DataFrame) -> DataFrame:
    """Nodes on a directed cycle, with the length of the shortest cycle through each.

    Searches run from every such node at once, a link further each time, and only over links
    inside its component; a search ends when it is back at its start.
    """
    links = frozen(node_links(bom))
    nodes = frozen(strong_components(links))
    inside = frozen(links.join(nodes.withColumnRenamed("node", "a"), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("component").alias("other")), "b").where("component = other").select("a", "b"))
    reached = [frozen(inside.select(F.col("a").alias("start"), F.col("b").alias("node")))]
    closed = []
    while not reached[-1].isEmpty():
        closed.append(reached[-1].where("node = start").select("start", F.lit(len(reached)).alias("cycle_length")))
        going = reached[-1].join(closed[-1].select("start"), "start", "left_anti")
        step = going.join(inside.withColumnRenamed("a", "node"), "node").select("start", F.col("b").alias("node")).distinct()
        reached.append(frozen(step.join(reduce(DataFrame.unionByName, reached), ["start", "node"], "left_anti")))
    if not closed:
        return nodes.select("node.part_number", "node.revision", F.lit(0).alias("cycle_length"))
    return reduce(DataFrame.unionByName, closed).select("start.part_number", "start.revision", "cycle_length")
