"""Bill-of-material walks: explosion, costing, where-used and depth.

A node is a (part, revision) pair and an edge leads from an assembly to a
component.  Walks advance one level per step with an equi-join of the
current frontier to the edge table.  Each level is de-duplicated (so shared
sub-assemblies do not multiply paths) and checkpointed to the shared
checkpoint folder, which keeps every plan short and lets a lost executor
recompute only the current level.  A walk that reaches past ``max_depth``
levels can only be going round a cycle, and fails.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.costing import part_averages
from quotecraft.operators.keys import restrict_to_parts
from quotecraft.params import AS_OF, BOM_COST_DAYS, MAX_BOM_DEPTH, days_before
from quotecraft.session import frozen

EXPLOSION_COLUMNS = ("root_part", "root_revision", "parent_part", "parent_revision",
                     "component_part", "component_revision", "quantity", "bom_level")

COSTED_COLUMNS = ("root_part", "root_revision", "parent_label", "parent_revision",
                  "component_part", "component_revision", "quantity", "bom_level",
                  "standard_cost", "average_cost", "job_count")


class BomDepthError(RuntimeError):
    """A walk went deeper than the allowed number of levels (a cycle in the structure)."""


def bom_edges(bom: DataFrame) -> DataFrame:
    """Distinct edges (exact repeats collapse); quantities kept."""
    return bom.select("parent_part", "parent_revision", "component_part", "component_revision",
                      "quantity").distinct()


def item_roots(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (root_part, root_revision) pairs, both present, that exist in the item master."""
    known = items.select(F.col("part_number").alias("root_part"),
                         F.col("revision").alias("root_revision")).distinct()
    return (pairs.where(F.col("root_part").isNotNull() & F.col("root_revision").isNotNull())
            .distinct().join(known, ["root_part", "root_revision"], "left_semi"))


def explode_bom(roots: DataFrame, bom: DataFrame, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Every edge reached from each root, with its level; level 0 is the root itself (quantity 1).

    Quantities are the edges' own, never multiplied down.  The same edge
    reached at two levels or under two roots appears once per level and root.
    """
    edges = frozen(bom_edges(bom).withColumnRenamed("parent_part", "node_part")
                    .withColumnRenamed("parent_revision", "node_revision"))
    level0 = roots.select(
        "root_part", "root_revision", F.col("root_part").alias("parent_part"),
        F.col("root_revision").alias("parent_revision"), F.col("root_part").alias("component_part"),
        F.col("root_revision").alias("component_revision"),
        F.lit(1).cast("decimal(17,5)").alias("quantity"), F.lit(0).alias("bom_level"))
    levels = [frozen(level0)]
    frontier = levels[0].select("root_part", "root_revision",
                                F.col("component_part").alias("node_part"),
                                F.col("component_revision").alias("node_revision"))
    depth = 0
    while True:
        step = (frontier.join(edges, ["node_part", "node_revision"])
                .select("root_part", "root_revision", F.col("node_part").alias("parent_part"),
                        F.col("node_revision").alias("parent_revision"), "component_part",
                        "component_revision", "quantity", F.lit(depth + 1).alias("bom_level"))
                .distinct())
        step = frozen(step)
        if step.isEmpty():
            break
        if depth + 1 > max_depth:
            raise BomDepthError(f"bill of materials deeper than {max_depth} levels: a cycle")
        levels.append(step)
        frontier = (step.select("root_part", "root_revision",
                                F.col("component_part").alias("node_part"),
                                F.col("component_revision").alias("node_revision"))
                    .where(F.col("node_revision").isNotNull()).distinct())
        depth += 1
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(*EXPLOSION_COLUMNS)


def node_needs(roots: DataFrame, bom: DataFrame, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Quantity of each node below each root that one piece of the root takes, over all paths.

    ``is_assembly`` tells nodes that have components themselves.  Paths that meet in a node are added up
    level by level, so their number doesn't matter.  Missing edge quantities count as 0.
    """
    edges = frozen(bom_edges(bom).select(
        F.col("parent_part").alias("node_part"), F.col("parent_revision").alias("node_revision"), "component_part",
        "component_revision", F.coalesce("quantity", F.lit(0)).cast("double").alias("per_parent")))
    root, component = ("root_part", "root_revision"), ("component_part", "component_revision")
    frontier = roots.select(*root, F.col("root_part").alias("node_part"), F.col("root_revision").alias("node_revision"),
                            F.lit(1.0).alias("needed"))
    levels = []
    while True:
        step = frozen(frontier.join(edges, ["node_part", "node_revision"]).groupBy(*root, *component).agg(
            F.sum(F.col("needed") * F.col("per_parent")).alias("needed")))
        if levels and step.isEmpty():
            break
        if len(levels) == max_depth:
            raise BomDepthError(f"bill of materials deeper than {max_depth} levels: a cycle")
        levels.append(step)
        frontier = step.withColumnsRenamed({"component_part": "node_part", "component_revision": "node_revision"})
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    assemblies = edges.select(F.col("node_part").alias("component_part"), F.col("node_revision").alias("component_revision"),
                              F.lit(True).alias("is_assembly")).distinct()
    return (reached.groupBy(*root, *component).agg(F.sum("needed").alias("needed")).join(assemblies, [*component], "left")
            .withColumn("is_assembly", F.coalesce("is_assembly", F.lit(False))))


def component_needs(roots: DataFrame, bom: DataFrame, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Quantity of each bottom-level component that one piece of each root takes, over all paths."""
    return node_needs(roots, bom, max_depth).where("not is_assembly").drop("is_assembly")


def made_items(items: DataFrame, facility: str = "default") -> DataFrame:
    """Item rows of one facility that are made here (purchased flag present and not 'Y')."""
    return items.where((F.col("facility") == facility) & F.col("purchased").isNotNull()
                       & (F.col("purchased") != "Y"))


def cost_explosion(explosion: DataFrame, items: DataFrame, jobs: DataFrame, job_costs: DataFrame,
                   as_of: datetime = AS_OF, days: int = BOM_COST_DAYS,
                   facility: str = "default") -> DataFrame:
    """Keep made components and attach standard cost and trimmed average job cost.

    Purchased components are hidden after the walk, so their children stay.
    Averages are computed only for parts that occur in the explosion.
    """
    made = made_items(items, facility).select(
        F.col("part_number").alias("component_part"),
        F.col("revision").alias("component_revision"), "standard_cost")
    kept = frozen(explosion.join(made, ["component_part", "component_revision"], "inner"))
    parts = kept.select(F.col("component_part").alias("part_number")).distinct()
    averages = part_averages(parts, jobs, job_costs, days_before(as_of, days)).select(
        F.col("part_number").alias("component_part"),
        F.col("revision").alias("component_revision"), "average_cost", "job_count")
    costed = kept.join(averages, ["component_part", "component_revision"], "left")
    return costed.select(
        "root_part", "root_revision",
        F.concat(F.rtrim("parent_part"), F.lit(" - ")).alias("parent_label"), "parent_revision",
        "component_part", "component_revision", "quantity", "bom_level", "standard_cost",
        "average_cost", "job_count").distinct()


def top_level_assemblies(bom: DataFrame, items: DataFrame, facility: str = "default") -> DataFrame:
    """Made assemblies that appear as a parent and never as a component."""
    parents = bom.select(F.col("parent_part").alias("root_part"),
                         F.col("parent_revision").alias("root_revision")).distinct()
    components = bom.select(F.col("component_part").alias("root_part"),
                            F.col("component_revision").alias("root_revision"))
    made = made_items(items, facility).select(F.col("part_number").alias("root_part"),
                                              F.col("revision").alias("root_revision"))
    return (parents.join(components, ["root_part", "root_revision"], "left_anti")
            .join(made, ["root_part", "root_revision"], "left_semi"))


def depth_by_root(roots: DataFrame, explosion: DataFrame) -> DataFrame:
    """Per root: deepest level, distinct component nodes (root included) and explosion rows."""
    stats = explosion.groupBy("root_part", "root_revision").agg(
        F.max("bom_level").cast("int").alias("max_level"),
        F.count_distinct(F.struct("component_part", "component_revision")).alias("node_count"),
        F.count(F.lit(1)).alias("row_count"))
    return roots.join(stats, ["root_part", "root_revision"], "left").select(
        "root_part", "root_revision", F.coalesce("max_level", F.lit(0)).alias("max_level"),
        F.coalesce("node_count", F.lit(1).cast("bigint")).alias("node_count"),
        F.coalesce("row_count", F.lit(1).cast("bigint")).alias("row_count"))


def _links(bom: DataFrame) -> DataFrame:
    """Distinct assembly-to-component links between fully known nodes (quantities ignored)."""
    return (bom.select("parent_part", "parent_revision", "component_part", "component_revision")
            .where(F.col("parent_revision").isNotNull() & F.col("component_revision").isNotNull())
            .distinct())


def where_used(keys: DataFrame, bom: DataFrame, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Every assembly that uses a key part directly or indirectly, with the shortest distance up."""
    links = frozen(_links(bom))
    starts = restrict_to_parts(
        links.select(F.col("component_part").alias("part_number"), "component_revision").distinct(),
        keys)
    up = links.select(F.col("component_part").alias("node_part"),
                      F.col("component_revision").alias("node_revision"),
                      F.col("parent_part").alias("up_part"),
                      F.col("parent_revision").alias("up_revision"))
    frontier = frozen(starts.select("part_number", "component_revision",
                                     F.col("part_number").alias("node_part"),
                                     F.col("component_revision").alias("node_revision")))
    found = []
    depth = 0
    while True:
        step = (frontier.join(up, ["node_part", "node_revision"])
                .select("part_number", "component_revision", F.col("up_part").alias("node_part"),
                        F.col("up_revision").alias("node_revision"))
                .distinct())
        step = frozen(step)
        if step.isEmpty():
            break
        if depth + 1 > max_depth:
            raise BomDepthError(f"where-used path longer than {max_depth} edges: a cycle")
        found.append(step.withColumn("depth", F.lit(depth + 1)))
        frontier = step
        depth += 1
    if not found:
        return starts.select("part_number", "component_revision",
                             F.lit(None).cast("string").alias("assembly_part"),
                             F.lit(None).cast("string").alias("assembly_revision"),
                             F.lit(None).cast("int").alias("min_depth")).limit(0)
    rows = found[0]
    for level in found[1:]:
        rows = rows.unionByName(level)
    return (rows.groupBy("part_number", "component_revision",
                         F.col("node_part").alias("assembly_part"),
                         F.col("node_revision").alias("assembly_revision"))
            .agg(F.min("depth").cast("int").alias("min_depth")))
