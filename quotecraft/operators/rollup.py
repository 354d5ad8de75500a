"""Assembly costs rolled up the bill of materials.

Assemblies are costed from the bottom up.  Each round finishes those whose component
assemblies are all finished, and hands their cost on to the assemblies that use them, so a
shared assembly is costed once.  Assemblies on a cycle, or above one, never finish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.bom import bom_edges
from quotecraft.session import frozen

ROLLED_COLUMNS = ("part_number", "revision", "component_cost", "rolled_cost", "standard_cost", "complete")
_FIGURES = ("standard_cost", "labor_cost", "overhead_cost")


def rolled_costs(bom: DataFrame, items: DataFrame, facility: str = "default") -> DataFrame:
    """The cost of every assembly of ``bom``, built from its components' costs (ROLLED_COLUMNS).

    Missing quantities and costs, and components without a revision, count as 0 and make the
    assembly and all above it incomplete.
    """
    node, component = ["part_number", "revision"], ["component_part", "component_revision"]
    as_component = dict(zip(node, component, strict=True))
    figures = items.where(F.col("facility") == facility).groupBy(*node).agg(F.max(F.struct(*_FIGURES)).alias("f")).select(*node, "f.*")
    edges = bom_edges(bom).withColumnsRenamed({"parent_part": "part_number", "parent_revision": "revision"})
    assemblies = edges.select(*node).distinct()
    edges = frozen(edges.join(assemblies.select(*node, F.lit(True).alias("made")).withColumnsRenamed(as_component), component, "left"))
    quantity = F.coalesce(F.col("quantity").cast("double"), F.lit(0.0))

    # What is bought counts at once; ``missing`` counts the edges to assemblies that aren't finished.
    bought = edges.where("made is null").join(figures.select(*node, "standard_cost").withColumnsRenamed(as_component), component, "left").select(
        *node, F.lit(0).alias("missing"), (quantity * F.coalesce(F.col("standard_cost").cast("double"), F.lit(0.0))).alias("cost"),
        (F.col("quantity").isNotNull() & F.col("standard_cost").isNotNull()).alias("complete"))
    used = edges.where("made").select(*node, F.lit(1).alias("missing"), F.lit(0.0).alias("cost"), F.col("quantity").isNotNull().alias("complete"))
    waiting = bought.unionByName(used).groupBy(*node).agg(
        F.sum("missing").alias("missing"), F.sum("cost").alias("component_cost"), F.min("complete").alias("complete"))
    own = F.coalesce(F.col("labor_cost").cast("double"), F.lit(0.0)) + F.coalesce(F.col("overhead_cost").cast("double"), F.lit(0.0))
    waiting = frozen(waiting.join(figures, node, "left").select(
        *node, "missing", "component_cost", own.alias("own"), "standard_cost",
        (F.col("complete") & F.col("labor_cost").isNotNull() & F.col("overhead_cost").isNotNull()).alias("complete")))

    finished = []
    while True:
        ready = waiting.where("missing = 0").withColumn("rolled_cost", F.col("component_cost") + F.col("own"))
        if ready.isEmpty():
            break
        finished.append(ready)
        passed = edges.where("made").join(ready.select(*node, "rolled_cost", "complete").withColumnsRenamed(as_component), component).groupBy(
            *node).agg(F.count("*").alias("now"), F.sum(quantity * F.col("rolled_cost")).alias("more"), F.min("complete").alias("whole"))
        waiting = frozen(waiting.where("missing > 0").join(passed, node, "left").select(
            *node, (F.col("missing") - F.coalesce("now", F.lit(0))).alias("missing"),
            (F.col("component_cost") + F.coalesce("more", F.lit(0.0))).alias("component_cost"), "own", "standard_cost",
            (F.col("complete") & F.coalesce("whole", F.lit(True))).alias("complete")))
    unfinished = waiting.withColumns({"component_cost": F.lit(None).cast("double"), "rolled_cost": F.lit(None).cast("double"),
                                      "complete": F.lit(False)})
    return reduce(DataFrame.unionByName, [*finished, unfinished]).select(*ROLLED_COLUMNS)
