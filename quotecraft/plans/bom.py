"""Bill-of-material jobs for quoted part revisions or every top-level assembly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecraft.operators import bom as ops
from quotecraft.operators import routing, summary
from quotecraft.operators.allocation import allocate_stock, free_stock
from quotecraft.operators.cycles import cycle_nodes
from quotecraft.operators.report import BOM_ORDER
from quotecraft.operators.rollup import rolled_costs
from quotecraft.params import AS_OF, BOM_COST_DAYS, HISTORY_YEARS, MAX_BOM_DEPTH
from quotecraft.plans.common import inputs, output_folder, rfq_keys
from quotecraft.session import frozen
from quotecraft.sources.erp import ErpTables
from quotecraft.sources.sinks import write_ordered


def _rfq_roots(erp: ErpTables) -> DataFrame:
    """Distinct quoted (part, revision) pairs, both given, that exist in the item master."""
    pairs = erp.rfq.select(F.col("part_number").alias("root_part"),
                           F.col("revision").alias("root_revision"))
    return ops.item_roots(pairs, erp.items)


def bom_explosion(spark: SparkSession, base: str, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    erp = inputs(spark, base)
    return ops.explode_bom(_rfq_roots(erp), erp.bom, max_depth)


def bom_depth_by_root(spark: SparkSession, base: str, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    erp = inputs(spark, base)
    roots = _rfq_roots(erp)
    return ops.depth_by_root(roots, ops.explode_bom(roots, erp.bom, max_depth))


def bom_cost_explosion(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                       days: int = BOM_COST_DAYS, max_depth: int = MAX_BOM_DEPTH,
                       out: str | None = None) -> DataFrame:
    """Components of the quoted assemblies with their costs; with ``out`` also written there in report order."""
    erp = inputs(spark, base)
    explosion = ops.explode_bom(_rfq_roots(erp), erp.bom, max_depth)
    costed = ops.cost_explosion(explosion, erp.items, erp.jobs, erp.job_costs, as_of, days)
    if out is None:
        return costed
    write_ordered(costed, BOM_ORDER, out)
    return spark.read.schema(costed.schema).parquet(out)


def bom_cost_report(spark: SparkSession, base: str, as_of: datetime = AS_OF, days: int = BOM_COST_DAYS,
                    max_depth: int = MAX_BOM_DEPTH, out: str | None = None) -> DataFrame:
    """The costed components of each quoted assembly as numbered lines, written in reading order.

    An assembly's lines go by level, parent and component.
    """
    costed = bom_cost_explosion(spark, base, as_of, days, max_depth)
    root = ("root_part", "root_revision")
    reading = Window.partitionBy(*root).orderBy("bom_level", "parent_label", "component_part", "parent_revision",
                                                "component_revision", "quantity", "standard_cost")
    report = costed.select(*root, F.row_number().over(reading).alias("report_line"), "bom_level", "parent_label",
                           "parent_revision", "component_part", "component_revision", "quantity", "standard_cost",
                           "average_cost", "job_count")
    path = f"{output_folder(spark, out, 'bom_cost_report')}/lines"
    write_ordered(report, [(c, False) for c in (*root, "report_line")], path)
    return spark.read.schema(report.schema).parquet(path)


def _quoted_assemblies(erp: ErpTables) -> DataFrame:
    """Revision and positive quantity of each part of each request for quote, if the item master has it."""
    quoted = summary.first_lines(erp.rfq, by=("quote_number", "part_number")).where("rfq_qty > 0").select(
        "quote_number", F.col("part_number").alias("root_part"), F.col("current_revision").alias("root_revision"), "rfq_qty")
    return quoted.join(ops.item_roots(quoted.select("root_part", "root_revision"), erp.items), ["root_part", "root_revision"], "left_semi")


def _per_quote(quoted: DataFrame, needs: DataFrame) -> DataFrame:
    """What each quote takes of each node: structures are walked once per part revision, then multiplied."""
    return quoted.join(needs, ["root_part", "root_revision"]).groupBy(
        "quote_number", "component_part", "component_revision").agg(
        F.sum(F.col("rfq_qty") * F.col("needed")).alias("required_qty")).where("required_qty <> 0")


def _required_components(erp: ErpTables, max_depth: int) -> DataFrame:
    """Bottom-level components that each request for quote takes."""
    quoted = _quoted_assemblies(erp)
    return _per_quote(quoted, ops.component_needs(quoted.select("root_part", "root_revision").distinct(), erp.bom, max_depth))


def quote_capacity_needs(spark: SparkSession, base: str, as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                         max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Hours that making each request for quote takes at each work center, beside the center's usual monthly hours."""
    erp = inputs(spark, base)
    quoted = _quoted_assemblies(erp)
    roots = frozen(quoted.select("root_part", "root_revision").distinct())
    itself = roots.select("*", F.col("root_part").alias("component_part"), F.col("root_revision").alias("component_revision"),
                          F.lit(1.0).alias("needed"))
    needs = ops.node_needs(roots, erp.bom, max_depth).drop("is_assembly").unionByName(itself)
    made = ops.made_items(erp.items).select(F.col("part_number").alias("component_part"), F.col("revision").alias("component_revision"))
    required = _per_quote(quoted, needs.join(made, ["component_part", "component_revision"], "left_semi"))
    past = routing.past_operations(erp.jobs, erp.operations, as_of, years)
    return routing.capacity_needs(required.withColumnRenamed("component_part", "part_number"), past, as_of)


def quote_material_needs(spark: SparkSession, base: str, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Bottom-level components that each request for quote takes, beside what stock has free."""
    erp = inputs(spark, base)
    required = _required_components(erp, max_depth)
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    free = (erp.items.where("facility = 'default'")
            .groupBy(F.col("part_number").alias("component_part"), F.col("revision").alias("component_revision"))
            .agg(F.max(amount("on_hand") + amount("on_order") - amount("booked")).cast("double").alias("free")))
    available = F.coalesce("free", F.lit(0.0))
    return required.join(free, ["component_part", "component_revision"], "left").select(
        "quote_number", "component_part", "component_revision", "required_qty", available.alias("available_qty"),
        F.greatest(F.col("required_qty") - available, F.lit(0.0)).alias("shortage"))


def stock_allocation(spark: SparkSession, base: str, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Free stock given to the requests for quote in order of their numbers, and what remains to be made or bought."""
    erp = inputs(spark, base)
    return allocate_stock(_required_components(erp, max_depth), free_stock(erp.items))


def bom_rolled_cost(spark: SparkSession, base: str) -> DataFrame:
    """Every assembly's cost as it follows from its components' costs, beside its standard cost."""
    erp = inputs(spark, base)
    return rolled_costs(erp.bom, erp.items)


def bom_all_assemblies_cost(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                            days: int = BOM_COST_DAYS, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    erp = inputs(spark, base)
    roots = ops.top_level_assemblies(erp.bom, erp.items)
    explosion = ops.explode_bom(roots, erp.bom, max_depth)
    return ops.cost_explosion(explosion, erp.items, erp.jobs, erp.job_costs, as_of, days)


def bom_where_used(spark: SparkSession, base: str, max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    erp = inputs(spark, base)
    return ops.where_used(rfq_keys(erp), erp.bom, max_depth)


def bom_cycle_check(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return cycle_nodes(erp.bom)
