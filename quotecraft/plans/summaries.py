"""Part summary jobs: per-part facts for RFQ parts, one named part, all item parts, or per quote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.money import round2
from quotecraft.functions.tiers import risk_by_avg_annual, risk_by_potential
from quotecraft.operators import costing, manufacturing, sales, summary
from quotecraft.operators.keys import item_part_keys, quote_keys, single_part_key
from quotecraft.params import AS_OF, HISTORY_YEARS, RECENT_SALES
from quotecraft.plans.common import inputs, output_folder, rfq_keys
from quotecraft.sources.erp import ErpTables
from quotecraft.sources.sinks import materialize, write_summary_json, write_summary_text


class PartFacts:
    """The three histories of one key set and the per-part facts derived from them.

    ``every_part`` says that the keys cover nearly all rows: the histories are then not
    filtered by part first, which would shuffle the largest tables to remove little.
    The facts are joined to the keys either way.  Builds are counted from the jobs alone,
    so that jobs and their costs are joined only once, for the averages.
    """

    def __init__(self, erp: ErpTables, keys: DataFrame, as_of: datetime = AS_OF,
                 years: int = HISTORY_YEARS, every_part: bool = False):
        self.erp, self.keys, self.as_of, self.years = erp, keys, as_of, years
        wanted = None if every_part else keys
        self.built = manufacturing.history_jobs(wanted, erp.jobs, as_of, years)
        self.sales = sales.sales_history(wanted, erp.headers, erp.lines, erp.releases, as_of, years)
        self.costs = costing.average_cost(wanted, erp.items, erp.jobs, erp.job_costs, as_of, years)

    def facts(self, keys: DataFrame | None = None, firsts: DataFrame | None = None,
              key_columns: tuple[str, ...] = ("part_number",)) -> DataFrame:
        keys = self.keys if keys is None else keys
        firsts = summary.first_lines(self.erp.rfq) if firsts is None else firsts
        return summary.assemble(keys, firsts, self.built, self.sales, self.costs,
                                self.as_of, self.years, RECENT_SALES, key_columns)

    def summary(self) -> DataFrame:
        return summary.finish_summary(self.facts())


def _rfq_facts(spark: SparkSession, base: str, as_of: datetime, years: int) -> PartFacts:
    erp = inputs(spark, base)
    return PartFacts(erp, rfq_keys(erp), as_of, years)


def rfq_first_lines(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return summary.first_lines(erp.rfq)


def part_builds(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select("part_number", "total_builds", "builds_by_revision")


def recent_sales_by_part(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                         years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select("part_number", "recent_sales_orders", "recent_so_qty",
                             "recent_so_date", "recent_unit_price", "sales_line_count")


def annual_revenue_by_part(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                           years: int = HISTORY_YEARS) -> DataFrame:
    """Six rows per RFQ part: revenue per calendar year, zero-filled."""
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select("part_number", F.explode("annual_revenue").alias("year", "revenue"))


def avg_annual_revenue_tier(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                            years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select(
        "part_number", round2(F.col("avg_annual_revenue")).alias("avg_annual_revenue"),
        risk_by_avg_annual(F.col("avg_annual_revenue")).alias("risk_by_avg_annual"))


def part_cost_figures(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select("part_number", "avg_cost", "standard_cost")


def quote_value(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    return pf.facts().select(
        "part_number", round2(F.col("potential_revenue")).alias("potential_revenue"),
        round2(F.col("estimated_margin")).alias("estimated_margin"),
        risk_by_potential(F.col("potential_revenue")).alias("risk_by_potential"))


def part_summary(spark: SparkSession, base: str, out: str | None = None,
                 as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                 write: bool = True) -> DataFrame:
    """One summary row per RFQ part; with ``write`` also saved as JSON lines."""
    result = _rfq_facts(spark, base, as_of, years).summary()
    if write:
        folder = output_folder(spark, out, "part_summary")
        result = materialize(result, f"{folder}/table")
        write_summary_json(result, f"{folder}/json")
    return result


def part_summary_text(spark: SparkSession, base: str, out: str | None = None,
                      as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                      write: bool = True) -> DataFrame:
    result = summary.summary_text(_rfq_facts(spark, base, as_of, years).summary(), years)
    if write:
        folder = output_folder(spark, out, "part_summary_text")
        result = materialize(result, f"{folder}/table")
        write_summary_text(result, f"{folder}/text")
    return result


def part_summary_extended(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                          years: int = HISTORY_YEARS) -> DataFrame:
    pf = _rfq_facts(spark, base, as_of, years)
    history = manufacturing.manufacturing_history(pf.keys, pf.erp.jobs, pf.erp.job_costs, as_of, years)
    return summary.extended_fields(pf.facts(), history, pf.costs)


def single_part_summary(spark: SparkSession, base: str, part: str = "7700-00010",
                        out: str | None = None, as_of: datetime = AS_OF,
                        years: int = HISTORY_YEARS, write: bool = True) -> DataFrame:
    """The summary of one named part, on the RFQ or not; optionally written as JSON and text."""
    erp = inputs(spark, base)
    pf = PartFacts(erp, single_part_key(spark, part), as_of, years)
    result = pf.summary()
    if write:
        folder = output_folder(spark, out, "single_part_summary")
        result = materialize(result.coalesce(1), f"{folder}/table")
        write_summary_json(result.coalesce(1), f"{folder}/json")
        write_summary_text(summary.summary_text(result, years).coalesce(1), f"{folder}/text")
    return result


def all_parts_summary(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS) -> DataFrame:
    """The part summary for every item-master part; RFQ fields still come from all RFQ lines."""
    erp = inputs(spark, base)
    return PartFacts(erp, item_part_keys(erp.items), as_of, years, every_part=True).summary()


def quote_part_summary(spark: SparkSession, base: str, out: str | None = None,
                       as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                       write: bool = True) -> DataFrame:
    """Per (quote, part): the part summary with that quote's own revision and quantity.

    Histories are computed once over the union of all quotes' parts; only
    the quoted fields differ per quote.  With ``write`` each quote gets its
    own JSON-lines folder (``quote_number=<q>``).
    """
    erp = inputs(spark, base)
    qkeys = quote_keys(erp.rfq)
    pf = PartFacts(erp, qkeys.select("part_number").distinct(), as_of, years)
    firsts = summary.first_lines(erp.rfq, by=("quote_number", "part_number"))
    facts = pf.facts(keys=qkeys, firsts=firsts, key_columns=("quote_number", "part_number"))
    result = summary.finish_summary(facts, ("quote_number", "part_number"))
    if write:
        folder = output_folder(spark, out, "quote_part_summary")
        result = materialize(result, f"{folder}/table")
        (result.repartition("quote_number").write.mode("overwrite")
         .option("ignoreNullFields", False).partitionBy("quote_number").json(f"{folder}/json"))
    return result


def quote_totals(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                 years: int = HISTORY_YEARS) -> DataFrame:
    """One line per RFQ: parts built or sold before, parts without a price, potential revenue."""
    erp = inputs(spark, base)
    rfq = erp.rfq
    qkeys = quote_keys(rfq)
    pf = PartFacts(erp, qkeys.select("part_number").distinct(), as_of, years)
    firsts = summary.first_lines(rfq, by=("quote_number", "part_number"))
    facts = pf.facts(keys=qkeys, firsts=firsts, key_columns=("quote_number", "part_number"))
    per_quote = facts.groupBy("quote_number").agg(
        F.count(F.lit(1)).alias("part_count"),
        F.count(F.when(F.col("total_builds") > 0, True)).alias("built_parts"),
        F.count(F.when(F.col("sales_line_count") > 0, True)).alias("sold_parts"),
        F.count(F.when(F.col("recent_unit_price") == 0, True)).alias("unpriced_parts"),
        F.sum("potential_revenue").alias("potential_revenue"))
    quotes = rfq.select("quote_number").distinct()
    zero = F.lit(0).cast("bigint")
    return quotes.join(per_quote, "quote_number", "left").select(
        "quote_number", *[F.coalesce(c, zero).alias(c) for c in
                          ("part_count", "built_parts", "sold_parts", "unpriced_parts")],
        round2(F.coalesce("potential_revenue", F.lit(0.0))).alias("potential_revenue"))
