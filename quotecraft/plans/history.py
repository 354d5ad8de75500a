"""History jobs: item lookup, manufacturing, sales and cost history for RFQ parts or all parts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators import costing, manufacturing, margins, matching, sales
from quotecraft.operators.keys import item_part_keys
from quotecraft.params import AS_OF, HISTORY_YEARS, JOB_ORDER_DAYS
from quotecraft.plans.common import inputs, output_folder, rfq_keys
from quotecraft.sources.erp import conform
from quotecraft.sources.rfq import read_rfq
from quotecraft.sources.sinks import materialize, write_csv


def rfq_part_match(spark: SparkSession, base: str, out: str | None = None,
                   rfq_path: str | None = None, rfq_format: str = "parquet",
                   column: str = "part_number") -> DataFrame:
    """Item-master rows of every RFQ part with the part's latest sales line, written as CSV.

    The RFQ is read as text and checked (missing or empty input, or a missing
    part-number column, fail before any work).
    """
    erp = inputs(spark, base)
    if rfq_path or "rfq_lines" not in erp.overrides:
        rfq = conform(read_rfq(spark, rfq_path or erp.path("rfq_lines"), rfq_format, column),
                      "rfq_lines")
    else:
        rfq = erp.rfq
    keys = rfq.select("part_number").where(F.col("part_number").isNotNull()).distinct()
    folder = output_folder(spark, out, "rfq_part_match")
    result = materialize(matching.match_parts(keys, erp.items, erp.lines), f"{folder}/table")
    write_csv(result, f"{folder}/csv")
    return result


def latest_order_by_part(spark: SparkSession, base: str) -> DataFrame:
    """For every part ever sold (charge codes included), its latest line by order number."""
    erp = inputs(spark, base)
    return matching.latest_order_lines(erp.lines).select(
        "part_number", "so_number", "line_number", "revision", "price", "quantity")


def manufacturing_history(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                          years: int = HISTORY_YEARS) -> DataFrame:
    erp = inputs(spark, base)
    return manufacturing.manufacturing_history(rfq_keys(erp), erp.jobs, erp.job_costs, as_of, years)


def job_order_history(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                      days: int = JOB_ORDER_DAYS) -> DataFrame:
    erp = inputs(spark, base)
    return manufacturing.job_order_history(rfq_keys(erp), erp.jobs, erp.job_costs, as_of, days)


def job_unit_costs(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return manufacturing.job_unit_costs(erp.jobs, erp.job_costs)


def uncosted_jobs(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return manufacturing.uncosted_jobs(erp.jobs, erp.job_costs)


def sales_history(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                  years: int = HISTORY_YEARS) -> DataFrame:
    erp = inputs(spark, base)
    return sales.sales_history(rfq_keys(erp), erp.headers, erp.lines, erp.releases, as_of, years)


def sales_history_all_parts(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return sales.sales_history(None, erp.headers, erp.lines, erp.releases, years=None)


def sales_release_history(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return sales.sales_release_history(rfq_keys(erp), erp.headers, erp.lines, erp.releases)


def unreleased_order_lines(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return sales.unreleased_order_lines(erp.headers, erp.lines, erp.releases)


def average_cost(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                 years: int = HISTORY_YEARS) -> DataFrame:
    erp = inputs(spark, base)
    return costing.average_cost(rfq_keys(erp), erp.items, erp.jobs, erp.job_costs, as_of, years)


def average_cost_all_parts(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                           years: int = HISTORY_YEARS) -> DataFrame:
    erp = inputs(spark, base)
    return costing.average_cost(None, erp.items, erp.jobs, erp.job_costs, as_of, years)


def trimmed_cost_jobs(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS) -> DataFrame:
    erp = inputs(spark, base)
    return costing.trimmed_cost_jobs(erp.jobs, erp.job_costs, as_of, years)


def repeat_part_check(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS) -> DataFrame:
    """Per RFQ part: is it in the item master, was it built or sold in the window, and when last."""
    erp = inputs(spark, base)
    keys = rfq_keys(erp)
    built = (manufacturing.manufacturing_history(keys, erp.jobs, erp.job_costs, as_of, years)
             .groupBy("part_number").agg(F.max("release_date").alias("last_release_date"),
                                         F.lit(True).alias("built_before")))
    sold = (sales.sales_history(keys, erp.headers, erp.lines, erp.releases, as_of, years)
            .groupBy("part_number").agg(F.max("order_date").alias("last_order_date"),
                                        F.lit(True).alias("sold_before")))
    known = item_part_keys(erp.items).withColumn("in_item_master", F.lit(True))
    joined = (keys.join(known, "part_number", "left").join(built, "part_number", "left")
              .join(sold, "part_number", "left"))
    return joined.select(
        "part_number", F.coalesce("in_item_master", F.lit(False)).alias("in_item_master"),
        F.coalesce("built_before", F.lit(False)).alias("built_before"), "last_release_date",
        F.coalesce("sold_before", F.lit(False)).alias("sold_before"), "last_order_date")


def rfq_revision_check(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                       years: int = HISTORY_YEARS) -> DataFrame:
    """Quoted revision against the item master's revisions and the revision last built."""
    from quotecraft.operators.summary import first_lines

    erp = inputs(spark, base)
    keys = rfq_keys(erp)
    quoted = first_lines(erp.rfq).select("part_number",
                                         F.col("current_revision").alias("quoted_revision"))
    history = manufacturing.manufacturing_history(keys, erp.jobs, erp.job_costs, as_of, years)
    latest = (history.groupBy("part_number")
              .agg(F.max(F.struct("release_date", "job_number", "revision")).alias("l"))
              .select("part_number", F.col("l.revision").alias("latest_built_revision")))
    built_revs = (history.select("part_number", F.col("revision").alias("quoted_revision"))
                  .where(F.col("quoted_revision").isNotNull()).distinct()
                  .withColumn("built_at_quoted_revision", F.lit(True)))
    item_revs = (erp.items.select("part_number", F.col("revision").alias("quoted_revision"))
                 .distinct().withColumn("revision_in_item_master", F.lit(True)))
    joined = (keys.join(quoted, "part_number", "left")
              .join(item_revs, ["part_number", "quoted_revision"], "left")
              .join(latest, "part_number", "left")
              .join(built_revs, ["part_number", "quoted_revision"], "left"))
    return joined.select(
        "part_number", "quoted_revision",
        F.coalesce("revision_in_item_master", F.lit(False)).alias("revision_in_item_master"),
        "latest_built_revision",
        F.coalesce("built_at_quoted_revision", F.lit(False)).alias("built_at_quoted_revision"))


# Share of standard cost by which the trimmed average may differ before it is flagged.
VARIANCE_TOLERANCE = 0.10


def standard_cost_variance(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                           years: int = HISTORY_YEARS,
                           tolerance: float = VARIANCE_TOLERANCE) -> DataFrame:
    """Every item row's trimmed average job cost against its standard cost.

    cost_variance is average minus standard; variance_ratio divides it by a
    positive standard cost.  variance_flag is 'over' or 'under' beyond the
    tolerance, 'within' inside it, and 'no_history' or 'no_standard' when a
    side is missing.
    """
    erp = inputs(spark, base)
    rows = costing.average_cost(None, erp.items, erp.jobs, erp.job_costs, as_of, years)
    std = F.col("standard_cost").cast("double")
    variance = F.col("average_cost") - std
    ratio = F.when(std > 0, variance / std)
    flag = (F.when(F.col("average_cost").isNull(), F.lit("no_history"))
            .when(ratio.isNull(), F.lit("no_standard"))
            .when(ratio > tolerance, F.lit("over"))
            .when(ratio < -tolerance, F.lit("under"))
            .otherwise(F.lit("within")))
    return rows.select("part_number", "revision", "facility", "standard_cost", "average_cost",
                       "job_count", variance.alias("cost_variance"), ratio.alias("variance_ratio"),
                       flag.alias("variance_flag"))


def rfq_part_customers(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                       years: int = HISTORY_YEARS) -> DataFrame:
    """Who bought each RFQ part in the sales window: lines, value and latest order per customer.

    The customer name is the one on the customer's latest order of the part
    that has a name (names are typed per order and vary, and are sometimes missing).
    """
    erp = inputs(spark, base)
    history_rows = sales.sales_history(rfq_keys(erp), erp.headers, erp.lines, erp.releases,
                                       as_of, years)
    latest = F.max(F.when(F.col("customer_name").isNotNull(),
                          F.struct("order_date", "so_number", "customer_name")))
    return history_rows.groupBy("part_number", "customer_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_value").alias("total_value"),
        F.max("order_date").alias("last_order_date"),
        latest.alias("l"),
    ).select("part_number", "customer_number", F.col("l.customer_name").alias("customer_name"),
             "line_count", "total_value", "last_order_date")


def margin_at_sale(spark: SparkSession, base: str) -> DataFrame:
    """Every sales line with the unit cost of the part's latest closed job at the time, and the margin earned."""
    erp = inputs(spark, base)
    costed = manufacturing.job_unit_costs(erp.jobs, erp.job_costs).where(
        "status = 'CLOSED' and unit_cost is not null and release_date is not null")
    return margins.margin_at_sale(sales.sales_history(None, erp.headers, erp.lines, erp.releases, years=None), costed)
