"""Trends to check quotes against: what customers paid, how job costs split, and how late jobs were."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.money import COST_PARTS, total_of
from quotecraft.functions.times import ts_literal
from quotecraft.operators import breaks, sales
from quotecraft.params import AS_OF, HISTORY_YEARS, years_before
from quotecraft.plans.common import inputs, output_folder
from quotecraft.sources.sinks import materialize


def _code(column: str) -> Column:
    return F.upper(F.rtrim(F.col(column)))


def customer_price_history(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                           years: int = HISTORY_YEARS) -> DataFrame:
    """What each customer bought of each part per calendar year, at what mean unit price.

    The mean is weighted by quantity and leaves out lines without a value or quantity.
    """
    erp = inputs(spark, base)
    lines = sales.sales_history(None, erp.headers, erp.lines, erp.releases, as_of, years)
    priced = F.col("total_value").isNotNull() & (F.col("ordered_qty") != 0)
    paid, bought = (F.sum(F.when(priced, F.col(c))).cast("double") for c in ("total_value", "ordered_qty"))
    return lines.groupBy(_code("customer_number").alias("customer_number"), _code("part_number").alias("part_number"),
                         F.year("order_date").alias("year")).agg(
        F.count("*").alias("line_count"), F.sum("ordered_qty").cast("decimal(27,5)").alias("quantity"),
        F.sum("total_value").cast("decimal(27,5)").alias("total_value"),
        F.try_divide(paid, bought).alias("mean_unit_price"))


def cost_part_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each cost part's share of the cost of closed jobs, per part and year of release.

    Only jobs with a quantity and all six cost parts count.  Shares are weighted by cost.
    """
    erp = inputs(spark, base)
    jobs = erp.jobs.where((F.col("status") == "CLOSED") & F.col("release_date").isNotNull() & (F.col("quantity") != 0))
    costed = jobs.join(erp.job_costs, "job_number").withColumn("total", total_of()).where(F.col("total").isNotNull())
    sums = costed.groupBy("part_number", F.year("release_date").alias("year")).agg(
        F.count("*").alias("job_count"), F.sum("total").cast("double").alias("total_cost"),
        F.sum("quantity").cast("double").alias("quantity"), *[F.sum(p).cast("double").alias(p) for p in COST_PARTS])
    return sums.select("part_number", "year", "job_count", "total_cost", F.try_divide("total_cost", "quantity").alias("unit_cost"),
                       *[F.try_divide(p, "total_cost").alias(f"{p.removesuffix('_cost')}_share") for p in COST_PARTS])


def late_job_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How often and by how many days closed jobs were released after their due date, per part and customer.

    The late jobs themselves are written to ``<out>/late_jobs``.  Calendar days count, so a
    release on the due date isn't late.  Stock jobs form one row per part without a customer.
    """
    erp = inputs(spark, base)
    customer = F.when(_code("customer_number") != "", _code("customer_number"))
    days = F.datediff(F.to_date("release_date"), F.to_date("due_date"))
    jobs = erp.jobs.where((F.col("status") == "CLOSED") & days.isNotNull()).select(
        "job_number", "part_number", customer.alias("customer_number"), "due_date", "release_date", days.alias("days_late"))
    materialize(jobs.where("days_late > 0"), f"{output_folder(spark, out, 'late_job_report')}/late_jobs")
    late = F.col("days_late") > 0
    return jobs.groupBy("part_number", "customer_number").agg(
        F.count("*").alias("closed_jobs"), F.count_if(late).alias("late_jobs"),
        F.avg(F.when(late, F.col("days_late"))).alias("mean_days_late"), F.max("days_late").alias("max_days_late"),
        F.max(F.when(late, F.col("release_date"))).alias("last_late_release")).where("late_jobs > 0")


def price_breaks(spark: SparkSession, base: str) -> DataFrame:
    """When each part's selling price moved to a new lasting level."""
    erp = inputs(spark, base)
    return breaks.price_breaks(erp.headers, erp.lines)


def quote_win_rates(spark: SparkSession, base: str, as_of: datetime = AS_OF, years: int = HISTORY_YEARS) -> DataFrame:
    """How many quoted lines were won and at what prices: per part and customer, per part, per customer and overall.

    The column that a row sums over is null.  Rows over several parts have no mean prices.
    """
    decided = inputs(spark, base).outcomes.where(
        F.col("outcome").isin("WON", "LOST") & (F.col("decision_date") >= ts_literal(years_before(as_of, years))))
    won = F.col("outcome") == "WON"
    of_a_part = F.grouping("part_number") == 0
    price = F.col("quoted_price").cast("double")
    return decided.cube("part_number", "customer_number").agg(
        F.count("*").alias("decided"), F.count_if(won).alias("won"), (F.count_if(won) / F.count("*")).alias("win_rate"),
        F.when(of_a_part, F.avg(F.when(won, price))).alias("mean_won_price"),
        F.when(of_a_part, F.avg(F.when(~won, price))).alias("mean_lost_price"))
