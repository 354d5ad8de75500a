"""Manufacturing history: jobs with their actual costs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.money import COST_PARTS, total_of, unit_cost
from quotecraft.functions.times import ts_literal
from quotecraft.operators.keys import restrict_to_parts
from quotecraft.params import (
    AS_OF,
    HISTORY_YEARS,
    JOB_ORDER_DAYS,
    days_before,
    years_before,
)

HISTORY_STATUSES = ("CLOSED", "RELEASED")

MANUFACTURING_COLUMNS = ("job_number", "part_number", "revision", "due_date", "quantity",
                         "customer_number", "status", "release_date", *COST_PARTS,
                         "total_cost", "unit_cost")

JOB_ORDER_COLUMNS = ("job_number", "part_number", "revision", "due_date", "quantity",
                     "customer_number", "status", "labor", "material", "overhead", "setup",
                     "subcontract")


def jobs_with_costs(jobs: DataFrame, job_costs: DataFrame, how: str = "left") -> DataFrame:
    """Jobs joined to their actual-cost row by job number (``left`` keeps uncosted jobs)."""
    return jobs.join(job_costs, on="job_number", how=how)


def with_job_costing(df: DataFrame) -> DataFrame:
    """Add total_cost (exact decimal sum, as double) and unit_cost (NULL at zero quantity)."""
    total = total_of(COST_PARTS)
    return df.withColumn("total_cost", total.cast("double")).withColumn(
        "unit_cost", unit_cost(total, F.col("quantity")))


def history_jobs(keys: DataFrame | None, jobs: DataFrame, as_of: datetime = AS_OF,
                 years: int = HISTORY_YEARS) -> DataFrame:
    """Closed and released jobs of the key parts released on or after ``as_of - years``."""
    cutoff = years_before(as_of, years)
    return restrict_to_parts(jobs.where((F.col("release_date") >= ts_literal(cutoff))
                                        & F.col("status").isin(*HISTORY_STATUSES)), keys)


def manufacturing_history(keys: DataFrame | None, jobs: DataFrame, job_costs: DataFrame,
                          as_of: datetime = AS_OF, years: int = HISTORY_YEARS) -> DataFrame:
    """The key parts' history jobs with their costs.

    Jobs without a cost row stay, with NULL costs.  The date and status
    filters reach the scan; the key filter is applied before the cost join.
    """
    picked = history_jobs(keys, jobs, as_of, years)
    return with_job_costing(jobs_with_costs(picked, job_costs)).select(*MANUFACTURING_COLUMNS)


def job_order_history(keys: DataFrame | None, jobs: DataFrame, job_costs: DataFrame,
                      as_of: datetime = AS_OF, days: int = JOB_ORDER_DAYS) -> DataFrame:
    """Closed and released jobs of the key parts due on or after ``as_of - days``; five cost parts."""
    cutoff = days_before(as_of, days)
    picked = jobs.where((F.col("due_date") >= ts_literal(cutoff))
                        & F.col("status").isin(*HISTORY_STATUSES))
    picked = restrict_to_parts(picked, keys)
    return jobs_with_costs(picked, job_costs).select(*JOB_ORDER_COLUMNS)


def job_unit_costs(jobs: DataFrame, job_costs: DataFrame) -> DataFrame:
    """Every job with whether it has a cost row, its total cost and unit cost."""
    flagged = job_costs.withColumn("has_cost_row", F.lit(True))
    joined = with_job_costing(jobs_with_costs(jobs, flagged))
    return joined.select("job_number", "part_number", "revision", "status", "release_date",
                         "quantity",
                         F.coalesce(F.col("has_cost_row"), F.lit(False)).alias("has_cost_row"),
                         "total_cost", "unit_cost")


def uncosted_jobs(jobs: DataFrame, job_costs: DataFrame) -> DataFrame:
    """Closed or released jobs (any date) with no actual-cost row."""
    picked = jobs.where(F.col("status").isin(*HISTORY_STATUSES))
    return (picked.join(job_costs.select("job_number"), on="job_number", how="left_anti")
            .select("job_number", "part_number", "revision", "status", "release_date"))
