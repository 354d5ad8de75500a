"""Approximate screening jobs: distinct RFQ parts, unit-cost quantiles, heaviest parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators import approx
from quotecraft.operators.manufacturing import job_unit_costs
from quotecraft.plans.common import inputs


def approx_rfq_distinct_parts(spark: SparkSession, base: str) -> DataFrame:
    return approx.distinct_parts_per_quote(inputs(spark, base).rfq)


def approx_unit_cost_quantiles(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    costed = job_unit_costs(erp.jobs, erp.job_costs).where(
        (F.col("status") == "CLOSED") & F.col("unit_cost").isNotNull())
    return approx.unit_cost_quantiles(costed)


def approx_top_parts_by_jobs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return approx.top_parts_by_jobs(inputs(spark, base).jobs, k)
