"""Unit cost estimates for the quoted parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators.manufacturing import job_unit_costs
from quotecraft.operators.prediction import predict_unit_costs
from quotecraft.plans.common import inputs, rfq_keys


def closed_costed_jobs(erp) -> DataFrame:
    return job_unit_costs(erp.jobs, erp.job_costs).where(
        (F.col("status") == "CLOSED") & F.col("unit_cost").isNotNull())


def unit_cost_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Estimated unit cost of every RFQ part, from its own jobs and those of similar parts."""
    erp = inputs(spark, base)
    return predict_unit_costs(rfq_keys(erp), erp.items, closed_costed_jobs(erp), erp.bom)
