"""Job costs looked at before quotes rely on them: forecasts per part, and jobs far from the usual cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecraft.functions.times import ts_literal
from quotecraft.operators.manufacturing import job_unit_costs
from quotecraft.operators.medians import exact_medians
from quotecraft.operators.routing import labor_estimates
from quotecraft.params import AS_OF, years_before
from quotecraft.plans.common import inputs
from quotecraft.sources.erp import ErpTables

# Latest jobs of a part that its forecast rests on.
FORECAST_JOBS = 20
# Rounding in a division must not turn exactly three times the usual cost into more.
_ROUNDING = 1e-12


def _closed_costs(erp: ErpTables) -> DataFrame:
    """Closed jobs with a positive quantity and a unit cost."""
    return job_unit_costs(erp.jobs, erp.job_costs).where(
        (F.col("status") == "CLOSED") & (F.col("quantity") > 0) & F.col("unit_cost").isNotNull()
        & F.col("part_number").isNotNull())


def cost_forecast(spark: SparkSession, base: str, origin: datetime = years_before(AS_OF, 1),
                  recent: int = FORECAST_JOBS) -> DataFrame:
    """Unit cost expected of each part in the year from ``origin``, beside the median of what it then was.

    The forecast is the median of the part's ``recent`` latest jobs before ``origin``, which
    scrap and unposted costs hardly move.  Later jobs have no part in it.
    """
    costs = _closed_costs(inputs(spark, base)).where(F.col("release_date").isNotNull())
    start, end = ts_literal(origin), ts_literal(years_before(origin, -1))
    earlier = costs.where(F.col("release_date") < start)
    latest = Window.partitionBy("part_number").orderBy(F.desc("release_date"), F.desc("job_number"))
    expected = (earlier.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= recent)
                .groupBy("part_number").agg(F.median("unit_cost").alias("forecast_unit_cost")))
    counts = earlier.groupBy("part_number").agg(F.count("*").alias("job_count"))
    actual = exact_medians(costs.where((F.col("release_date") >= start) & (F.col("release_date") < end)),
                           "part_number", "unit_cost")
    return counts.join(expected, "part_number").join(actual, "part_number", "left").select(
        "part_number", "job_count", "forecast_unit_cost", F.col("median").alias("actual_unit_cost"))


def job_cost_anomalies(spark: SparkSession, base: str, factor: float = 3.0, min_jobs: int = 5) -> DataFrame:
    """Closed jobs that cost over ``factor`` times the part's median unit cost, or under that part of it.

    Parts with fewer than ``min_jobs`` such jobs have no usual cost to compare with.
    """
    costs = _closed_costs(inputs(spark, base))
    usual = exact_medians(costs, "part_number", "unit_cost").where((F.col("total") >= min_jobs) & (F.col("median") > 0))
    ratio = F.col("unit_cost") / F.col("median")
    anomaly = F.when(ratio > factor * (1 + _ROUNDING), "high").when(ratio * factor < 1 - _ROUNDING, "low")
    return costs.join(usual, "part_number").select(
        "job_number", "part_number", "revision", "release_date", "unit_cost", F.col("median").alias("typical_unit_cost"),
        ratio.alias("ratio"), F.col("total").alias("part_jobs"), anomaly.alias("anomaly")).where("anomaly is not null")


def labor_cost_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Labor cost per unit of each part as its routing hours and other parts' costs suggest, beside the actual one."""
    erp = inputs(spark, base)
    return labor_estimates(erp.jobs, erp.job_costs, erp.operations)
