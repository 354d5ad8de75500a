"""What a part cost to make when it was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.ranges import latest_so_far

MARGIN_COLUMNS = ("so_number", "line_number", "part_number", "order_date", "unit_price", "job_number", "release_date",
                  "unit_cost", "margin")


def margin_at_sale(sold: DataFrame, costed: DataFrame) -> DataFrame:
    """Each line of ``sold`` with its part's latest job released by the order date (MARGIN_COLUMNS).

    ``costed`` has job_number, part_number, release_date and unit_cost.  Jobs and lines are put in one
    order of time, jobs first at the same moment, and the latest job is carried on to the lines
    after it; so lines are neither lost nor repeated, and a part with very many is split.
    """
    job = F.struct("job_number", "release_date", "unit_cost")
    events = sold.select("part_number", F.col("order_date").alias("moment"), "so_number", "line_number", "unit_price").unionByName(
        costed.select("part_number", F.col("release_date").alias("moment"), job.alias("job"), "job_number"), allowMissingColumns=True)
    # At one moment the jobs come before the lines, which have no job_number.
    events = events.withColumn("is_line", F.col("so_number").isNotNull())
    carried = latest_so_far(events, ["part_number"], ["moment", "is_line", "job_number", "so_number", "line_number"], "job", "latest")
    cost, price = F.col("latest.unit_cost"), F.col("unit_price")
    margin = F.when(F.col("latest").isNotNull(), F.when(price > 0, 1 - cost / price).otherwise(F.lit(0.0)))
    return carried.where("is_line").withColumn("latest", F.when(F.col("moment").isNotNull(), F.col("latest"))).select(
        "so_number", "line_number", "part_number", F.col("moment").alias("order_date"), "unit_price", "latest.*", margin.alias("margin"))
