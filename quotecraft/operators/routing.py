"""Hours that jobs took at the work centers, and what they say about work to come."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.times import ts_literal
from quotecraft.operators.medians import exact_medians
from quotecraft.params import AS_OF, HISTORY_YEARS, years_before
from quotecraft.session import frozen

HOURS = ("setup_hours", "run_hours")


def hours_by_center(operations: DataFrame) -> DataFrame:
    """One row per job and work center with its setup and run hours; missing hours count as 0."""
    return operations.groupBy("job_number", "work_center").agg(
        *[F.sum(F.coalesce(h, F.lit(0))).alias(h) for h in HOURS])


def past_operations(jobs: DataFrame, operations: DataFrame, as_of: datetime = AS_OF, years: int = HISTORY_YEARS) -> DataFrame:
    """Hours by work center of the closed jobs released in the ``years`` before ``as_of``."""
    closed = jobs.where((F.col("status") == "CLOSED") & (F.col("quantity") > 0)
                        & (F.col("release_date") >= ts_literal(years_before(as_of, years)))
                        & (F.col("release_date") < ts_literal(as_of)))
    return frozen(closed.select("job_number", "part_number", "quantity", "release_date").join(
        hours_by_center(operations), "job_number"))


def capacity_needs(required: DataFrame, past: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Hours that each quote's nodes (quote_number, part_number, required_qty) need at each work center.

    Run hours grow with the quantity; setup is needed once for each node.  Both are those of the part's
    past jobs on average.  ``monthly_hours`` is a twelfth of the center's hours in the last year.
    """
    jobs = past.groupBy("job_number", "part_number").agg(F.first("quantity").alias("quantity")).groupBy("part_number").agg(
        F.count("*").alias("jobs"), F.sum("quantity").cast("double").alias("made"))
    spent = past.groupBy("part_number", "work_center").agg(*[F.sum(h).cast("double").alias(h) for h in HOURS])
    rates = spent.join(jobs, "part_number").select("part_number", "work_center", (F.col("run_hours") / F.col("made")).alias("per_piece"),
                                                   (F.col("setup_hours") / F.col("jobs")).alias("per_job"))
    needed = required.join(rates, "part_number").groupBy("quote_number", "work_center").agg(
        F.sum(F.col("required_qty") * F.col("per_piece") + F.col("per_job")).alias("needed_hours")).where("needed_hours > 0")
    monthly = past.where(F.col("release_date") >= ts_literal(years_before(as_of, 1))).groupBy("work_center").agg(
        (F.sum(F.col("setup_hours") + F.col("run_hours")).cast("double") / 12).alias("monthly_hours"))
    return needed.join(monthly, "work_center", "left").select(
        "quote_number", "work_center", "needed_hours", F.coalesce("monthly_hours", F.lit(0.0)).alias("monthly_hours"))


def labor_estimates(jobs: DataFrame, job_costs: DataFrame, operations: DataFrame, most_centers: int = 200) -> DataFrame:
    """Each routed part's hours per unit, its actual labor cost per unit, and the cost expected from its hours.

    The cost of an hour is a shop-wide rate plus what each of the ``most_centers`` busiest work centers adds,
    by ridge regression over the parts with costed jobs.  A part's own costs are taken out of
    its estimate again, which least squares allow exactly: with leverage h, the fit without a row
    predicts (fit - h * own) / (1 - h).  The estimate is null if no other part was costed.
    """
    routed = frozen(jobs.where("quantity > 0").select("job_number", "part_number", "quantity", "status").join(
        hours_by_center(operations), "job_number"))
    per_job = routed.groupBy("job_number", "part_number", "status").agg(F.first("quantity").alias("quantity"))
    made = per_job.groupBy("part_number").agg(F.sum("quantity").cast("double").alias("made"))
    spent = routed.groupBy("part_number", "work_center").agg(F.sum("run_hours").cast("double").alias("hours"))
    labor = per_job.where("status = 'CLOSED'").join(job_costs.where("labor is not null").select("job_number", "labor"), "job_number").select(
        "part_number", (F.col("labor").cast("double") / F.col("quantity").cast("double")).alias("labor"))
    hours = spent.groupBy("part_number").agg(F.sum("hours").alias("hours")).join(made, "part_number")
    parts = frozen(hours.join(exact_medians(labor, "part_number", "labor"), "part_number", "left").select(
        "part_number", "hours", (F.col("hours") / F.col("made")).alias("hours_per_unit"), F.col("median").alias("actual_labor"),
        F.when(F.col("hours") > 0, F.col("median") * F.col("made") / F.col("hours")).alias("rate")))

    busiest = spent.groupBy("work_center").agg(F.sum("hours").alias("all")).orderBy(F.desc("all"), "work_center").limit(most_centers)
    centers = [r.work_center for r in busiest.collect()]
    size, spark = len(centers) + 1, jobs.sparkSession
    places = spark.createDataFrame(list(zip(centers, range(1, size), strict=True)), "work_center string, i int")
    shares = spent.join(places, "work_center").join(parts.where("hours > 0").select("part_number", F.col("hours").alias("all")), "part_number").select(
        "part_number", "i", (F.col("hours") / F.col("all")).alias("x"))
    inputs = frozen(parts.select("part_number", F.lit(0).alias("i"), F.lit(1.0).alias("x")).unionByName(shares).join(
        parts.select("part_number", "rate"), "part_number"))
    pairs = inputs.join(inputs.select("part_number", F.col("i").alias("j"), F.col("x").alias("z")), "part_number")

    squares, target = np.diag([1e-9] + [1.0] * (size - 1)), np.zeros(size)
    known = F.col("rate").isNotNull()
    for r in pairs.where(known).groupBy("i", "j").agg(F.sum(F.col("x") * F.col("z")).alias("v")).collect():
        squares[r.i, r.j] += r.v
    for r in inputs.where(known).groupBy("i").agg(F.sum(F.col("x") * F.col("rate")).alias("v")).collect():
        target[r.i] = r.v
    inverse = np.linalg.inv(squares)
    fitted = spark.createDataFrame(list(enumerate((inverse @ target).tolist())), "i int, weight double")
    turned = spark.createDataFrame([(i, j, v) for i, row in enumerate(inverse.tolist()) for j, v in enumerate(row)], "i int, j int, m double")
    fit = inputs.join(fitted, "i").groupBy("part_number").agg(F.sum(F.col("x") * F.col("weight")).alias("fit"))
    leverage = pairs.where(known).join(turned, ["i", "j"]).groupBy("part_number").agg(F.sum(F.col("x") * F.col("z") * F.col("m")).alias("h"))
    costed = parts.where(known).count()
    others = F.lit(costed) - known.cast("int")
    alone = F.when(known, (F.col("fit") - F.col("h") * F.col("rate")) / (1 - F.col("h"))).otherwise(F.col("fit"))
    return parts.join(fit, "part_number").join(leverage, "part_number", "left").select(
        "part_number", "hours_per_unit", "actual_labor",
        F.when(others > 0, F.greatest(alone, F.lit(0.0)) * F.col("hours_per_unit")).alias("estimated_labor"))
