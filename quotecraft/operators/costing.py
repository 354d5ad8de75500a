"""Trimmed average job cost.

For each part, the ten latest qualifying closed jobs (across revisions) are
ranked by unit cost; ranks 2 to 9 survive the outlier trim, and the mean unit
cost of the survivors is reported per (part, revision).  The cheapest job
always goes; the dearest goes only when there are ten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.functions.money import COST_PARTS, total_of, unit_cost
from quotecraft.functions.times import ts_literal
from quotecraft.operators.keys import restrict_to_parts
from quotecraft.params import AS_OF, HISTORY_YEARS, KEEP_RANKS, RECENT_JOBS, years_before

AVERAGE_COST_COLUMNS = ("part_number", "revision", "facility", "description", "standard_cost",
                        "average_cost", "job_count")


def qualifying_jobs(jobs: DataFrame, job_costs: DataFrame, cutoff: datetime) -> DataFrame:
    """Closed jobs released strictly after ``cutoff`` with a non-zero quantity and a cost row."""
    picked = jobs.where((F.col("status") == "CLOSED") & (F.col("quantity") != 0)
                        & (F.col("release_date") > ts_literal(cutoff)))
    costed = picked.join(job_costs, on="job_number", how="inner")
    return costed.select("job_number", "part_number", "revision", "release_date",
                         unit_cost(total_of(COST_PARTS), F.col("quantity")).alias("unit_cost"))


def rank_recent_jobs(qualifying: DataFrame, recent: int = RECENT_JOBS,
                     keep: tuple[int, int] = KEEP_RANKS) -> DataFrame:
    """The ``recent`` latest jobs per part with their recency and cost ranks and the trim flag.

    The recency filter is a rank limit on a per-part window, which Spark
    applies before the shuffle as well as after it, so a hot part with
    millions of jobs sends at most ``recent`` rows per map task.
    """
    by_recency = Window.partitionBy("part_number").orderBy(
        F.col("release_date").desc(), F.col("job_number").desc())
    by_cost = Window.partitionBy("part_number").orderBy(
        F.col("unit_cost").asc_nulls_first(), F.col("job_number").asc())
    recent_jobs = (qualifying.withColumn("recency_rank", F.row_number().over(by_recency))
                   .where(F.col("recency_rank") <= recent))
    ranked = recent_jobs.withColumn("cost_rank", F.row_number().over(by_cost))
    return ranked.withColumn("kept", F.col("cost_rank").between(keep[0], keep[1]))


def trimmed_averages(ranked: DataFrame) -> DataFrame:
    """Mean unit cost (NULLs skipped) and job count of the kept jobs, per (part, revision)."""
    return (ranked.where("kept").groupBy("part_number", "revision")
            .agg(F.avg("unit_cost").alias("average_cost"), F.count(F.lit(1)).alias("job_count")))


def part_averages(keys: DataFrame | None, jobs: DataFrame, job_costs: DataFrame,
                  cutoff: datetime, recent: int = RECENT_JOBS,
                  keep: tuple[int, int] = KEEP_RANKS) -> DataFrame:
    """Trimmed averages for the key parts' jobs released after ``cutoff``."""
    picked = restrict_to_parts(jobs, keys)
    return trimmed_averages(rank_recent_jobs(qualifying_jobs(picked, job_costs, cutoff),
                                             recent, keep))


def items_with_average_cost(items: DataFrame, averages: DataFrame) -> DataFrame:
    """Item-master rows beside their (part, revision)'s trimmed average; NULLs when none."""
    return (items.join(averages, on=["part_number", "revision"], how="left")
            .select(*AVERAGE_COST_COLUMNS))


def average_cost(keys: DataFrame | None, items: DataFrame, jobs: DataFrame,
                 job_costs: DataFrame, as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                 recent: int = RECENT_JOBS, keep: tuple[int, int] = KEEP_RANKS) -> DataFrame:
    """Standard cost beside the trimmed average job cost for the key parts' item rows."""
    averages = part_averages(keys, jobs, job_costs, years_before(as_of, years), recent, keep)
    return items_with_average_cost(restrict_to_parts(items, keys), averages)


def trimmed_cost_jobs(jobs: DataFrame, job_costs: DataFrame, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS, recent: int = RECENT_JOBS,
                      keep: tuple[int, int] = KEEP_RANKS) -> DataFrame:
    """Every part's recent qualifying jobs with recency rank, cost rank and whether kept."""
    ranked = rank_recent_jobs(qualifying_jobs(jobs, job_costs, years_before(as_of, years)),
                              recent, keep)
    return ranked.select("job_number", "part_number", "revision", "release_date", "unit_cost",
                         F.col("recency_rank").cast("int"), F.col("cost_rank").cast("int"),
                         "kept")
