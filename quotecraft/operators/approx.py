"""Approximate statistics with stated error bounds, all as mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch (log2 of its registers).  Its standard error is 0.8%, so the 5%
# error budget is six standard deviations; sets of up to some thousand values are kept as lists,
# whose counts are exact.
DISTINCT_LOG_REGISTERS = 14
# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_parts_per_quote(rfq: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct part numbers per quote, plus a total row with a NULL quote."""
    return (rfq.rollup("quote_number")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("part_number", log_registers))
                 .cast("double").alias("estimated_parts")))


def unit_cost_quantiles(costed_jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per part: exact job count and sketched median and 90th percentile of unit cost."""
    q = F.percentile_approx("unit_cost", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (costed_jobs.groupBy("part_number")
            .agg(F.count(F.lit(1)).alias("job_count"), q.alias("q"))
            .select("part_number", "job_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def top_parts_by_jobs(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parts with the most jobs.

    Counts are exact hash aggregates with a map-side partial phase, so a part
    holding a third of all jobs costs one counter per map task; exact counts
    meet any over-estimate bound.  The top-k is taken without a global sort.
    """
    counts = jobs.groupBy("part_number").agg(F.count(F.lit(1)).alias("estimated_jobs"))
    return counts.orderBy(F.col("estimated_jobs").desc(), F.col("part_number")).limit(k)
