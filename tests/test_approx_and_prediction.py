"""Approximate jobs against brute force, and cost estimates against held-out history."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F
from quotecraft.plans import approx, prediction, rfq
from quotecraft.plans.common import inputs
from quotecraft.plans.history import job_unit_costs


def test_distinct_parts_within_five_percent(spark, data_dir):
    base = str(data_dir / "sf0.01")
    est = {r.quote_number: r.estimated_parts for r in approx.approx_rfq_distinct_parts(spark, base).collect()}
    exact = {r.quote_number: r.unique_parts for r in rfq.rfq_profile(spark, base).collect()}
    exact[None] = rfq.rfq_part_keys(spark, base).count()
    assert set(est) == set(exact)
    assert all(abs(est[q] - n) <= 0.05 * n for q, n in exact.items())


def test_quantiles_are_values_with_bounded_rank_error(spark, data_dir):
    base = str(data_dir / "sf0.01")
    values = collections.defaultdict(list)
    for r in job_unit_costs(spark, base).where("status = 'CLOSED' AND unit_cost IS NOT NULL").collect():
        values[r.part_number].append(r.unit_cost)
    rows = approx.approx_unit_cost_quantiles(spark, base).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = sorted(values[r.part_number])
        assert r.job_count == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - math.ceil(q * len(v))) for k in ranks) <= max(1, 0.01 * len(v))


def test_top_parts_include_every_heavy_part(spark, data_dir):
    base = str(data_dir / "sf0.01")
    jobs = inputs(spark, base).jobs
    total = jobs.count()
    counts = {r.part_number: r["count"] for r in jobs.groupBy("part_number").count().collect()}
    top = approx.approx_top_parts_by_jobs(spark, base).collect()
    assert len(top) <= 20 and len({r.part_number for r in top}) == len(top)
    assert [r.estimated_jobs for r in top] == sorted((r.estimated_jobs for r in top), reverse=True)
    heavy = {p for p, n in counts.items() if n > 0.02 * total}
    assert heavy <= {r.part_number for r in top}
    assert all(counts[r.part_number] <= r.estimated_jobs <= counts[r.part_number] + 0.001 * total for r in top)


def test_every_quoted_part_gets_an_estimate(spark, data_dir):
    got = prediction.unit_cost_prediction(spark, str(data_dir / "sf0.01"))
    assert got.where(F.col("predicted_unit_cost").isNull()).count() == 0
    assert got.count() == rfq.rfq_part_keys(spark, str(data_dir / "sf0.01")).count()
