"""Hand-built cases for the outlier-trimmed average cost."""

from __future__ import annotations

import pytest

from quotecraft.plans import history, summaries
from tests.conftest import cost, item, job, rfq, write_tables


def _jobs(costs, part="P", rev="01", start=1):
    jobs, rows = [], []
    for i, c in enumerate(costs, start=start):
        number = f"J{i:03d}"
        jobs.append(job(number, part, rev, released=f"2025-01-{i:02d}"))
        rows.append(cost(number, c))
    return jobs, rows


@pytest.mark.parametrize("costs,avg,count", [
    ([10], None, None),
    ([10, 20, 900], 460.0, 2),
    ([None, None, 10, 20], 15.0, 3),
])
def test_trim_keeps_ranks_two_to_nine(spark, folder, costs, avg, count):
    jobs, rows = _jobs(costs)
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")], jobs=jobs,
                 job_costs=rows)
    r = history.average_cost(spark, folder).collect()[0]
    assert (r.average_cost, r.job_count) == (avg, count)


def test_eleven_jobs_drop_oldest_then_both_ends(spark, folder):
    jobs, rows = _jobs([500] + list(range(1, 10)) + [1000])
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")], jobs=jobs,
                 job_costs=rows)
    r = history.average_cost(spark, folder).collect()[0]
    assert (r.average_cost, r.job_count) == (5.5, 8)
    ranks = {x.job_number: x for x in history.trimmed_cost_jobs(spark, folder).collect()}
    assert "J001" not in ranks and len(ranks) == 10
    assert sum(x.kept for x in ranks.values()) == 8


def test_ranking_is_per_part_but_mean_per_revision(spark, folder):
    a_jobs, a_costs = _jobs([10, 20], rev="A")
    b_jobs, b_costs = _jobs([30, 50], rev="B", start=3)
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")],
                 item_master=[item("P", "A"), item("P", "B")],
                 jobs=a_jobs + b_jobs, job_costs=a_costs + b_costs)
    got = {r.revision: (r.average_cost, r.job_count) for r in history.average_cost(spark, folder).collect()}
    assert got == {"A": (20.0, 1), "B": (40.0, 2)}
    figures = summaries.part_cost_figures(spark, folder).collect()[0]
    assert figures.avg_cost == 30.0


def test_cutoff_is_strict_and_needs_cost_row_and_quantity(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")], jobs=[
        job("J1", "P", released="2021-12-01"), job("J2", "P", released="2025-01-01"),
        job("J3", "P", released="2025-01-02", qty=0), job("J4", "P", released="2025-01-03"),
        job("J5", "P", released="2025-01-04"), job("J6", "P", released="2025-01-05", status="RELEASED")],
        job_costs=[cost("J1", 1), cost("J2", 10), cost("J3", 10), cost("J5", 30), cost("J6", 1)])
    ranked = {r.job_number for r in history.trimmed_cost_jobs(spark, folder).collect()}
    assert ranked == {"J2", "J5"}


def test_item_rows_without_jobs_keep_nulls(spark, folder):
    write_tables(spark, folder, item_master=[item("P", "01", "default"), item("P", "01", "Plant2 ")])
    rows = history.average_cost_all_parts(spark, folder).collect()
    assert sorted(r.facility for r in rows) == ["default", "plant2"]
    assert all(r.average_cost is None and r.job_count is None for r in rows)
