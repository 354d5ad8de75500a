"""Labor estimates and capacity needs from routing hours, on made-up jobs."""

from __future__ import annotations

import random
from statistics import median

from quotecraft.plans import bom, screening
from tests.conftest import dec, edge, item, job, rfq, write_tables


def labor(number, amount):
    return (number, dec(amount), *[dec(0)] * 5)


def step(number, center, run, setup=0, at="010"):
    return (number, at, center, dec(setup), dec(run))


def test_labor_follows_other_parts_rates(spark, folder):
    rng = random.Random(2)
    rates = {"SAW": 30, "MILL": 90}
    jobs, costs, steps = [], [], []
    for i in range(60):
        saw, mill = rng.randint(1, 9), rng.randint(0, 9)
        jobs.append(job(f"J{i}", f"P{i:02}", qty=2))
        steps += [step(f"J{i} ", "saw ", saw), step(f"J{i}", "MILL", mill, at="020")]
        costs.append(labor(f"J{i}", saw * rates["SAW"] + mill * rates["MILL"]))
    jobs += [job("N", "NEW", qty=4, status="OPEN"), job("Z", "IDLE"), job("U", "UNROUTED")]
    steps += [step("N", "MILL", 8), step("Z", "SAW", None)]
    write_tables(spark, folder, jobs=jobs, job_costs=costs, job_operations=steps)
    rows = {r.part_number: r for r in screening.labor_cost_estimate(spark, folder).collect()}
    assert len(rows) == 62
    assert median(abs(r.estimated_labor / r.actual_labor - 1) for r in rows.values() if r.actual_labor) < 0.05
    assert rows["NEW"].actual_labor is None and rows["NEW"].hours_per_unit == 2 and abs(rows["NEW"].estimated_labor - 180) < 15
    assert rows["IDLE"].estimated_labor == 0
    # A part's own costs never reach its estimate.
    write_tables(spark, folder, jobs=jobs, job_costs=[labor("J0", 99_999), *costs[1:]], job_operations=steps)
    again = {r.part_number: r for r in screening.labor_cost_estimate(spark, folder).collect()}
    assert abs(again["P00"].estimated_labor - rows["P00"].estimated_labor) < 1e-6 and again["P01"].estimated_labor != rows["P01"].estimated_labor


def test_labor_needs_another_costed_part(spark, folder):
    write_tables(spark, folder, jobs=[job("A", "P"), job("A2", "P"), job("B", "Q")], job_costs=[labor("A", 50), labor("A2", 70)],
                 job_operations=[step("A", "SAW", 1), step("A2", "SAW", 1), step("B", "SAW", 2)])
    rows = {r.part_number: (r.actual_labor, r.estimated_labor) for r in screening.labor_cost_estimate(spark, folder).collect()}
    assert rows["P"] == (60.0, None) and rows["Q"][0] is None and abs(rows["Q"][1] - 120) < 1e-3
    assert screening.labor_cost_estimate(spark, write_tables(spark, folder)).count() == 0


def test_capacity_counts_setup_once_for_each_node(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01", "3"), rfq(2, "B", "01", "1")],
                 item_master=[item(p) for p in "ABC"] + [item("D", purchased="Y")],
                 bom_edges=[edge("A", "C", 2), edge("B", "C", 4), edge("A", "D", 1)],
                 jobs=[job("J1", "C", qty=5), job("J2", "C", qty=15, released="2026-01-01"), job("J3", "A", released="2021-11-30"), job("J4", "D")],
                 job_operations=[step("J1", "SAW", 4, 1), step("J2", "SAW", 6, 2), step("J3", "SAW", 99), step("J4", "SAW", 12)])
    rows = [tuple(r) for r in bom.quote_capacity_needs(spark, folder).collect()]
    # Ten of C at half an hour, and one setup of an hour and a half; D is bought in.
    assert rows == [("Q1", "SAW", 6.5, 8 / 12)]
