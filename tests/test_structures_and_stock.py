"""Cycles, rolled-up costs, margins and stock against plain versions on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quotecraft.operators import integrity
from quotecraft.operators.allocation import allocate_stock
from quotecraft.operators.ranges import latest_so_far, running_sum
from quotecraft.plans import bom, history
from tests.conftest import cost, dec, edge, header, item, job, line, release, rfq, write_tables


@pytest.mark.parametrize("seed", range(3))
def test_cycles_equal_brute_force_on_random_graphs(spark, folder, seed):
    rng = random.Random(seed)
    # Sparse graphs with several components, and long rings joined by links that lie on no cycle.
    links = {(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(45)} | {(50 + i, 50 + (i + 1) % 7) for i in range(7)} | {(50, 60), (60, 61), (61, 60)}
    write_tables(spark, folder, bom_edges=[edge(f"P{a:02}", f"P{b:02}", rng.randint(1, 3)) for a, b in links] * 2 + [edge("P50", "P50", crev=None)])
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)
    expected = {}
    for start in list(after):
        front, seen, length = after[start], set(after[start]), 1
        while front and start not in front:
            front = {b for a in front for b in after.get(a, ())} - seen
            seen |= front
            length += 1
        if front:
            expected[f"P{start:02}"] = length
    got = bom.bom_cycle_check(spark, folder).collect()
    assert {r.part_number: r.cycle_length for r in got} == expected and len(got) == len(expected)


def test_rolled_costs_equal_a_recursive_version(spark, folder):
    rng = random.Random(5)
    parts = [f"P{i:02}" for i in range(40)]
    links = {(a, b): rng.choice([1, 2, 0.5, 0]) for i, a in enumerate(parts[:25]) for b in rng.sample(parts[i + 1:], 2)}
    edges = [edge(a, b, q) for (a, b), q in links.items()]
    edges += [edges[0], edge("P01", "P39", 7), edge("P02", "P38", crev=None), edge("P03", "P37", None), edge("P04", "NONE")]
    edges += [edge("X", "Y"), edge("Y", "X"), edge("ABOVE", "X"), edge("ABOVE", "P30")]
    items = [item(p, std=None if p == "P36" else i + 1) for i, p in enumerate([*parts, "X", "Y", "ABOVE"])]
    items += [item("P39", facility="plant2", std=999)]
    write_tables(spark, folder, item_master=items, bom_edges=edges)
    standard = {r[0]: r[4] for r in items if r[2] == "default"}
    below = defaultdict(list)
    for parent, _, component, revision, quantity in dict.fromkeys(edges):
        below[parent].append((component if revision else None, quantity))

    def rolled(part):
        total, complete = 0.0, part in standard
        for component, quantity in below[part]:
            value, whole = rolled(component) if component in below else (standard.get(component), standard.get(component) is not None)
            total += float(value or 0) * float(quantity or 0)
            complete &= whole and quantity is not None
        return total + 2, complete  # labor and overhead are 1 each

    got = {r.part_number: r for r in bom.bom_rolled_cost(spark, folder).collect()}
    assert set(got) == set(below)
    for part in below:
        r = got[part]
        if part in ("X", "Y", "ABOVE"):
            assert (r.component_cost, r.rolled_cost, r.complete) == (None, None, False)
        else:
            value, complete = rolled(part)
            assert r.rolled_cost == pytest.approx(value) and r.component_cost == pytest.approx(value - 2)
            assert r.complete == complete and r.standard_cost == standard[part]


def test_margin_takes_the_latest_job_by_the_time_of_the_order(spark, folder):
    write_tables(spark, folder, jobs=[job("J1", "P", released="2025-01-01T08:00:00", qty=2), job("J2", "P", released="2025-01-01T08:00:00", rev="02"),
                                      job("J3", "p ", released="2025-03-01T00:00:00"), job("J4", "P", released="2025-02-01", status="OPEN"),
                                      job("J5", "P", released=None, due="2025-01-01")],
                 job_costs=[cost("J1", 10), cost("J2", 6), cost("J3", 8), cost("J4", 1), cost("J5", 1)],
                 so_headers=[header("S1", "2025-01-01T07:59:59"), header("S2", "2025-01-01T08:00:00"), header("S3", "2025-03-01"), header("S4", None)],
                 so_lines=[line("S1", "001", "P"), line("S2", "001", "P"), line("S3", "001", "P"), line("S3", "002", "Q"), line("S4", "001", "P"),
                           line("S3", "003", "P", qty=0)],
                 so_releases=[release(f"S{i}", "001", "000", 10) for i in range(1, 5)] + [release("S3", n, "000", 4) for n in ("002", "003")])
    got = {(r.so_number, r.line_number): (r.job_number, r.unit_cost, r.margin) for r in history.margin_at_sale(spark, folder).collect()}
    none = (None, None, None)
    assert got == {("S1", "001"): none, ("S2", "001"): ("J2", 6.0, 0.4), ("S3", "001"): ("J3", 8.0, pytest.approx(0.2)),
                   ("S3", "002"): none, ("S3", "003"): ("J3", 8.0, 0.0), ("S4", "001"): none}


def test_running_values_cross_ranges(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot", "hot", "hot", "cold", None]), i, rng.choice([None, rng.randint(1, 9)])) for i in range(600)]
    table = spark.createDataFrame(rows, "g string, at long, v long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the small table in several ranges
    try:
        sums = {(r.g, r.at): r.total for r in running_sum(table, ["g"], ["at"], "v", "total").collect()}
        latest = {(r.g, r.at): r.latest for r in latest_so_far(table, ["g"], ["at"], "v", "latest").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in ("hot", "cold", None):
        total, last = 0, None
        for _, at, v in (r for r in rows if r[0] == g):
            total, last = total + (v or 0), v or last
            assert (sums[g, at], latest[g, at]) == (total, last)


def test_stock_is_given_in_order_and_never_twice(spark):
    rng = random.Random(7)
    wanted = [(f"Q{q:02}", part, rev, float(rng.randint(1, 9))) for q in range(30) for part, rev in (("A", "01"), ("B", "01"), ("C", None)) if rng.random() < 0.7]
    stock = [("A", "01", "default", 40.5), ("A", "01", "plant2", 20.0), ("B", "01", "plant2", 500.0), ("D", "01", "default", 5.0)]
    expected, left = {}, {s[:3]: s[3] for s in stock}
    for quote, part, rev, need in wanted:
        for place in ("default", "plant2"):
            gives = min(need, left.get((part, rev, place), 0.0))
            if gives > 0:
                expected[quote, part, rev, place] = gives
                left[part, rev, place] -= gives
                need -= gives
        if need > 0:
            expected[quote, part, rev, None] = need
    got = allocate_stock(spark.createDataFrame(wanted, "quote_number string, component_part string, component_revision string, required_qty double"),
                         spark.createDataFrame(stock, "component_part string, component_revision string, facility string, free double")).collect()
    assert {tuple(r)[:4]: r.allocated_qty for r in got} == pytest.approx(expected) and len(got) == len(expected)


def test_allocation_adds_up_to_the_material_needs(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01", "4", "Q1"), rfq(2, "A", "01", "3", "Q2")],
                 item_master=[item("A"), item("B"), (*item("C")[:6], dec(5), dec(1), dec(1), *item("C")[9:])],
                 bom_edges=[edge("A", "B", 2), edge("A", "C", 1)])
    got = sorted((r.quote_number, r.component_part, r.facility or "", r.allocated_qty) for r in bom.stock_allocation(spark, folder).collect())
    assert got == [("Q1", "B", "", 7.0), ("Q1", "B", "default", 1.0), ("Q1", "C", "default", 4.0),
                   ("Q2", "B", "", 6.0), ("Q2", "C", "", 2.0), ("Q2", "C", "default", 1.0)]


def test_keys_are_dealt_before_they_are_counted(spark, capsys):
    rows = spark.range(100).selectExpr("cast(id as string) as job_number", "id as quantity")
    for checked in (integrity.duplicate_keys(rows, "jobs", ("job_number",)),
                    integrity.orphan_keys(rows, rows, "jobs", ("job_number",), ("job_number",))):
        checked.explain()
        plan = capsys.readouterr().out
        # Plans read from the top down, so what runs before a shuffle stands below it.
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]
