"""Hand-built bill-of-material cases: purchased middles, diamonds, cycles and where-used."""

from __future__ import annotations

from pathlib import Path

import pytest

from quotecraft.operators.bom import BomDepthError
from quotecraft.plans import bom, checks
from tests.conftest import edge, item, rfq, write_tables


def test_purchased_middle_hides_the_node_but_keeps_children(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01")],
                 item_master=[item("A"), item("B", purchased="Y"), item("C")],
                 bom_edges=[edge("A", "B", 2), edge("B", "C", 3)])
    rows = sorted((r.component_part, r.bom_level, float(r.quantity), r.parent_label)
                  for r in bom.bom_cost_explosion(spark, folder).collect())
    assert rows == [("A", 0, 1.0, "A - "), ("C", 2, 3.0, "B - ")]


def test_diamond_lists_shared_node_per_parent(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01")],
                 item_master=[item(p) for p in "ABCDE"],
                 bom_edges=[edge("A", "B"), edge("A", "C"), edge("B", "D"), edge("C", "D"),
                            edge("D", "E"), edge("D", "E")])
    rows = bom.bom_explosion(spark, folder).collect()
    assert sorted(r.parent_part for r in rows if r.component_part == "D") == ["B", "C"]
    assert len([r for r in rows if r.component_part == "E"]) == 1
    depth = bom.bom_depth_by_root(spark, folder).collect()[0]
    assert (depth.max_level, depth.node_count, depth.row_count) == (3, 5, 6)
    used = {(r.part_number, r.assembly_part): r.min_depth
            for r in bom.bom_where_used(spark, folder).collect()}
    assert used == {}


def test_where_used_shortest_distance(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "E")],
                 bom_edges=[edge("A", "B"), edge("A", "E"), edge("B", "C"), edge("C", "E")])
    used = {r.assembly_part: r.min_depth for r in bom.bom_where_used(spark, folder).collect()}
    assert used == {"A": 1, "B": 2, "C": 1}


def test_cycle_fails_the_walk_and_is_reported(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01")], item_master=[item("A"), item("B")],
                 bom_edges=[edge("A", "B"), edge("B", "A"), edge("C", "C"), edge("D", "A")])
    with pytest.raises(BomDepthError):
        bom.bom_explosion(spark, folder, max_depth=10).collect()
    cycles = {(r.part_number, r.cycle_length) for r in bom.bom_cycle_check(spark, folder).collect()}
    assert cycles == {("A", 2), ("B", 2), ("C", 1)}


def test_top_level_assemblies_need_a_made_item(spark, folder):
    write_tables(spark, folder, item_master=[item("A"), item("X", purchased="Y"), item("B")],
                 bom_edges=[edge("A", "B"), edge("X", "B")])
    roots = {r.root_part for r in bom.bom_all_assemblies_cost(spark, folder).collect()}
    assert roots == {"A"}


def test_edge_integrity_issues(spark, folder):
    write_tables(spark, folder, item_master=[item("A"), item("B")],
                 bom_edges=[edge("A", "B", 2), edge("A", "B", 2), edge("A", "B", 3), edge("A", "A"),
                            edge("A", "Z", 0), edge("A", "B", 1, crev=None)])
    issues = {(r.component_part, r.component_revision, float(r.quantity), r.issue, r.copies)
              for r in checks.bom_edge_integrity(spark, folder).collect()}
    assert ("B", "01", 2.0, "repeated", 2) in issues
    assert ("B", "01", 3.0, "conflicting_quantity", 1) in issues
    assert ("A", "01", 1.0, "self_loop", 1) in issues
    assert ("Z", "01", 0.0, "zero_quantity", 1) in issues and ("Z", "01", 0.0, "missing_component", 1) in issues
    assert ("B", None, 1.0, "missing_component", 1) in issues


def test_cost_report_is_written_level_by_level(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "TOP", "01")],
                 item_master=[item(p) for p in ("TOP", "A", "B", "C")],
                 bom_edges=[edge("TOP", "C"), edge("TOP", "B"), edge("B", "A")])
    out = str(tmp_path / "report")
    bom.bom_cost_explosion(spark, folder, out=out)
    files = sorted(Path(out).glob("*.parquet"))
    written = [r.component_part for f in files for r in spark.read.parquet(str(f)).collect()]
    assert written == ["TOP", "B", "C", "A"]
