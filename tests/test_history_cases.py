"""Hand-built cases for keys, item matching, manufacturing and sales history."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quotecraft.plans import history, rfq
from tests.conftest import cost, header, item, job, line, release, rfq as rfq_row, ts, write_tables


def test_keys_are_normalised_and_keep_na_and_quotes(spark, folder):
    write_tables(spark, folder, rfq_lines=[
        rfq_row(1, "00123"), rfq_row(2, "00123 "), rfq_row(3, "  "), rfq_row(4, None),
        rfq_row(5, "NA"), rfq_row(6, "A'B"), rfq_row(7, "abc  ")])
    keys = {r.part_number for r in rfq.rfq_part_keys(spark, folder).collect()}
    assert keys == {"00123", "NA", "A'B", "ABC"}
    counts = {r.part_number: r.line_count for r in rfq.rfq_part_keys(spark, folder).collect()}
    assert counts["00123"] == 2


def test_profile_counts_null_rows_but_not_null_parts(spark, folder):
    write_tables(spark, folder, rfq_lines=[
        rfq_row(1, "0012-00001-ht "), rfq_row(2, "0012-00001-HT"), rfq_row(3, None),
        rfq_row(4, "x", quote="Q2")])
    got = {r.quote_number: (r.rfq_rows, r.unique_parts) for r in rfq.rfq_profile(spark, folder).collect()}
    assert got == {"Q1": (3, 1), "Q2": (1, 1)}


def test_load_validation_reasons(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[
        rfq_row(1, "p1", qty=" 12 "), rfq_row(2, "p2", qty="TBD"), rfq_row(3, "p3", qty="1,500"),
        rfq_row(4, None, qty="5"), rfq_row(5, "p5", qty=None), rfq_row(6, "p6", qty="-2.50"),
        rfq_row(7, "p7", qty="-")])
    out = str(tmp_path / "validation")
    got = {r.rfq_row: r for r in rfq.rfq_load_validation(spark, folder, out=out).collect()}
    assert got[1].quantity_value == Decimal("12.00000") and got[1].valid
    assert got[2].reason == "bad_quantity" and got[3].reason == "bad_quantity"
    assert got[4].reason == "missing_part" and not got[4].valid
    assert got[5].valid and got[5].quantity_value is None
    assert got[6].quantity_value == Decimal("-2.50000")
    assert got[7].reason == "bad_quantity"
    assert spark.read.parquet(f"{out}/clean").count() == 3
    assert spark.read.parquet(f"{out}/quarantine").count() == 4


def test_latest_order_is_by_number_not_date(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P")], item_master=[item("P")],
                 so_headers=[header("00000009", "2001-01-01"), header("00000010", "1995-01-01")],
                 so_lines=[line("00000009", "001", "P", price=5), line("00000010", "001", "P", price=7)])
    rows = history.rfq_part_match(spark, folder, out=f"{folder}/match").collect()
    assert [(r.so_number, r.so_price) for r in rows] == [("00000010", Decimal("7.00000"))]


def test_unknown_part_gives_no_match_row(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "NOPE")], item_master=[item("P")])
    assert history.rfq_part_match(spark, folder, out=f"{folder}/match").count() == 0


def test_padding_and_case_match_and_cutoff_is_inclusive(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "p")], jobs=[
        job("J1", "p ", "04 ", released="2021-12-01", status="closed  "),
        job("J2", "P", released="2021-11-30 23:59:59"),
        job("J3", "P", released="2024-01-01", status="Released"),
        job("J4", "P", released="2024-01-01", status="OPEN")],
        job_costs=[cost("J1 ", 100)])
    got = {r.job_number: r for r in history.manufacturing_history(spark, folder).collect()}
    assert set(got) == {"J1", "J3"}
    assert got["J1"].revision == "04" and got["J1"].status == "CLOSED"
    assert got["J1"].total_cost == 100.0
    assert got["J3"].labor is None and got["J3"].total_cost is None


def test_zero_quantity_and_null_cost_part(spark, folder):
    write_tables(spark, folder, jobs=[job("J1", "P", qty=0), job("J2", "P", qty=4)],
                 job_costs=[cost("J1", 50), cost("J2", 40, other=None)])
    got = {r.job_number: r for r in history.job_unit_costs(spark, folder).collect()}
    assert got["J1"].unit_cost is None and got["J1"].total_cost == 50.0
    assert got["J2"].total_cost is None and got["J2"].has_cost_row


def test_uncosted_jobs(spark, folder):
    write_tables(spark, folder, jobs=[job("J1", "P"), job("J2", "P", status="RELEASED"),
                                      job("J3", "P", status="OPEN")],
                 job_costs=[cost("J1", 5)])
    assert [r.job_number for r in history.uncosted_jobs(spark, folder).collect()] == ["J2"]


def test_last_release_values_the_line(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P")],
                 so_headers=[header("S1")], so_lines=[line("S1", "001", "P", qty=4),
                                                     line("S1", "002", "P", qty=0),
                                                     line("S1", "003", "P", qty=2.5)],
                 so_releases=[release("S1", "001", "000", 100), release("S1", "001", "001", 60),
                              release("S1", "001", "001", 60), release("S1", "002", "000", 10),
                              release("S1", "003", "000", 100)])
    sales = {r.line_number: r for r in history.sales_history(spark, folder).collect()}
    assert sales["001"].total_value == Decimal("60.00000") and sales["001"].unit_price == 15.0
    assert sales["002"].unit_price == 0.0
    assert sales["003"].unit_price == 40.0
    rel = sorted((r.line_number, r.release_number, float(r.total_value))
                 for r in history.sales_release_history(spark, folder).collect())
    assert rel[:2] == [("001", "000", 400.0), ("001", "001", 240.0)]


def test_lines_without_release_or_header(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P")],
                 so_headers=[header("S1")],
                 so_lines=[line("S1", "001", "P"), line("S1", "002", "P"), line("S2", "001", "P")],
                 so_releases=[release("S1", "001", "000", 5), release("S2", "001", "000", 5)])
    assert [r.line_number for r in history.sales_history(spark, folder).collect()] == ["001"]
    unreleased = {(r.so_number, r.line_number): r.order_date
                  for r in history.unreleased_order_lines(spark, folder).collect()}
    assert unreleased == {("S1", "002"): ts("2025-06-01")}


def test_job_order_history_uses_due_date(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P")], jobs=[
        job("J1", "P", released="2020-01-01", due="2022-10-23"),
        job("J2", "P", released="2025-01-01", due="2022-10-22")])
    got = history.job_order_history(spark, folder)
    assert [r.job_number for r in got.collect()] == ["J1"]
    assert "total_cost" not in got.columns


def test_repeat_part_check(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P"), rfq_row(2, "Q")], item_master=[item("P")],
                 jobs=[job("J1", "P", released="2024-05-01")],
                 so_headers=[header("S1", "2023-01-01")], so_lines=[line("S1", "001", "Q")],
                 so_releases=[release("S1", "001", "000", 5)])
    got = {r.part_number: r for r in history.repeat_part_check(spark, folder).collect()}
    assert got["P"].in_item_master and got["P"].built_before and not got["P"].sold_before
    assert got["P"].last_release_date == ts("2024-05-01")
    assert not got["Q"].in_item_master and got["Q"].sold_before


@pytest.mark.parametrize("quoted,expected", [("b ", (True, "A", False)), (None, (False, "A", False))])
def test_revision_check(spark, folder, quoted, expected):
    write_tables(spark, folder, rfq_lines=[rfq_row(1, "P", rev=quoted)],
                 item_master=[item("P", "B"), item("P", "A")],
                 jobs=[job("J1", "P", "A", released="2024-05-01"), job("J0", "P", "C", released="2023-01-01")])
    r = history.rfq_revision_check(spark, folder).collect()[0]
    assert (r.revision_in_item_master, r.latest_built_revision, r.built_at_quoted_revision) == expected
