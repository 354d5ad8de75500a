"""Hand-built cases for the part summary and the jobs built on it."""

from __future__ import annotations

from datetime import date

import pytest
from quotecraft.plans import summaries
from tests.conftest import cost, header, item, job, line, release, rfq, write_tables


def test_unknown_part_gets_defaults(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "NOPE", qty=None)])
    r = summaries.part_summary(spark, folder).collect()[0]
    assert r.current_revision == "05" and r.rfq_qty == 0 and r.total_builds == 0
    assert r.builds_by_revision == {} and r.recent_sales_orders == []
    assert r.annual_revenue == {y: 0.0 for y in range(2021, 2027)}
    assert r.recent_so_date is None and r.estimated_margin == 0.0
    assert (r.risk_by_potential, r.risk_by_avg_annual) == ("Low", "Low")


def test_first_line_gives_revision_and_quantity(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P", None, "5"), rfq(2, "p ", "b", "9"),
                                           rfq(3, "Q", "A", "TBD"), rfq(4, "R", None, " -7.9 ")])
    got = {r.part_number: (r.current_revision, r.rfq_qty)
           for r in summaries.rfq_first_lines(spark, folder).collect()}
    assert got == {"P": ("B", 5), "Q": ("A", 0), "R": ("05", -7)}


def test_quote_value_and_margin(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P", qty="100")], item_master=[item("P")],
                 jobs=[job("J1", "P", released="2025-01-01"), job("J2", "P", released="2025-01-02")],
                 job_costs=[cost("J1", 5), cost("J2", 20)],
                 so_headers=[header("S1", "2025-03-01")], so_lines=[line("S1", "001", "P", qty=40)],
                 so_releases=[release("S1", "001", "000", 1000)])
    r = summaries.part_summary(spark, folder).collect()[0]
    assert r.recent_unit_price == 25.0 and r.avg_cost == 20.0
    assert r.potential_revenue == 2500.0 and r.estimated_margin == 0.2
    assert r.risk_by_potential == "Medium"
    assert r.builds_by_revision == {"01": 2} and r.total_builds == 2


def test_five_free_sales_hide_an_older_priced_one(spark, folder):
    lines, rels, heads = [], [], []
    for i in range(6):
        so = f"S{i}"
        heads.append(header(so, f"2025-0{i + 1}-01"))
        lines.append(line(so, "001", "P", qty=2))
        rels.append(release(so, "001", "000", 100 if i == 0 else 0))
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], so_headers=heads, so_lines=lines,
                 so_releases=rels)
    r = summaries.recent_sales_by_part(spark, folder).collect()[0]
    assert len(r.recent_sales_orders) == 5 and r.recent_sales_orders[0].so_number == "S5"
    assert (r.recent_unit_price, r.recent_so_date, r.recent_so_qty) == (0.0, None, 0)
    assert r.sales_line_count == 6
    assert summaries.quote_value(spark, folder).collect()[0].estimated_margin == 0.0


def test_fractional_quantity_is_truncated_in_the_summary(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], so_headers=[header("S1", "2025-02-03")],
                 so_lines=[line("S1", "001", "P", qty=2.5)],
                 so_releases=[release("S1", "001", "000", 100)])
    r = summaries.recent_sales_by_part(spark, folder).collect()[0]
    sale = r.recent_sales_orders[0]
    assert (sale.qty, sale.unit_price, sale.order_date) == (2, 50.0, date(2025, 2, 3))
    assert r.recent_so_date == date(2025, 2, 3)


def test_half_a_cent_rounds_up_whatever_its_binary_value(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], so_headers=[header("S1")], so_lines=[line("S1", "001", "P", qty=185)],
                 so_releases=[release("S1", "001", "000", "662049.325")])
    assert summaries.recent_sales_by_part(spark, folder).first().recent_unit_price == 3578.65  # 3578.645 exactly


def test_annual_mean_over_six_buckets(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], so_headers=[header("S1", "2024-05-01"),
                                                                     header("S2", "2027-01-01")],
                 so_lines=[line("S1", "001", "P"), line("S2", "001", "P")],
                 so_releases=[release("S1", "001", "000", 60000), release("S2", "001", "000", 1)])
    tier = summaries.avg_annual_revenue_tier(spark, folder).collect()[0]
    assert (tier.avg_annual_revenue, tier.risk_by_avg_annual) == (10000.0, "Medium")
    years = {r.year: r.revenue for r in summaries.annual_revenue_by_part(spark, folder).collect()}
    assert years == {2021: 0.0, 2022: 0.0, 2023: 0.0, 2024: 60000.0, 2025: 0.0, 2026: 0.0}


def test_summary_text_block(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], so_headers=[header("S1", "2025-02-03")],
                 so_lines=[line("S1", "001", "P", qty=3)],
                 so_releases=[release("S1", "001", "000", 1234567.5)])
    text = summaries.part_summary_text(spark, folder).collect()[0].summary_text
    assert text == ("Part # P\nBuilt 0 times in the past 5 years for an avg cost of $0.00\n"
                    "The previous 5 sales orders (out of 1 total) were:\n"
                    "OrderDate\tOrderedQty\tSalesOrderNumber\tUnitPrice\n"
                    "2025-02-03\t3\t\tS1\t\t\t411522.50\n")


def test_single_part_summary_for_part_not_on_rfq(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "Q")], jobs=[job("J1", "P", released="2024-01-01")])
    rows = summaries.single_part_summary(spark, folder, part="p ").collect()
    assert len(rows) == 1 and rows[0].part_number == "P" and rows[0].total_builds == 1


def test_all_parts_and_quote_summaries(spark, folder):
    write_tables(spark, folder,
                 rfq_lines=[rfq(1, "P", "A", "3", "Q1"), rfq(2, "P", "B", "7", "Q2"),
                            rfq(3, "X", None, "1", "Q2")],
                 item_master=[item("P", "A"), item("P", "B"), item("R")],
                 so_headers=[header("S1")], so_lines=[line("S1", "001", "P", qty=1)],
                 so_releases=[release("S1", "001", "000", 10)])
    every = {r.part_number: r for r in summaries.all_parts_summary(spark, folder).collect()}
    assert set(every) == {"P", "R"} and every["R"].current_revision == "05"
    per_quote = {(r.quote_number, r.part_number): r
                 for r in summaries.quote_part_summary(spark, folder).collect()}
    assert per_quote[("Q1", "P")].rfq_qty == 3 and per_quote[("Q2", "P")].rfq_qty == 7
    assert per_quote[("Q2", "P")].potential_revenue == 70.0
    totals = {r.quote_number: r for r in summaries.quote_totals(spark, folder).collect()}
    assert (totals["Q2"].part_count, totals["Q2"].sold_parts, totals["Q2"].unpriced_parts) == (2, 1, 1)
    assert totals["Q2"].potential_revenue == 70.0


def test_extended_fields(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P", "01", "10")], item_master=[item("P")],
                 jobs=[job("J1", "P", released="2025-01-01", qty=2), job("J2", "P", released="2025-02-01")],
                 job_costs=[cost("J1", 30), cost("J2", 12)],
                 so_headers=[header("S1")], so_lines=[line("S1", "001", "P", qty=4)],
                 so_releases=[release("S1", "001", "000", 100)])
    r = summaries.part_summary_extended(spark, folder).collect()[0]
    assert r.avg_cost_current_revision == 15.0 and r.recent_unit_cost == 12.0
    assert r.recent_total_value == 100.0 and r.unit_margin == 13.0 and r.total_margin == 130.0


def test_summary_json_column_keeps_nulls(spark, folder):
    import json

    from quotecraft.operators.summary import summary_json

    write_tables(spark, folder, rfq_lines=[rfq(1, "P")])
    row = summary_json(summaries.part_summary(spark, folder, write=False)).collect()[0]
    record = json.loads(row.summary_json)
    assert record["recent_so_date"] is None and record["recent_sales_orders"] == []
    assert record["annual_revenue"]["2026"] == 0.0
