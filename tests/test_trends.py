"""Customer prices, cost splits and late jobs, with hand-worked values."""

from __future__ import annotations

from decimal import Decimal

from quotecraft.plans import trends
from tests.conftest import dec, header, job, line, release, ts, write_tables


def test_customer_prices_are_weighted_by_quantity(spark, folder):
    write_tables(spark, folder,
                 so_headers=[header("S1", "2024-02-01"), header("S2", "2024-03-01", name="Other Name"), header("S3", "2021-11-30")],
                 so_lines=[line("S1", "001", "P", qty=1), line("S1", "002", "p ", qty=3), line("S2", "001", "P", qty=0), line("S3", "001", "P")],
                 so_releases=[release("S1", "001", "000", 10), release("S1", "002", "000", 6), release("S2", "001", "000", 5),
                              release("S3", "001", "000", 1)])
    rows = trends.customer_price_history(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("000001", "P", 2024, 3, Decimal(4), Decimal(21), 4.0)]


def test_cost_shares_add_up(spark, folder):
    write_tables(spark, folder, jobs=[job("J1", "P", qty=2), job("J2", "P", qty=3, rev="02"), job("J3", "P"), job("J4", "P", status="OPEN")],
                 job_costs=[("J1", *map(dec, (1, 2, 3, 4, 0, 0))), ("J2", *map(dec, (9, 0, 0, 0, 0, 1))), ("J3", None, *map(dec, (1, 1, 1, 1, 1))),
                            ("J4", *map(dec, (1, 1, 1, 1, 1, 1)))])
    row = trends.cost_part_trend(spark, folder).first()
    assert tuple(row) == ("P", 2025, 2, 20.0, 4.0, 0.5, 0.1, 0.15, 0.2, 0.0, 0.05)


def test_late_jobs_count_calendar_days(spark, folder, tmp_path):
    write_tables(spark, folder, jobs=[job("J1", "P", released="2025-01-05 00:00:01", due="2025-01-04 23:00:00"), job("J2", "P", due="2025-01-01 00:00:00"),
                                      job("J3", "P", released="2025-02-04", due="2025-02-01"), job("J4", "Q", due="2025-03-01")])
    rows = trends.late_job_report(spark, folder, out=str(tmp_path / "late")).collect()
    assert [tuple(r) for r in rows] == [("P", "000001", 3, 2, 2.0, 3, ts("2025-02-04"))]
    assert sorted(r.job_number for r in spark.read.parquet(str(tmp_path / "late" / "late_jobs")).collect()) == ["J1", "J3"]
