"""Cost forecasts and anomalies, material needs, part suggestions and written sheets, with hand-worked values."""

from __future__ import annotations

import random
import re
import statistics
from decimal import Decimal

import pytest

from quotecraft.operators.bom import BomDepthError
from quotecraft.operators.medians import exact_medians
from quotecraft.operators.suggestions import part_suggestions
from quotecraft.plans import bom, screening, worksheet
from quotecraft.sources.rfq import RfqInputError
from tests.conftest import cost, dec, edge, header, item, job, line, release, rfq, write_tables


def test_medians_of_groups_in_many_slices(spark):
    rng = random.Random(1)
    groups = {"large": [float(rng.randrange(900)) for _ in range(4001)], "even": [4.0, 1.0, 3.0, 2.0], "one": [7.0],
              "same": [5.0] * 50, None: [1.0, 2.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.k: (r["median"], r.total) for r in exact_medians(df, "k", "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {k: (statistics.median(v), len(v)) for k, v in groups.items() if k}


def test_forecast_ignores_later_jobs(spark, folder):
    write_tables(spark, folder,
                 jobs=[job("J1", "P", released="2024-01-01"), job("J2", "p ", released="2025-11-30", rev="02"),
                       job("J3", "P", released="2025-12-01"), job("J4", "P", released="2026-11-30"),
                       job("J5", "P", released="2026-12-01"), job("J6", "Q", released="2026-01-01"),
                       job("J7", "R", released="2025-01-01"), job("J8", "R", released="2025-02-01", qty=0)],
                 job_costs=[cost(f"J{i}", c) for i, c in enumerate((10, 20, 40, 60, 900, 5, 8, 8), 1)])
    rows = sorted(map(tuple, screening.cost_forecast(spark, folder).collect()))
    assert rows == [("P", 2, 15.0, 50.0), ("R", 1, 8.0, None)]


def test_anomalies_are_strictly_beyond_the_factor(spark, folder):
    costs = {"P": ("0.1", "0.1", "0.1", "0.3", "0.31", "0.03"), "Q": (1, 1, 1, 9)}
    jobs = [(f"{p}{i}", p, c) for p, values in costs.items() for i, c in enumerate(values)]
    write_tables(spark, folder, jobs=[job(n, p) for n, p, _ in jobs], job_costs=[cost(n, c) for n, _, c in jobs])
    rows = screening.job_cost_anomalies(spark, folder).collect()
    assert sorted((r.job_number, r.anomaly, r.part_jobs, round(r.ratio, 9)) for r in rows) == [
        ("P4", "high", 6, 3.1), ("P5", "low", 6, 0.3)]


def test_material_needs_multiply_along_all_paths(spark, folder):
    stock = list(item("SCREW"))
    stock[6:9] = dec(10), dec(5), dec(3)
    write_tables(spark, folder, rfq_lines=[rfq(1, "TOP", "01", "2"), rfq(2, "SUB", "01", "1"), rfq(3, "TOP", "01", "0", quote="Q2")],
                 item_master=[item("TOP"), item("SUB"), tuple(stock)],
                 bom_edges=[edge("TOP", "SUB", 3), edge("TOP", "SUB", 3), edge("TOP", "SCREW", 1), edge("SUB", "SCREW", 4),
                            edge("SUB", "GLUE", "0.5", crev=None), edge("SUB", "NONE", 0)])
    rows = sorted(map(tuple, bom.quote_material_needs(spark, folder).collect()))
    # SCREW: 2 * (3 * 4 + 1) for TOP and 4 for SUB; GLUE: 2 * 3 * 0.5 and 0.5.
    assert rows == [("Q1", "GLUE", None, 3.5, 0.0, 3.5), ("Q1", "SCREW", "01", 30.0, 12.0, 18.0)]


def test_material_needs_fail_on_a_cycle(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "A", "01", "1")], item_master=[item("A")],
                 bom_edges=[edge("A", "B"), edge("B", "A")])
    with pytest.raises(BomDepthError):
        bom.quote_material_needs(spark, folder, max_depth=4)


def test_cost_report_numbers_lines_in_reading_order(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "TOP", "01"), rfq(2, "SUB", "01")],
                 item_master=[item(p) for p in ("TOP", "SUB", "C", "A")],
                 bom_edges=[edge("TOP", "SUB"), edge("TOP", "C"), edge("SUB", "C", 2), edge("SUB", "A"), edge("SUB", "C", 1)])
    report = bom.bom_cost_report(spark, folder, out=str(tmp_path / "report"))
    rows = [(r.root_part, r.report_line, r.bom_level, r.component_part, int(r.quantity)) for r in report.collect()]
    assert sorted(rows) == [("SUB", 1, 0, "SUB", 1), ("SUB", 2, 1, "A", 1), ("SUB", 3, 1, "C", 1), ("SUB", 4, 1, "C", 2),
                            ("TOP", 1, 0, "TOP", 1), ("TOP", 2, 1, "C", 1), ("TOP", 3, 1, "SUB", 1), ("TOP", 4, 2, "A", 1),
                            ("TOP", 5, 2, "C", 1), ("TOP", 6, 2, "C", 2)]
    files = sorted((tmp_path / "report" / "lines").glob("*.parquet"))
    written = [(r.root_part, r.report_line) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert written == sorted(written) and len(written) == len(rows)


def _one_error(a: str, b: str) -> int | None:
    """The edits by trying every error on ``a``."""
    letters = sorted(set(b))
    tried = {a[:i] + a[i + 1:] for i in range(len(a))}
    tried |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    tried |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return 0 if a == b else 1 if b in tried else None


def test_suggestions_match_trying_every_error(spark):
    rng = random.Random(2)
    parts = sorted({"".join(rng.choice("AB1-") for _ in range(rng.randrange(1, 7))) for _ in range(150)})
    unknown, known = parts[::3], [p for i, p in enumerate(parts) if i % 3]
    plain = lambda p: re.sub("[^A-Z0-9]", "", p)
    wanted = {(u, k, _one_error(plain(u), plain(k))) for u in unknown for k in known if plain(u) and plain(k)}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "part_number string")
    found = part_suggestions(frame(unknown), frame(known)).collect()
    assert sorted(map(tuple, found)) == sorted(w for w in wanted if w[2] is not None)


def test_worksheet_prices_every_typed_line(spark, folder, tmp_path):
    write_tables(spark, folder, item_master=[item("007"), item("NA")],
                 jobs=[job(f"J{i}", "007", released=f"2025-01-0{i}") for i in (1, 2, 3)],
                 job_costs=[cost(f"J{i}", 10 * i) for i in (1, 2, 3)],
                 so_headers=[header("S1")], so_lines=[line("S1", "001", "007", qty=2)], so_releases=[release("S1", "001", "000", 30)])
    typed = tmp_path / "typed"
    typed.mkdir()
    head = "rfq_row,quote_number,Part No,revision,quantity\n"
    (typed / "a.csv").write_text(head + "1,Q1,007 ,01,3\n2,Q1,,,5\n")
    (typed / "b.csv").write_text(head + "3,Q1,007,,TBD\n4,Q1,na,,1\n")
    sheet = worksheet.quote_worksheet(spark, folder, str(typed), "Part No", out=str(tmp_path / "out"))
    rows = {r.rfq_row: r for r in sheet.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].part_number, rows[1].quantity, rows[1].total_builds, rows[1].line_cost, rows[1].line_value) == (
        "007", Decimal(3), 3, 75.0, 45.0)
    assert rows[2].part_number is None and rows[2].total_builds is None and rows[2].line_cost is None
    assert rows[3].quantity is None and rows[3].avg_cost == 25.0 and rows[3].line_cost is None
    assert rows[4].part_number == "NA" and rows[4].total_builds == 0 and rows[4].line_value is None
    written = spark.read.option("header", True).csv(str(tmp_path / "out" / "worksheet"))
    assert written.columns == sheet.columns and written.count() == 4
    assert spark.read.parquet(str(tmp_path / "out" / "history" / "overview")).count() == 3
    with pytest.raises(RfqInputError, match="Part No"):
        worksheet.quote_worksheet(spark, folder, str(typed), "part", out=str(tmp_path / "other"))
