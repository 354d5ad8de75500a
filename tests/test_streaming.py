"""Streaming jobs end equal to their batch counterparts, whatever the arrival order or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotecraft.operators.keys import quote_keys
from quotecraft.operators.matching import match_parts
from quotecraft.plans import history
from quotecraft.plans.common import inputs, rfq_keys
from quotecraft.sources.erp import read_table
from quotecraft.streaming import jobs as streams
from quotecraft.streaming.arrivals import Arrivals
from quotecraft.streaming.upsert import UpsertTable
from tests.conftest import cost, header, item, job, line, release, rfq, write_tables


def _arrive(spark, folder, table, chunks):
    """Append one file per chunk of rows (chunk = list of row predicates) to a stream folder."""
    raw = read_table(spark, f"{folder}/{table}.parquet", table)
    for cond in chunks:
        raw.where(cond).coalesce(1).write.mode("append").parquet(f"{folder}/in/{table}")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_manufacturing_stream_fills_costs_that_arrive_late_or_early(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")],
                 jobs=[job("J1", "P", released="2024-01-01"), job("J2", "P", released="2024-02-01"),
                       job("J3", "Q", released="2024-02-01")],
                 job_costs=[cost("J1", 10), cost("J2", 20)])
    _arrive(spark, folder, "jobs", ["job_number = 'J1'", "job_number <> 'J1'"])
    _arrive(spark, folder, "job_costs", ["job_number = 'J2'"])
    erp = inputs(spark, folder)
    out, ck = f"{folder}/out", f"{folder}/ck"
    streams.manufacturing_history_stream(spark, f"{folder}/in/jobs", f"{folder}/in/job_costs",
                                         rfq_keys(erp), out, ck, max_files_per_trigger=1)
    _arrive(spark, folder, "job_costs", ["job_number = 'J1'"])
    got = streams.manufacturing_history_stream(spark, f"{folder}/in/jobs", f"{folder}/in/job_costs",
                                               rfq_keys(erp), out, ck, max_files_per_trigger=1)
    expected = history.manufacturing_history(spark, folder)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert got.where(F.col("total_cost").isNull()).count() == 0


def test_sales_stream_takes_highest_release_whenever_it_arrives(spark, folder):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")],
                 so_headers=[header("S1"), header("S2", "2020-01-01")],
                 so_lines=[line("S1", "001", "P", qty=2), line("S1", "002", "P"), line("S2", "001", "P")],
                 so_releases=[release("S1", "001", "001", 50), release("S1", "001", "000", 10),
                              release("S1", "001", "001", 50), release("S2", "001", "000", 5)])
    _arrive(spark, folder, "so_releases", ["release_number = '001'", "release_number = '000'"])
    _arrive(spark, folder, "so_lines", ["line_number = '001'", "line_number = '002'"])
    _arrive(spark, folder, "so_headers", ["true"])
    erp = inputs(spark, folder)
    got = streams.sales_history_stream(
        spark, f"{folder}/in/so_headers", f"{folder}/in/so_lines", f"{folder}/in/so_releases",
        rfq_keys(erp), f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1)
    expected = history.sales_history(spark, folder)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert [float(r.total_value) for r in got.collect()] == [50.0]


def test_revenue_and_cost_streams(spark, folder):
    write_tables(spark, folder, item_master=[item("P")],
                 jobs=[job(f"J{i}", "P", released=f"2025-01-{i:02d}") for i in range(1, 13)],
                 job_costs=[cost(f"J{i}", i * 10) for i in range(1, 13)],
                 so_headers=[header("S1", "2022-03-01")], so_lines=[line("S1", "001", "P")],
                 so_releases=[release("S1", "001", "000", 10), release("S1", "001", "001", 30)])
    _arrive(spark, folder, "jobs", ["job_number < 'J5'", "job_number >= 'J5'"])
    _arrive(spark, folder, "job_costs", ["true"])
    for table in ("so_headers", "so_lines"):
        _arrive(spark, folder, table, ["true"])
    _arrive(spark, folder, "so_releases", ["release_number = '000'", "release_number = '001'"])
    erp = inputs(spark, folder)
    costs = streams.average_cost_stream(spark, f"{folder}/in/jobs", f"{folder}/in/job_costs",
                                        erp.items, f"{folder}/cout", f"{folder}/cck",
                                        max_files_per_trigger=1)
    expected = history.average_cost_all_parts(spark, folder)
    assert _rows(costs, expected.columns) == _rows(expected, expected.columns)
    revenue = streams.annual_revenue_stream(
        spark, f"{folder}/in/so_headers", f"{folder}/in/so_lines", f"{folder}/in/so_releases",
        f"{folder}/rout", f"{folder}/rck", max_files_per_trigger=1)
    assert {r.year: r.revenue for r in revenue.collect()} == {
        2021: 0.0, 2022: 30.0, 2023: 0.0, 2024: 0.0, 2025: 0.0, 2026: 0.0}


def test_rfq_stream_matches_each_quote_part_once(spark, folder):
    write_tables(spark, folder,
                 rfq_lines=[rfq(1, "P", quote="Q1"), rfq(2, "p ", quote="Q1"), rfq(3, "P", quote="Q2"),
                            rfq(4, "Z", quote="Q2")],
                 item_master=[item("P", "01"), item("P", "02")])
    _arrive(spark, folder, "rfq_lines", ["rfq_row = 1", "rfq_row > 1"])
    erp = inputs(spark, folder)
    got = streams.rfq_stream_match(spark, f"{folder}/in/rfq_lines", erp.items, erp.lines,
                                   f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1)
    expected = quote_keys(erp.rfq).join(match_parts(None, erp.items, erp.lines), "part_number")
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert got.count() == 4


def test_upsert_table_compacts_and_keeps_newest_rows(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = UpsertTable(str(tmp_path / "t"), ("k",), schema, compact_every=2)
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)],
                                  [("a", 5)]]):
        table.write_batch(spark.createDataFrame(rows, schema), batch)
    table.write_batch(spark.createDataFrame([("c", 3)], schema), 2)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 5), ("b", 4), ("c", 3)]
    assert sorted(p.name for p in (tmp_path / "t" / "snapshots").iterdir()
                  if p.name.startswith("upto")) == ["upto=2", "upto=4"]


def test_rfq_stream_reads_csv_arrivals_as_text(spark, folder, tmp_path):
    write_tables(spark, folder, item_master=[item("00123", "01")])
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    (arrivals / "q1.csv").write_text("rfq_row,quote_number,part_number,revision,quantity\n"
                                     "1,Q1,00123,01,5\n2,Q1,00123 ,,TBD\n")
    erp = inputs(spark, folder)
    got = streams.rfq_stream_match(spark, str(arrivals), erp.items, erp.lines, f"{folder}/out",
                                   f"{folder}/ck", fmt="csv")
    assert [(r.quote_number, r.part_number) for r in got.collect()] == [("Q1", "00123")]


def test_upsert_state_before_a_replayed_batch(spark, tmp_path):
    """A batch that runs again after a stop sees the table as it was, also where it wrote a snapshot."""
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = UpsertTable(str(tmp_path / "t"), ("k",), schema, compact_every=2)
    assert table.read(spark, before=0).count() == 0

    def add_one(batch_id: int) -> None:
        new = spark.createDataFrame([("a", 1)], schema).withColumnRenamed("v", "more")
        merged = new.join(table.read(spark, before=batch_id), "k", "left").selectExpr("k", "coalesce(v, 0) + more AS v")
        table.write_batch(merged, batch_id)

    for batch in (0, 1, 1, 2, 2, 3, 4, 4):  # repeats stand for stops between write and commit
        add_one(batch)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 5)]


@pytest.mark.parametrize("name", ["manufacturing", "sales", "revenue", "costs"])
def test_streams_recover_from_a_stop_inside_a_batch(spark, folder, monkeypatch, name):
    """The second batch fails once after it wrote rows and a snapshot; the next run must still end right."""
    stops = []

    class Stopping(UpsertTable):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs, compact_every=1)

        def write_batch(self, df, batch_id):
            super().write_batch(df, batch_id)
            if batch_id == 1 and not stops:
                stops.append(batch_id)
                raise RuntimeError("stopped")

    monkeypatch.setattr(streams, "UpsertTable", Stopping)
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")],
                 jobs=[job(f"J{i}", "P", released=f"2025-01-0{i}") for i in range(1, 6)],
                 job_costs=[cost(f"J{i}", i * 10) for i in range(1, 6)],
                 so_headers=[header("S1")], so_lines=[line("S1", "001", "P", qty=2), line("S1", "002", "P")],
                 so_releases=[release("S1", "001", "000", 10), release("S1", "001", "001", 30), release("S1", "002", "000", 5)])
    erp, paths = inputs(spark, folder), {"out": f"{folder}/out", "checkpoint": f"{folder}/ck", "max_files_per_trigger": 1}
    for table in ("so_headers", "so_lines"):
        _arrive(spark, folder, table, ["true"])
    _arrive(spark, folder, "so_releases", ["release_number = '001'", "release_number = '000'"])
    _arrive(spark, folder, "jobs", ["job_number < 'J3'", "job_number >= 'J3'"])
    _arrive(spark, folder, "job_costs", ["job_number = 'J1'", "job_number <> 'J1'"])
    made = [f"{folder}/in/{t}" for t in ("jobs", "job_costs")]
    sold = [f"{folder}/in/{t}" for t in ("so_headers", "so_lines", "so_releases")]
    run = {"manufacturing": lambda: streams.manufacturing_history_stream(spark, *made, rfq_keys(erp), **paths),
           "sales": lambda: streams.sales_history_stream(spark, *sold, rfq_keys(erp), **paths),
           "revenue": lambda: streams.annual_revenue_stream(spark, *sold, **paths),
           "costs": lambda: streams.average_cost_stream(spark, *made, erp.items, **paths)}[name]
    with pytest.raises(StreamingQueryException):
        run()
    got = run()
    assert stops == [1]
    if name == "revenue":
        assert {r.year: r.revenue for r in got.collect() if r.revenue} == {2025: 35.0}
        return
    expected = {"manufacturing": history.manufacturing_history, "sales": history.sales_history,
                "costs": history.average_cost_all_parts}[name](spark, folder)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_later_releases_correct_the_revenue_of_earlier_batches(spark, folder):
    # The second batch lowers one line, repeats another and brings an older release than is known.
    releases = [release("S1", "001", "001", 10), release("S1", "002", "000", 5), release("S2", "001", "000", 7), release("S1", "001", "002", 4),
                release("S1", "002", "000", 5), release("S1", "001", "000", 99), release("S2", "001", "001", None)]
    write_tables(spark, folder, so_headers=[header("S1", "2025-06-01"), header("S2", "2024-06-01")],
                 so_lines=[line("S1", "001", "P"), line("S1", "002", "P"), line("S2", "001", "P")], so_releases=releases)
    _arrive(spark, folder, "so_headers", ["true"])
    _arrive(spark, folder, "so_lines", ["true"])
    schema = spark.read.parquet(f"{folder}/so_releases.parquet").schema
    for rows, expected in ((releases[:3], {2025: 15.0, 2024: 7.0}), (releases[3:6], {2025: 9.0, 2024: 7.0}), (releases[6:], {2025: 9.0})):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in/so_releases")
        got = streams.annual_revenue_stream(spark, *[f"{folder}/in/{t}" for t in ("so_headers", "so_lines", "so_releases")],
                                            f"{folder}/out", f"{folder}/ck", buckets=4)
        assert {r.year: r.revenue for r in got.collect() if r.revenue} == expected


def test_arrivals_match_every_combination_once_in_any_order(spark, tmp_path):
    """Three made-up tables arrive in pieces; a batch that runs again finds the same matches again."""
    lines = spark.createDataFrame([("S1", "1"), ("S1", "2"), ("S2", "1"), ("S3", "1"), (None, "1")], "so string, line string")
    headers = spark.createDataFrame([("S1", 1), ("S2", 2), (None, 3)], "so string, day int")
    releases = spark.createDataFrame([("S1", "1", 5), ("S1", "1", 5), ("S1", "2", 6), ("S2", "1", 7), ("S9", "1", 8)], "so string, line string, net int")
    arrivals = Arrivals(str(tmp_path / "a"), lines=lines, headers=headers, releases=releases)
    arrivals.table.compact_every = 2
    pieces = ["source = 'releases' AND line = '1'", "source = 'lines'", "source = 'headers' AND day < 2",
              "(source = 'headers' AND day >= 2) OR (source = 'releases' AND line <> '1')"]
    found = []
    for batch in (0, 1, 2, 2, 3):  # the repeat stands for a stop before the commit
        arrivals.store(arrivals.stream.where(pieces[batch]), batch)
        found.append(sorted(tuple(r) for r in arrivals.matches(spark, batch).select("so", "line", "day", "net").collect()))
    first, second = [("S1", "1", 1, 5)] * 2, [("S1", "2", 1, 6), ("S2", "1", 2, 7)]
    assert found == [[], [], first, first, second]


@pytest.mark.parametrize("name", ["revenue", "costs"])
def test_rows_that_wait_for_others_are_not_held_in_a_state_store(spark, folder, name):
    write_tables(spark, folder, item_master=[item("P")], jobs=[job("J1", "P"), job("J2", "P"), job("J3", "P")],
                 job_costs=[cost("J1", 10), cost("J2", 20), cost("J3", 30)], so_headers=[header("S1")],
                 so_lines=[line("S1", "001", "P")], so_releases=[release("S1", "001", "000", 10)])
    tables = {"revenue": ("so_headers", "so_lines", "so_releases"), "costs": ("jobs", "job_costs")}[name]
    for table in tables:
        _arrive(spark, folder, table, ["true"])
    paths = [f"{folder}/in/{t}" for t in tables]
    if name == "revenue":
        got = streams.annual_revenue_stream(spark, *paths, f"{folder}/out", f"{folder}/ck")
        assert sum(r.revenue for r in got.collect()) == 10.0
    else:
        got = streams.average_cost_stream(spark, *paths, inputs(spark, folder).items, f"{folder}/out", f"{folder}/ck")
        assert [(r.average_cost, r.job_count) for r in got.collect()] == [(25.0, 2)]
    assert not [p for p in Path(folder, "ck", "state").rglob("*") if p.is_file()]
