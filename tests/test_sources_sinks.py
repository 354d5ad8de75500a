"""Reading RFQs and extracts (CSV, Parquet, JDBC) and writing reports, as round trips."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quotecraft.plans import checks, history, summaries
from quotecraft.sources.erp import MissingColumnError, read_jdbc_table, read_table
from quotecraft.sources.rfq import RfqInputError, read_rfq
from tests.conftest import cost, header, item, job, line, release, rfq, write_tables
from quotecraft.sources.sinks import write_ordered


def _csv(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_csv_rfq_is_read_as_text(spark, tmp_path):
    path = _csv(tmp_path / "rfq.csv", 'part_number,revision,quantity\n00123,01, 5\nNA,,TBD\n"A,B",02,\n')
    rows = read_rfq(spark, path, fmt="csv").orderBy("rfq_row").collect()
    assert [r.part_number for r in rows] == ["00123", "NA", "A,B"]
    assert rows[0].quantity == " 5" and rows[1].revision is None and rows[2].quantity is None
    assert rows[0].rfq_row < rows[1].rfq_row < rows[2].rfq_row
    assert rows[0].quote_number == "rfq.csv"


def test_csv_rfq_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_rfq(spark, str(tmp_path / "missing.csv"), fmt="csv")
    wrong = _csv(tmp_path / "wrong.csv", "item,qty\nA,1\n")
    with pytest.raises(RfqInputError, match="available columns"):
        read_rfq(spark, wrong, fmt="csv")
    empty = _csv(tmp_path / "empty.csv", "part_number,quantity\n")
    with pytest.raises(RfqInputError, match="empty"):
        read_rfq(spark, empty, fmt="csv")
    renamed = _csv(tmp_path / "renamed.csv", "PartNo,quantity\nX,1\n")
    assert read_rfq(spark, renamed, fmt="csv", column="PartNo").first().part_number == "X"


def test_missing_declared_column_fails(spark, tmp_path):
    spark.createDataFrame([("J1", "P")], "job_number string, part_number string").write.parquet(
        str(tmp_path / "jobs"))
    with pytest.raises(MissingColumnError, match="status"):
        read_table(spark, str(tmp_path / "jobs"), "jobs")


def test_jdbc_extract_matches_parquet(spark, folder):
    # An in-process Derby database; nothing listens on a port.
    write_tables(spark, folder, jobs=[job("J1", "P"), job("J2", "Q", status="OPEN", qty=5)])
    url = "jdbc:derby:memory:quotecraft_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    parquet = read_table(spark, f"{folder}/jobs.parquet", "jobs")
    parquet.write.jdbc(url, "JOBS", mode="overwrite", properties=props)
    from_db = read_jdbc_table(spark, url, "JOBS", "jobs", properties=props,
                              predicates=['"quantity" < 2', '"quantity" >= 2 OR "quantity" IS NULL'])
    assert sorted(from_db.collect()) == sorted(parquet.collect())


def test_part_match_csv_round_trip(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")],
                 item_master=[item("P", description="  padded, with comma  ")])
    out = str(tmp_path / "match")
    history.rfq_part_match(spark, folder, out=out)
    back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/csv").collect()
    assert back[0].description == "  padded, with comma  " and back[0].so_number is None


def test_summary_json_keeps_nulls(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")])
    out = str(tmp_path / "summary")
    summaries.part_summary(spark, folder, out=out)
    text = "".join(p.read_text() for p in (Path(out) / "json").glob("part-*.json"))
    record = json.loads(text.splitlines()[0])
    assert "recent_so_date" in record and record["recent_so_date"] is None
    assert record["annual_revenue"] == {str(y): 0.0 for y in range(2021, 2027)}


def test_single_part_writes_json_and_text(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")])
    out = tmp_path / "one"
    summaries.single_part_summary(spark, folder, part="P", out=str(out), write=True)
    assert any(p.read_text().startswith("Part # P") for p in (out / "text").glob("part-*"))
    assert len([ln for p in (out / "json").glob("part-*.json") for ln in p.read_text().splitlines()]) == 1


def test_ordered_files_are_sorted_in_name_order(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 AS k").repartition(5)
    write_ordered(rows, (("k", True),), str(tmp_path / "o"))
    files = sorted((tmp_path / "o").glob("part-*"))
    assert [r.k for f in files for r in spark.read.parquet(str(f)).collect()] == list(range(999, -1, -1))


def test_conform_load_drops_exact_repeats(spark, folder, tmp_path):
    write_tables(spark, folder, item_master=[item("P"), item("p ")],
                 so_releases=[release("S1", "001", "000", 1), release("S1", "001", "000", 1)])
    got = {r.table_name: (r.rows_read, r.rows_written)
           for r in checks.erp_conform_load(spark, folder, out=str(tmp_path / "conformed")).collect()}
    assert got["item_master"] == (2, 1) and got["so_releases"] == (2, 1) and got["jobs"] == (0, 0)
    assert spark.read.parquet(str(tmp_path / "conformed" / "item_master")).first().part_number == "P"


def test_key_integrity(spark, folder):
    write_tables(spark, folder, jobs=[job("J1", "P"), job("j1 ", "Q")],
                 job_costs=[cost("J9", 1)], so_lines=[line("S1", "001", "P")],
                 so_releases=[release("S1", "002", "000", 1)])
    got = {(r.check, r.table_name, r.key_value, r.row_count)
           for r in checks.erp_key_integrity(spark, folder).collect()}
    assert got == {("duplicate_key", "jobs", "J1", 2), ("orphan", "job_costs", "J9", 1),
                   ("orphan", "so_lines", "S1|001", 1), ("orphan", "so_releases", "S1|002|000", 1)}


def test_rows_that_differ_in_where_a_null_stands_are_duplicates(spark):
    from quotecraft.operators.integrity import duplicate_keys

    rows = spark.createDataFrame([("A", 1, None), ("A", None, 1), ("B", 1, None), ("B", 1, None), ("C", 2, 2)], "k string, x int, y int")
    assert [tuple(r) for r in duplicate_keys(rows, "t", ("k",)).collect()] == [("duplicate_key", "t", "A", 2)]
