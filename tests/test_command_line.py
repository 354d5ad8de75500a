"""The command-line entry runs a job and saves its result."""

from __future__ import annotations

from quotecraft.__main__ import jobs, main
from tests.conftest import item, job, rfq, write_tables


def test_runs_a_job_with_parameters(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")],
                 jobs=[job("J1", "P", released="2019-06-01")])
    out = str(tmp_path / "out")
    main(["manufacturing_history", "--base", folder, "--out", out, "--param", "years=10"])
    assert [r.job_number for r in spark.read.parquet(f"{out}/result").collect()] == ["J1"]
    main(["single_part_summary", "--base", folder, "--out", str(tmp_path / "one"),
          "--param", "part=p", "--as-of", "2020-01-01T00:00:00"])
    assert spark.read.parquet(str(tmp_path / "one" / "result")).first().total_builds == 1
    assert (tmp_path / "one" / "files" / "json").exists()


def test_any_job_takes_its_rfq_from_csv(spark, folder, tmp_path):
    write_tables(spark, folder, rfq_lines=[rfq(1, "OTHER")], item_master=[item("P")], jobs=[job("J1", "P")])
    typed = tmp_path / "typed.csv"
    typed.write_text("Part No,quantity\np,3\n")
    for name in ("manufacturing_history", "part_summary"):
        out = str(tmp_path / name)
        main([name, "--base", folder, "--out", out, "--rfq-csv", str(typed), "--rfq-column", "Part No"])
        assert [r.part_number for r in spark.read.parquet(f"{out}/result").collect()] == ["P"]
