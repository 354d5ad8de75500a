"""Plan shape checks and properties that must hold however the data is split or ordered."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecraft.operators.costing import average_cost
from quotecraft.operators.manufacturing import manufacturing_history
from quotecraft.plans import bom, history, refresh, summaries
from quotecraft.plans.common import inputs
from quotecraft.sources.erp import ErpTables, read_table
from tests.conftest import cost, item, job, rfq, write_tables


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_on_the_jvm_and_avoid_products(spark, data_dir):
    base = str(data_dir / "sf0.001")
    for job_fn in (summaries.part_summary, history.average_cost, history.sales_history,
                   bom.bom_cost_explosion, summaries.quote_totals):
        plan = _executed(job_fn(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = history.manufacturing_history(spark, str(data_dir / "sf0.001"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(release_date,2021-12-01T00:00)" in plan
    assert "due_date" in plan and "ReadSchema" in plan


def test_rank_limits_run_before_the_shuffle(spark, data_dir):
    plan = _executed(history.trimmed_cost_jobs(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_ignore_partitioning(spark, data_dir):
    erp = inputs(spark, str(data_dir / "sf0.01"))
    keys = erp.rfq.select("part_number").where("part_number IS NOT NULL").distinct()
    base = average_cost(keys, erp.items, erp.jobs, erp.job_costs)
    shuffled = average_cost(keys.repartition(7), erp.items.repartition(3), erp.jobs.repartition(11),
                            erp.job_costs.repartition(5))
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_split_keys_append_to_the_same_history(spark, data_dir):
    erp = inputs(spark, str(data_dir / "sf0.01"))
    keys = erp.rfq.select("part_number").where("part_number IS NOT NULL").distinct()
    whole = manufacturing_history(keys, erp.jobs, erp.job_costs)
    low = keys.where(F.col("part_number") < "5")
    high = keys.where(F.col("part_number") >= "5")
    parts = manufacturing_history(low, erp.jobs, erp.job_costs).unionByName(
        manufacturing_history(high, erp.jobs, erp.job_costs))
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_summary_has_one_row_per_key(spark, data_dir):
    base = str(data_dir / "sf0.01")
    got = summaries.part_summary(spark, base)
    assert got.count() == got.select("part_number").distinct().count() == \
        inputs(spark, base).rfq.select("part_number").where("part_number IS NOT NULL").distinct().count()


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=500)), min_size=1, max_size=14))
def test_trim_keeps_min_n_9_minus_1_jobs(spark, costs):
    folder = tempfile.mkdtemp(prefix="trim-")
    jobs = [job(f"J{i:02d}", "P", released=f"2025-03-{i + 1:02d}") for i in range(len(costs))]
    write_tables(spark, folder, rfq_lines=[rfq(1, "P")], item_master=[item("P")], jobs=jobs,
                 job_costs=[cost(f"J{i:02d}", c) for i, c in enumerate(costs)])
    ranked = history.trimmed_cost_jobs(spark, folder).collect()
    n = min(len(costs), 10)
    assert len(ranked) == n and sum(r.kept for r in ranked) == min(n, 9) - 1
    recent = [c for c in costs][-10:]
    ordered = sorted(recent, key=lambda c: (c is not None, c if c is not None else 0))
    kept = [c for c in ordered[1:9] if c is not None]
    r = history.average_cost(spark, folder).collect()[0]
    if min(n, 9) - 1 == 0:
        assert r.job_count is None
    else:
        assert r.job_count == min(n, 9) - 1
        if kept:
            assert abs(r.average_cost - sum(kept) / len(kept)) < 1e-9
        else:
            assert r.average_cost is None


def test_refresh_recomputes_only_changed_parts_and_survives_stops(spark, data_dir, tmp_path, monkeypatch):
    base, store = str(data_dir / "sf0.01"), tmp_path / "store"
    # Names that would be read as numbers if their types were guessed.
    names = iter(["1799626880320234e01", "1799626880320234e04", "179962688032112345d", "179962688032212346d", "179962688032312347d"])
    monkeypatch.setattr(refresh, "_new_run", lambda: next(names))
    run = lambda erp: refresh.refresh_part_summaries(spark, erp, str(store), buckets=8)
    rows_in = lambda erp: sorted(summaries.PartFacts(erp, erp.items.select("part_number").distinct()).summary().collect())
    erp = ErpTables(spark, base)
    assert sorted(run(erp).collect()) == sorted(summaries.all_parts_summary(spark, base).collect())

    costs = read_table(spark, erp.path("job_costs"), "job_costs")
    target = costs.orderBy("job_number").first().job_number
    labor = F.when(F.col("job_number") == target, F.col("labor") + 7).otherwise(F.col("labor"))
    changed = ErpTables(spark, base, overrides={"job_costs": costs.withColumn("labor", labor)})
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(refresh, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the commit")))
        run(changed)
    assert sorted(run(changed).collect()) == rows_in(changed)
    assert len(list((store / "data" / "179962688032112345d").glob("bucket=*"))) == 1  # one changed part, one bucket

    gone = erp.items.orderBy("part_number").first().part_number
    fewer = ErpTables(spark, base, overrides={"job_costs": changed.raw("job_costs"), "item_master": erp.items.where(F.col("part_number") != gone)})
    assert sorted(run(fewer).collect()) == rows_in(fewer) == sorted(run(fewer).collect())
    commits = spark.read.parquet(f"{store}/commits").orderBy("run").collect()
    assert [c.changed_parts for c in commits][1:] == [1, 1, 0]
