"""Vector search and vector groups against brute force, and components against a plain walk."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quotecraft.llm import buckets, vectors
from quotecraft.llm.components import connected_components
from quotecraft.llm.neighbours import SearchSettings, paired_blocks, search

UNUSABLE = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>")


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(buckets.shared_buckets, "__defaults__", (16,))  # so that groups span several blocks
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 16))
    x = np.concatenate([x, x[:30] + rng.normal(size=(30, 16)) * 0.05, x[0] + rng.normal(size=(60, 16)) * 0.05, x[:3]]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = buckets.link_labels(near)
    got = {r.vec_id: r for r in vectors.vector_groups(table(spark, [*x.tolist(), *UNUSABLE])).collect()}
    assert len(got) == len(x) + len(UNUSABLE)
    assert [got[i].n_links for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(x))] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(got)))
    assert vectors.vector_groups(table(spark, [])).count() == 0


def test_strangers_met_stay_level_and_close_pairs_meet():
    rng, s = np.random.default_rng(6), vectors.LatticeSettings()
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(rng.normal(size=(2000, 32)))
    off = rng.normal(size=x.shape)
    close = 0.9 * x + np.sqrt(1 - 0.81) * unit(off - (off * x).sum(axis=1, keepdims=True) * x)
    met = {}
    for n in (5_000, 20_000, 80_000):
        width = s.width_for(n)
        tables = vectors.tables_needed(s, width)
        a, b = (vectors.lattice_cells(v, s, width, tables) for v in (x, close))
        assert np.mean([bool(np.intersect1d(p, q).size) for p, q in zip(a, b, strict=True)]) > 0.99
        sizes = np.unique(vectors.lattice_cells(unit(rng.normal(size=(n, 32))), s, width, tables), return_counts=True)[1]
        met[n] = (sizes * (sizes - 1.0)).sum() / n
    assert met[80_000] < 1.5 * met[20_000] < 150


def test_equal_vectors_link_with_each_other_and_with_others_copies(spark):
    a, b, c = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [b, a, a, c, a, b]
    got = vectors.vector_groups(table(spark, rows).unionByName(table(spark, rows))).distinct().collect()
    assert sorted(map(tuple, got)) == [(0, 4, 0, True), (1, 4, 0, False), (2, 4, 0, False), (3, 0, 3, True), (4, 4, 0, False), (5, 4, 0, False)]


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[200:400] = x[100]  # ties go to smaller ids
    rows = search(table(spark, [*x.tolist(), *UNUSABLE]), F.col("vec_id") % 100 == 0).collect()
    hits = total = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11)) and all(r.score == far[r.vec_id] for r in mine)
        hits, total = hits + len({r.vec_id for r in mine} & set(best.tolist())), total + 10
    assert hits / total >= 0.9
    assert [r.vec_id for r in sorted(rows) if r.query_id == 100] == list(range(200, 210))
    assert search(table(spark, UNUSABLE), F.lit(True)).count() == 0
    assert search(table(spark, x[:3].tolist()), F.lit(True)).count() == 6


def test_queries_and_candidates_meet_once_in_bounded_groups(spark):
    rows = spark.range(600).select(F.col("id").alias("vec_id"), (F.col("id") % 6 == 0).cast("int").alias("list"))
    asked, lists = paired_blocks(rows.where("vec_id < 400"), rows, 50)
    pair = ["list", "part", "turn"]
    assert all(x.groupBy(*pair).count().agg(F.max("count")).first()[0] < 100 for x in (asked, lists))
    met = asked.join(lists.withColumnRenamed("vec_id", "other"), pair).select("vec_id", "other")
    assert met.count() == met.distinct().count() == 333 * 500 + 67 * 100
    x = table(spark, np.random.default_rng(4).normal(size=(600, 8)).tolist())
    whole, cut = (sorted(search(x, F.lit(True), settings=SearchSettings(block=b)).collect()) for b in (4096, 20))
    assert whole == cut


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 200)
    links = [(names[i], names[i + 1]) for i in range(59)] + [(names[60], names[i]) for i in range(61, 120)] + [(names[150], names[150]), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()}
    path, star = names[:60], names[60:120]
    assert got == {n: min(group) for group in (path, star) for n in group if n != min(group)}
