"""Manifest, byte-pair encoding and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecraft.llm import bytepairs, manifest, negatives

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
ODD_TEXTS = [None, "", " ", "one", "Straße  \t\r\n'LL it's  ", "x" * 70_000, "a\u0000b\U0001f600 <|endoftext|> c", "꟎Ა ٣४x"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        found.append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        at //= 16
    return found


@pytest.mark.parametrize("sizes", [{"only": 1}, {"a": 17, None: 1, "Ж": 16, "b": 300, "": 2}, {f"s{i:02}": 1 for i in range(18)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    sources = [s for s, n in sizes.items() for _ in range(n)]
    random.Random(1).shuffle(sources)
    texts = [(ODD_TEXTS * 100)[i] for i in range(len(sources))]
    rows = [(i, t, None if i % 5 else "en", s, len(t or ""), "own") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(field, (r[0], r[3], r[2], r[4], text))))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf(r, r[1]) for r in rows if r[3] == s]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    expected = {}
    for s in order:
        for at, r in enumerate(r for r in rows if r[3] == s):
            path = siblings(trees[s], at) + siblings(top, order.index(s))
            changed = r[0] % 3 == 0 and r[1] is not None
            folded = leaf(r, r[1] + "!" if changed else r[1])
            for before, after in path:
                folded = sha(before + folded + after)
            assert changed == (folded != top[-1][0])
            expected[r[0]] = (trees[s][0][at], trees[s][-1][0], top[-1][0], path, folded, not changed)
    found = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = manifest.merkle_manifest(spark.createDataFrame(rows, DOCS), found).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof], r.folded_root, r.verified) for r in got} == expected


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(i, "same", "en", "s", 4, "own") for i in (1, 1, 1, None, None)], DOCS)
    got = manifest.merkle_manifest(rows).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.leaf for r in got}) == 2
    assert manifest.merkle_manifest(rows.where("false")).count() == 0


def test_byte_pairs_equal_the_library_and_decode(spark):
    content = bytepairs.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices("abcde  EFäß漢字01\n.,'", k=rng.randint(1, 300))) for _ in range(200)] + ["again"] * 3
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "own") for i, t in enumerate(texts)], DOCS).withColumn("n_tokens", F.lit("own"))
    got = {r.doc_id: r for r in bytepairs.encode_byte_pairs(docs, content).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert bytepairs.encode_byte_pairs(docs.where("false"), content).count() == 0


def test_merging_together_equals_merging_alone():
    codec = bytepairs.BytePairCodec(bytepairs.read_vocabulary())
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinrst ", k=rng.randint(1, 32))).encode() for _ in range(500)]
    assert codec.merge_together(words, 32) == [codec.merge_long(w) for w in words]


def plain_negatives(rows, anchors):
    """Every anchor's positives and negatives by comparing it with all rows."""
    found = []
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2], strict=True)), r[0], r[1]) for r in rows if r[0] != a[0])
        for p, positive, _ in [r for r in scored if r[2] == a[1]][:5]:
            fit = [r for r in scored if r[2] != a[1] and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            found += [(a[0], positive, i + 1, r[1], -p, -r[0]) for i, r in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("leaf", [16, 5000])
def test_hard_negatives_equal_brute_force(spark, leaf):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 100, (12, 6))
    x = np.floor(centres[rng.integers(0, 12, 600)] + rng.normal(0, 12, (600, 6)))
    x[100:160] = x[100]  # equal vectors: ties, and more of them than a leaf aims at
    x[160] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None, rows[0][2]), (920, 1, None), (940, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (960, 1, [float("nan")] * 6), (980, 1, [1.0]), rows[0]]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, label int, embedding array<double>, rank string")
    settings = negatives.NegativeSettings(leaf=leaf, block=50)
    got = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, settings)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, [r for r in rows if r[0] % 20 == 0])
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_ranges_leave_out_leaves_but_no_match():
    rng = np.random.default_rng(5)
    x = rng.normal(0, 100, (20, 8))[rng.integers(0, 20, 3000)] + rng.normal(0, 5, (3000, 8))
    tree = negatives.planted_tree(x[:600], (x * x).sum(axis=1).max(), 16, negatives.NegativeSettings())
    lifted = tree.lifted(x)
    tree.nearest = [np.full((len(p), len(p)), np.inf) for p in tree.points]
    tree.farthest = [-n for n in tree.nearest]
    for node, _, far, part in tree.walk(lifted):
        for j in np.unique(part):
            tree.nearest[node][:, j], tree.farthest[node][:, j] = far[part == j].min(axis=0), far[part == j].max(axis=0)
    leaf, scores = tree.leaf_of(lifted), x[:50] @ x.T
    high = np.sort(scores, axis=1)[:, -20]
    met = tree.reached(x[:50], high * 0.98, high)
    for i in range(50):
        assert met[i, leaf[(scores[i] >= high[i] * 0.98) & (scores[i] <= high[i])]].all()
    assert met.mean() < 0.5


def test_anchors_go_to_packs_of_leaves_a_few_at_a_time():
    x = np.random.default_rng(6).normal(0, 100, (2000, 8))
    tree = negatives.planted_tree(x, (x * x).sum(axis=1).max(), 16, negatives.NegativeSettings())
    tree.nearest = [np.zeros((len(p), len(p))) for p in tree.points]
    tree.farthest = [n + np.inf for n in tree.nearest]
    own = tree.leaf_of(tree.lifted(x))
    everything = [{"key": 0, "low": -np.inf, "high": np.inf}]
    anchors = pd.DataFrame({"vec_id": range(2000), "label": 0, "point": list(x), "leaf": own, "windows": [everything] * 2000})
    dealt = list(negatives.dealt_to_packs(iter([anchors]), tree, 32))
    assert tree.leaves > 100 and max(map(len, dealt)) <= 256
    rows = pd.concat(dealt)
    assert len(rows) == len(rows[["vec_id", "list"]].drop_duplicates()) == 2000 * -(-tree.leaves // 32)
    asked = rows.explode("leaves").groupby("vec_id")["leaves"].agg(list)
    assert all(sorted([*leaves, own[i]]) == list(range(tree.leaves)) for i, leaves in asked.items())
