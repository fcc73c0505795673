"""Hard negatives against a plain version that compares everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from diaspark.llm import hard_negatives


def plain_version(rows, is_anchor):
    best = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            best[i] = min(best.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(best[a][1], best[b][1]))
    out = set()
    for a in filter(is_anchor, best):
        order = sorted((-score(a, b), b) for b in best if b != a)
        for p, positive in [x for x in order if best[x[1]][0] == best[a][0]][:5]:
            fits = [x for x in order if best[x[1]][0] != best[a][0] and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            out |= {(a, positive, k, n, -p, -s) for k, (s, n) in enumerate(fits, 1)}
    return out


def vectors_of(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, block string")


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies"])
def test_equals_plain_version(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "SLAB_ROWS", 25)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 12)) / 3
    if kind == "clusters":
        x = x / 20 + np.eye(12)[rng.integers(12, size=500)]
    if kind == "copies":
        x[100:350] = x[0]
    rows = [(i, int(rng.integers(4)), v) for i, v in enumerate(x.tolist())]
    rows += [rows[10], (7, 0, x[8].tolist()), (None, 1, x[0].tolist()), (1000, None, x[0].tolist()), (1005, 1, None), (1010, 1, [None, 1.0]), (1015, 1, [float("nan")]), (1020, 1, [float("-inf")]), (1025, 1, [3.0e9, -5.5]), (1030, 2, [])]
    got = hard_negatives.mine(vectors_of(spark, rows), F.col("vec_id") % 5 == 0).collect()
    expected = plain_version(rows, lambda i: i % 5 == 0)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def test_no_rows(spark):
    rows = vectors_of(spark, [(1, 1, [1.0])])
    assert hard_negatives.mine(rows, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.mine(rows.where("false"), F.col("vec_id") == 5).count() == 0


def test_zone_maps_leave_out_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    x = np.repeat(np.eye(8), 100, axis=0) + rng.normal(size=(800, 8)) / 100
    rows = hard_negatives.usable_rows(vectors_of(spark, [(i, 1, v) for i, v in enumerate(x.tolist())]), "vec_id", "label", "embedding", 256)
    blocks = hard_negatives.store_blocks(rows, str(tmp_path))
    slab = hard_negatives.Slab(np.array([0]), np.array([1]), np.floor(256 * x[:1]).astype(int), np.array([[40000]]), np.array([[10**6]]), True)
    assert len(blocks.numbers) >= 14 and blocks.met(slab).sum() <= 5


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hard_negatives.hilbert_index(cells, 3))]
    assert sorted(hard_negatives.hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
