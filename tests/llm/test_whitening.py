"""Whitening against exact fractions and NumPy's double-precision solver.  All vectors are made up for these tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from keyline.llm import whitening

ROWS = "vec_id long, embedding array<float>, n int, x string, id long"


def result(spark, folder, vectors):
    spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors], ROWS).write.parquet(os.path.join(folder, "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, folder).collect()


def test_every_column(spark, scratch):
    draw = np.random.default_rng(2)
    mixed = (draw.normal(size=(400, 20)) * np.geomspace(1, 1e-1, 20)) @ draw.normal(size=(20, 20)) + 3
    good = [(i, v.tolist()) for i, v in enumerate(mixed.astype(np.float32))]
    good += good[:30] + [(900 + i, good[0][1]) for i in range(50)] + [(None, good[5][1])]
    bad = [(1000, None), (1001, [None, *good[0][1][1:]]), (1002, [math.nan, *good[0][1][1:]]), (1003, [math.inf, *good[0][1][1:]])]
    got = result(spark, scratch, good + bad)
    assert len(got) == 16 * len(good)

    steps = {i: np.floor(np.array(v, np.float64) * 64).astype(np.int64) + 1_000_000 for i, v in good}
    fitted = np.unique(np.array(list(steps.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    spread = (fitted - sums / n).T @ (fitted - sums / n) / n
    values, vectors = np.linalg.eigh(spread)
    order = np.argsort(-values)
    table = {}
    for r in got:
        assert r.n == n and r.identity_error < 1e-12
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(steps[r.vec_id], sums))
        assert r.explained == pytest.approx(values[order[r.component - 1]] / values.sum(), rel=1e-9)
        table[r.vec_id, r.component] = r.whitened
    for k in range(1, 17):
        mine = np.array([table[i, k] for i in steps])
        theirs = np.array([(steps[i] - sums / n) @ vectors[:, order[k - 1]] for i in steps]) / np.sqrt(values[order[k - 1]])
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs).max()) < 1e-8


def test_tables_without_spread(spark, tmp_path):
    assert result(spark, str(tmp_path / "none"), []) == []
    assert result(spark, str(tmp_path / "bad"), [(1, None), (2, [math.nan, 1.0])]) == []
    assert result(spark, str(tmp_path / "one"), [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    line = result(spark, str(tmp_path / "line"), [(1, [0.0, 0.0]), (2, [1.0, 1.0])])
    assert sorted((r.vec_id, r.component, r.deviation) for r in line) == [(1, 1, 8192), (2, 1, 8192)]
    assert [abs(r.whitened) for r in line] == pytest.approx([1, 1])


@pytest.mark.parametrize("values", [
    [9, 5, 4, 2, 1, 0.5],
    [9, 9, 9, 2, 2, 1],
    [5, 5 - 1e-9, 5 - 2e-9, 1, 1 - 1e-12, 1e-8],
    [1, 1e-6, 1e-7, 1e-8, 1e-9, 1e-10],
    [3, 3, 3, 3, 3, 3],
])
def test_refined_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(6, dtype=np.longdouble) - 0.5 * turn.T @ turn)
    matrix = turn @ np.diag(np.array(values, np.longdouble)) @ turn.T
    found, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * max(values) * 10
    assert np.abs(found - np.sort(np.array(values, np.longdouble))[::-1]).max() < 1e-16 * max(values) * 10


def test_large_entries_stay_exact():
    rows = np.array([[1 << 40, 3], [-(1 << 40), 5]])
    assert whitening._exact_products(rows).tolist() == [[1 << 81, -(1 << 41)], [-(1 << 41), 34]]
