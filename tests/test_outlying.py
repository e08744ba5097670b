"""Gross outliers per group against a plain version of the same rounds."""

import numpy as np
import pytest

from classica.operators.outlying import flag_outliers
from classica.plans.cleaning import feature_outliers
from tests.helpers import valid_rows


def expected(x, limit=10.0):
    kept = np.ones(len(x), bool)
    while True:
        mean = x[kept].mean(axis=0)
        cov = np.atleast_2d(np.cov(x[kept].T, ddof=0))
        rank = np.linalg.matrix_rank(cov, tol=1e-10 * np.linalg.eigvalsh(cov)[-1], hermitian=True)
        away = np.einsum("ij,jk,ik->i", x - mean, np.linalg.pinv(cov, rcond=1e-10, hermitian=True), x - mean)
        drop = kept & (away > limit * rank)
        if not drop.any():
            return away, ~kept
        kept &= ~drop


def judged(spark, groups, shift=0.0):
    rows = [(name, i, [float(v) + shift for v in row]) for name, x in groups.items() for i, row in enumerate(x)]
    table = spark.createDataFrame(rows, "name string, i long, features array<double>").repartition(5)
    return {(r["name"], r["i"]): (r["distance"], r["outlier"]) for r in flag_outliers(table, "name").collect()}


def test_groups_of_different_widths_and_hidden_outliers(spark):
    rng = np.random.default_rng(3)
    plain, flat = rng.normal(size=(300, 2)), rng.normal(size=(60, 5))
    plain[:6] = [[1e4, 0], [1e4, 1], [400, 9], [-60, 80], [30, 0], [12, 12]]  # the farthest hide the nearer ones
    flat[:, 4] = flat[:, 0] + flat[:, 1]  # four dimensions only
    groups = {"plain": plain, "flat": flat, "alone": np.array([[3.0, 4.0, 5.0]]), "equal": np.full((70, 3), 0.1)}
    got = judged(spark, groups)
    assert len(got) == 431
    for name in ("plain", "flat"):
        away, outlier = expected(groups[name])
        assert [got[name, i][1] for i in range(len(away))] == list(outlier)
        assert np.allclose([got[name, i][0] for i in range(len(away))], away, rtol=1e-6)
    assert sum(got["plain", i][1] for i in range(6)) == 6
    assert {v for (name, _), v in got.items() if name in ("alone", "equal")} == {(0.0, False)}
    moved = judged(spark, groups, shift=50.0)
    assert all(moved[key][1] == got[key][1] and moved[key][0] == pytest.approx(got[key][0], rel=1e-5, abs=1e-9) for key in got)


def test_empty_table(spark):
    assert judged(spark, {}) == {}


def test_every_data_set(spark, small_dir):
    got = {r["row_id"]: r for r in feature_outliers(spark, small_dir).collect()}
    seen = 0
    for dataset in ("blobs", "correlated", "faces", "planar", "rings", "vehicle"):
        rows = valid_rows(small_dir, dataset)
        for label in {r[2] for r in rows}:
            members = [r for r in rows if r[2] == label]
            if len(members) > 1:
                away, outlier = expected(np.stack([r[1] for r in members]))
                assert [got[r[0]]["outlier"] for r in members] == list(outlier)
                assert np.allclose([got[r[0]]["distance"] for r in members], away, rtol=1e-5, atol=1e-6)
        seen += len(rows)
        assert all(got[r[0]]["dataset"] == dataset for r in rows)
    assert len(got) == seen
