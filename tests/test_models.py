"""Fitted models and sweeps checked against plain NumPy versions of the same rules."""

import math
import os

import numpy as np
import pytest

from classica.plans import classifiers
from tests.helpers import split, valid_rows
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _digits(sf):
    df = duck(sf, "select sample_id, source_file, pixels, coalesce(digit, -1) as digit, n_rows, n_cols "
                  "from pixel_samples")
    rows = []
    for sid, src, pix, dig, nr, nc in zip(df.sample_id, df.source_file, df.pixels, df.digit, df.n_rows, df.n_cols):
        if pix is None or len(pix) != nr * nc or len(pix) != 784 or int(dig) not in (0, 1):
            continue
        rows.append((int(sid), src.startswith("train"), np.asarray(pix, dtype=float), int(dig)))
    return rows


@pytest.mark.parametrize("kind", ["linear", "quadratic"])
def test_digit_gaussian_rules_match_numpy(spark, sf, kind):
    rows = _digits(sf)
    tr = [r for r in rows if r[1]]
    te = [r for r in rows if not r[1]]
    X = np.stack([r[2] for r in tr])
    y = np.array([r[3] for r in tr])
    classes = sorted(set(y))
    pri = {c: np.mean(y == c) for c in classes}
    mu = {c: X[y == c].mean(0) for c in classes}
    cov = {c: np.cov(X[y == c].T, bias=True) for c in classes}
    want = {}
    if kind == "linear":
        P = np.linalg.pinv(sum(pri[c] * cov[c] for c in classes), rcond=1e-10, hermitian=True)
        for sid, _, x, _ in te:
            s = [(P @ mu[c]) @ x - 0.5 * mu[c] @ P @ mu[c] + math.log(pri[c]) for c in classes]
            want[sid] = classes[int(np.argmax(s))]
        got = classifiers.digit_gaussian_linear(spark, sf)
    else:
        for sid, _, x, _ in te:
            s = []
            for c in classes:
                P = np.linalg.pinv(cov[c], rcond=1e-10, hermitian=True)
                sign, ld = np.linalg.slogdet(cov[c])
                ld = max(ld if sign > 0 else -np.inf, math.log(1e-5))
                s.append(-0.5 * (x - mu[c]) @ P @ (x - mu[c]) - 0.5 * ld + math.log(pri[c]))
            want[sid] = classes[int(np.argmax(s))]
        got = classifiers.digit_gaussian_quadratic(spark, sf)
    got = {r["sample_id"]: r["predicted"] for r in got.collect()}
    assert got == want


def test_perceptron_matches_numpy(spark, sf):
    rows = [r for r in valid_rows(sf, "planar") if r[2] in (1, 2)]
    Y = np.array([np.r_[1.0, x] if l == 1 else -np.r_[1.0, x] for _, x, l in rows])
    a = np.zeros(3)
    want = []
    for epoch in range(1, 101):
        wrong = Y @ a <= 0
        a = a + Y[wrong].sum(0)
        want.append((epoch, int(wrong.sum()), a.copy()))
        if not wrong.any():
            break
    got = classifiers.planar_perceptron(spark, sf).orderBy("epoch").collect()
    assert [(r["epoch"], r["errors"]) for r in got] == [(e, n) for e, n, _ in want]
    np.testing.assert_allclose(np.array(got[-1]["a"]), want[-1][2], rtol=1e-9)


def test_least_squares_matches_numpy(spark, sf):
    rows = valid_rows(sf, "planar")
    classes = sorted({r[2] for r in rows})
    train, test = [], []
    for c in classes:
        mine = [r for r in rows if r[2] == c]
        m = min(max(8 * math.ceil(len(mine) / 10), 1), len(mine) - 1) if len(mine) > 1 else 8 * math.ceil(len(mine) / 10)
        train += mine[:m]
        test += mine[m:]
    X = np.stack([r[1] for r in train])
    T = np.eye(len(classes))[[classes.index(r[2]) for r in train]]
    A = np.linalg.solve(X.T @ X + 1e-9 * np.eye(2), X.T @ T)
    want = {r[0]: classes[int(np.argmax(r[1] @ A))] for r in test}
    got = {r["row_id"]: r["predicted"] for r in classifiers.planar_least_squares(spark, sf).collect()}
    assert got == want
