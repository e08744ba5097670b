"""Trainers reach the quality their rules promise, measured against exact minimisers."""

import os

import numpy as np
import pytest
from classica.plans import forest


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def stored(spark, sf):
    rows = forest.materialize_split(spark, sf).toPandas()
    tr, te = rows[rows.split == "train"], rows[rows.split == "test"]
    return (np.stack(tr.features.to_numpy()), tr.label.to_numpy().astype(float),
            np.stack(te.features.to_numpy()), te.label.to_numpy().astype(float))


def log_objective(w, X, y, alpha):
    t = X @ w
    return 0.5 * alpha * w @ w + np.mean(np.logaddexp(0, t) - y * t)


def newton_minimum(X, y, alpha):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ w)))
        g = alpha * w + X.T @ (p - y) / len(y)
        H = alpha * np.eye(len(w)) + (X * (p * (1 - p))[:, None]).T @ X / len(y) + 1e-12 * np.eye(len(w))
        step = np.linalg.solve(H, g)
        f0, lam = log_objective(w, X, y, alpha), 1.0
        while log_objective(w - lam * step, X, y, alpha) > f0 and lam > 1e-10:
            lam /= 2
        w = w - lam * step
    return w


def test_stored_split_is_reused(spark, sf):
    a = forest.materialize_split(spark, sf).orderBy("line_id").collect()
    b = forest.materialize_split(spark, sf).orderBy("line_id").collect()
    assert a == b
    n_train = sum(1 for r in a if r["split"] == "train")
    assert n_train == int(0.8 * len(a))
    assert all(len(r["features"]) == 55 and r["features"][-1] == 1.0 for r in a)


def test_logistic_gradient_at_zero(spark, sf, stored):
    X, y, _, _ = stored
    got = forest.logistic_gradient(spark, sf, w=[0.0] * 55).first()
    assert got["n"] == len(y)
    np.testing.assert_allclose(got["gradient"], ((0.5 - y)[:, None] * X).mean(0), rtol=1e-9, atol=1e-12)


def test_objectives_at_zero(spark, sf):
    rows = {r["split"]: r for r in forest.linear_objectives(spark, sf, w=[0.0] * 55).collect()}
    for r in rows.values():
        assert r["log_objective"] == pytest.approx(np.log(2))
        assert r["hinge_objective"] == pytest.approx(1.0)
        assert r["svm_accuracy"] == 0.0


@pytest.mark.parametrize("job,alpha,bound", [
    (forest.forest_logistic_sag, 0.0, 0.02),
    (forest.forest_logistic_svrg, 0.0, 0.02),
    (forest.forest_logistic_sgd, 1.0, 0.05),
])
def test_logistic_trainers_reach_the_minimum(spark, sf, stored, job, alpha, bound):
    X, y, Xt, yt = stored
    w = newton_minimum(X, y, alpha)
    best = log_objective(w, X, y, alpha)
    got = {r["split"]: r for r in job(spark, sf).collect()}
    assert got["train"]["objective"] <= best * (1 + bound)
    if bound == 0.02:
        assert abs(got["test"]["accuracy"] - np.mean(((Xt @ w) > 0) == yt)) <= 0.02


def test_reference_fit_is_converged(spark, sf, stored):
    X, y, Xt, yt = stored
    Xa, ya = np.vstack([X, Xt]), np.concatenate([y, yt])
    n = len(ya)

    def obj(w):
        t = Xa @ w
        return np.mean(np.logaddexp(0, t) - ya * t) + w[:54] @ w[:54] / (2 * n)

    w = np.zeros(55)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(Xa @ w)))
        g = Xa.T @ (p - ya) / n
        g[:54] += w[:54] / n
        H = (Xa * (p * (1 - p))[:, None]).T @ Xa / n
        H[:54, :54] += np.eye(54) / n
        step = np.linalg.solve(H + 1e-12 * np.eye(55), g)
        f0, lam = obj(w), 1.0
        while obj(w - lam * step) > f0 and lam > 1e-12:
            lam /= 2
        w = w - lam * step
    got = forest.forest_logistic_reference_fit(spark, sf).first()
    assert got["n"] == n
    assert got["objective"] <= obj(w) * 1.005
    assert abs(got["train_accuracy"] - np.mean(((Xa @ w) > 0) == ya)) <= 0.01


def test_relu_network_learns(spark, sf, stored):
    _, y, _, yt = stored
    got = {r["split"]: r for r in forest.forest_relu_network(spark, sf).collect()}
    majority = max(np.mean(y), 1 - np.mean(y))
    assert got["test"]["accuracy"] >= min(majority, np.mean(yt == (np.mean(y) > 0.5)))
    assert got["train"]["loss"] < np.log(2)


def test_partial_split_is_never_used(spark, data_root):
    import tempfile

    sf = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="split-test-")
    # an attempt cut short before its commit marker: wrong rows, no COMMITTED file
    spark.range(3).selectExpr("id as line_id", "'train' as split", "0 as label", "array(0.0D) as features") \
        .write.parquet(f"{folder}/attempt-partial")
    first = forest.materialize_split(spark, sf, folder=folder)
    assert "attempt-partial" not in first.inputFiles()[0]
    assert first.count() > 3
    second = forest.materialize_split(spark, sf, folder=folder)
    assert sorted(second.inputFiles()) == sorted(first.inputFiles())
