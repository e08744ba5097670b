"""Gaussian mixtures by EM with a distributed E-step.

Each round, every partition turns its Arrow batches into NumPy matrices,
computes responsibilities under the current components and emits, per
component, the sums of r, r x and r x x^T and its share of the
log-likelihood. The partials are merged per component on Spark; only K
components' statistics (K x d^2 numbers) reach the driver, where the M-step
runs. The model (weights, means, covariances) is broadcast each round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PART_SCHEMA = T.StructType([
    T.StructField("component", T.IntegerType()), T.StructField("r", T.DoubleType()),
    T.StructField("rx", T.ArrayType(T.DoubleType())), T.StructField("rxx", T.ArrayType(T.DoubleType())),
    T.StructField("ll", T.DoubleType()), T.StructField("n", T.LongType()),
])


@dataclass
class Mixture:
    weights: np.ndarray  # (K,)
    means: np.ndarray  # (K, d)
    covs: np.ndarray  # (K, d, d)
    log_likelihood: float
    rounds: int
    history: list


def _log_densities(X, means, covs, weights):
    K, d = means.shape
    out = np.empty((len(X), K))
    for c in range(K):
        L = np.linalg.cholesky(covs[c])
        z = np.linalg.solve(L, (X - means[c]).T)
        out[:, c] = (np.log(weights[c]) - 0.5 * (z * z).sum(axis=0) - np.log(np.diag(L)).sum()
                     - 0.5 * d * np.log(2.0 * np.pi))
    return out


def _e_step(data: DataFrame, model, features: str):
    spark = data.sparkSession
    b = spark.sparkContext.broadcast(model)

    def run(batches):
        w, m, c = b.value
        K, d = m.shape
        r_s, rx_s, rxx_s, ll, n = np.zeros(K), np.zeros((K, d)), np.zeros((K, d, d)), 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[features].to_numpy()).astype(np.float64)
            logp = _log_densities(X, m, c, w)
            top = logp.max(axis=1, keepdims=True)
            norm = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
            R = np.exp(logp - norm[:, None])
            r_s += R.sum(axis=0)
            rx_s += R.T @ X
            rxx_s += np.einsum("nk,ni,nj->kij", R, X, X)
            ll += float(norm.sum())
            n += len(X)
        yield pd.DataFrame({"component": np.arange(K, dtype=np.int32), "r": r_s, "rx": list(rx_s),
                            "rxx": [v.ravel() for v in rxx_s], "ll": [ll] + [0.0] * (K - 1),
                            "n": [n] + [0] * (K - 1)})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"component": [int(pdf["component"].iloc[0])], "r": [pdf["r"].sum()],
                             "rx": [np.sum(np.stack(pdf["rx"].to_numpy()), axis=0)],
                             "rxx": [np.sum(np.stack(pdf["rxx"].to_numpy()), axis=0)],
                             "ll": [pdf["ll"].sum()], "n": [int(pdf["n"].sum())]})

    got = data.mapInPandas(run, PART_SCHEMA).groupBy("component").applyInPandas(merge, PART_SCHEMA).collect()
    b.unpersist()
    return sorted(got, key=lambda r: r["component"])


def fit_mixture(rows: DataFrame, weights, means, covs, max_rounds: int = 100, tol: float = 1e-8,
                reg: float = 1e-6, features: str = "features") -> Mixture:
    """EM from the given start until the log-likelihood gains less than tol relative, or max_rounds."""
    data = rows.select(features).persist()
    w, m, c = (np.asarray(weights, dtype=np.float64), np.asarray(means, dtype=np.float64),
               np.asarray(covs, dtype=np.float64))
    d = m.shape[1]
    history, prev, rounds = [], None, 0
    try:
        for rnd in range(1, max_rounds + 1):
            stats = _e_step(data, (w, m, c), features)
            n = sum(int(s["n"]) for s in stats)
            ll = sum(float(s["ll"]) for s in stats)
            history.append((rnd, ll))
            rounds = rnd
            if prev is not None and abs(ll - prev) <= tol * abs(ll):
                break
            prev = ll
            r = np.array([s["r"] for s in stats])
            rx = np.stack([np.asarray(s["rx"]) for s in stats])
            rxx = np.stack([np.asarray(s["rxx"]).reshape(d, d) for s in stats])
            keep = r > 0
            new_m = np.where(keep[:, None], rx / np.where(keep, r, 1.0)[:, None], m)
            new_c = c.copy()
            for k in np.flatnonzero(keep):
                new_c[k] = rxx[k] / r[k] - np.outer(new_m[k], new_m[k]) + reg * np.eye(d)
            w, m, c = np.where(keep, r / n, w), new_m, new_c
            w = w / w.sum()
    finally:
        data.unpersist()
    return Mixture(w, m, c, history[-1][1] if history else float("nan"), rounds, history)
