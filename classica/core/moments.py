"""Grouped first and second moments as a distributed reduce.

Each partition turns its Arrow batches into NumPy matrices and keeps, per key,
the count, the mean and the centred cross-product matrix M2 = sum (x-mean)(x-mean)^T.
Partials are merged on Spark by a tree of fixed fan-in, with the pairwise
update of Chan, Golub and LeVeque, which stays accurate where raw sums of
squares would cancel. Only one (n, mean, M2) per key reaches the
driver: its size is keys x d^2, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from classica.core.guards import TooLargeError
from classica.core.merging import FAN_IN, merge_partials

MAX_DRIVER_DOUBLES = 200_000_000


def _merge(acc, n_b, mean_b, m2_b):
    if acc is None:
        return [n_b, mean_b, m2_b]
    n_a, mean_a, m2_a = acc
    n = n_a + n_b
    delta = mean_b - mean_a
    mean = mean_a + delta * (n_b / n)
    m2 = m2_a + m2_b + np.outer(delta, delta) * (n_a * n_b / n)
    return [n, mean, m2]


def partial_moments(df: DataFrame, features: str = "features", keys: Sequence[str] = (),
                    cross: bool = True) -> DataFrame:
    """(n, mean, m2) per key and partition (`part`), with m2 the flattened d x d centred cross-products.

    Rows must have non-null features, of one common width per key. With cross=False
    only the diagonal (per-column sums of squared deviations) is kept.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("part", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("m2", T.ArrayType(T.DoubleType())),
        ]
    )
    cols = keys + [features]

    def partial(batches):
        from pyspark import TaskContext

        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[features].to_numpy()
            if keys:
                grouped = pdf.groupby(keys, dropna=False, sort=False).indices
            else:
                grouped = {(): np.arange(len(pdf))}
            for key, idx in grouped.items():
                if not isinstance(key, tuple):
                    key = (key,)
                key = tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in key)
                Xi = np.stack(X[idx]).astype(np.float64)
                mu = Xi.mean(axis=0)
                C = Xi - mu
                m2 = C.T @ C if cross else (C * C).sum(axis=0)
                acc[key] = _merge(acc.get(key), float(len(idx)), mu, m2)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        rows = []
        for key, (n, mu, m2) in acc.items():
            rows.append(list(key) + [part, int(n), mu.tolist(), np.ravel(m2).tolist()])
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return df.select(*cols).mapInPandas(partial, out_schema)


def merged_moments(partials: DataFrame, keys: Sequence[str] = (), cross: bool = True, fan_in: int = FAN_IN) -> DataFrame:
    """One (n, mean, m2) per key from the persisted rows of `partial_moments`."""
    keys = list(keys)

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for _, r in pdf.iterrows():
            mu = np.asarray(r["mean"], dtype=np.float64)
            m2 = np.asarray(r["m2"], dtype=np.float64)
            if cross:
                m2 = m2.reshape(len(mu), len(mu))
            acc = _merge(acc, float(r["n"]), mu, m2)
        first = pdf.iloc[0]
        row = [first[k] for k in keys] + [int(first["part"]), int(acc[0]), acc[1].tolist(), np.ravel(acc[2]).tolist()]
        return pd.DataFrame([row], columns=[*keys, "part", "n", "mean", "m2"])

    return merge_partials(partials, keys, combine, fan_in).drop("part")


def collect_moments(df: DataFrame, features: str = "features", keys: Sequence[str] = (),
                    width: int | None = None, cross: bool = True) -> dict:
    """Driver dict key-tuple -> (n, mean (d,), cov_m2 (d, d) or (d,))."""
    partials = partial_moments(df, features, keys, cross).persist()
    out = {}
    rows = merged_moments(partials, keys, cross).collect()
    partials.unpersist()
    if rows:
        d = len(rows[0]["mean"])
        if len(rows) * (d * d if cross else d) > MAX_DRIVER_DOUBLES:
            raise TooLargeError("moment matrices too large for the driver")
    for r in rows:
        mu = np.asarray(r["mean"], dtype=np.float64)
        m2 = np.asarray(r["m2"], dtype=np.float64)
        if cross:
            m2 = m2.reshape(len(mu), len(mu))
        out[tuple(r[k] for k in keys)] = (int(r["n"]), mu, m2)
    return out
