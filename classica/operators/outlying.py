"""Gross outliers of many groups of rows, judged by the spread of the rows that remain without them.

Every round takes the mean and covariance of each group's kept rows, and drops
the rows that lie too far out for them. A group is done once a round drops none
of its rows, and takes no part in later rounds. Moments are merged and
covariances decomposed on the executors; Spark's driver receives one mean and
the axes of one ellipsoid per group and round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classica.core.guards import collect_bounded
from classica.core.linalg import PINV_RCOND
from classica.core.moments import merged_moments, partial_moments
from classica.core.session import checkpoint_dir

# Deviations below this share of a group's mean are rounding, not spread.
ROUNDING = 1e-12
MAX_GROUPS = 100_000


@dataclass
class Spread:
    """Mean and scaled axes (width x rank) of one group's kept rows."""

    mean: np.ndarray
    axes: np.ndarray

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared Mahalanobis distances, by the pseudo-inverse of the covariance."""
        return (((x - self.mean) @ self.axes) ** 2).sum(axis=1)

    def too_far(self, x: np.ndarray, limit: float) -> np.ndarray:
        return self.distances(x) > limit * self.axes.shape[1]


def spreads(rows: DataFrame, group: str, features: str) -> dict[object, Spread]:
    """The spread of every group."""

    def axes(batches):
        for pdf in batches:
            out = []
            for mean, m2, n in zip(pdf["mean"], pdf["m2"], pdf["n"], strict=True):
                values, vectors = np.linalg.eigh(np.reshape(m2, (len(mean), len(mean))) / n)
                least = max(PINV_RCOND * values[-1], (ROUNDING * np.abs(mean).max()) ** 2)
                out.append((vectors[:, values > least] / np.sqrt(values[values > least])).ravel())
            yield pd.DataFrame({group: pdf[group], "mean": pdf["mean"], "axes": out})

    partials = partial_moments(rows, features, [group]).persist()
    fitted = merged_moments(partials, [group]).mapInPandas(axes, f"{group} string, mean array<double>, axes array<double>")
    got = collect_bounded(fitted, MAX_GROUPS, "groups of rows")
    partials.unpersist()
    return {r[group]: Spread(np.array(r["mean"]), np.array(r["axes"]).reshape(len(r["mean"]), -1)) for r in got}


def flag_outliers(rows: DataFrame, group: str, limit: float = 10.0, features: str = "features") -> DataFrame:
    """`rows` with `distance` under the last round's spread of their group, and `outlier`, true for dropped rows.

    A row is dropped where its squared distance exceeds `limit` times the
    rank of the covariance. `group` is a string column without nulls; features
    are finite and of one width per group. Equal rows all have distance 0.
    """
    checkpoint_dir(rows.sparkSession)
    rounds: dict[object, list[Spread]] = {}
    kept = rows.select(group, features).checkpoint()
    while True:
        latest = spreads(kept, group, features)
        for name, spread in latest.items():
            rounds.setdefault(name, []).append(spread)
        judged = _judge(kept, group, features, {name: [s] for name, s in latest.items()}, limit).checkpoint()
        unsettled = [r[0] for r in judged.where("outlier").select(group).distinct().collect()]
        if not unsettled:
            return _judge(rows, group, features, rounds, limit)
        kept = judged.where(~F.col("outlier") & F.col(group).isin(unsettled)).select(group, features)


def _judge(rows: DataFrame, group: str, features: str, rounds: dict[object, list[Spread]], limit: float) -> DataFrame:
    shipped = rows.sparkSession.sparkContext.broadcast(rounds)

    def run(batches):
        for pdf in batches:
            distance, outlier = np.zeros(len(pdf)), np.zeros(len(pdf), bool)
            for name, at in pdf.groupby(group).indices.items():
                x = np.stack(pdf[features].to_numpy()[at])
                distance[at] = shipped.value[name][-1].distances(x)
                outlier[at] = np.any([spread.too_far(x, limit) for spread in shipped.value[name]], axis=0)
            yield pdf.assign(distance=distance, outlier=outlier)

    return rows.mapInPandas(run, rows.select("*", F.lit(0.0).alias("distance"), F.lit(True).alias("outlier")).schema)
