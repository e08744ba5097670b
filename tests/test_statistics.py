"""Statistics, projections, whitening and folds against NumPy and plain Python."""

import os

import numpy as np
import pytest

from classica.plans import preparation


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def signed(V):
    idx = np.argmax(np.abs(V), axis=0)
    return V * np.sign(V[idx, np.arange(V.shape[1])])


def test_stratified_folds_are_contiguous_ntiles(spark, sf):
    parsed = preparation.read_labeled_csv(spark, sf).toPandas()
    got = {r["line_id"]: r["fold"] for r in preparation.stratified_folds(spark, sf).collect()}
    for _, grp in parsed.groupby("label"):
        ids = sorted(grp["line_id"])
        n, k = len(ids), 5
        sizes = [n // k + (1 if f < n % k else 0) for f in range(k)]
        want, pos = {}, 0
        for f, size in enumerate(sizes, start=1):
            for i in ids[pos:pos + size]:
                want[i] = f
            pos += size
        assert {i: got[i] for i in ids} == want
