"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, tol):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, (list, tuple, np.ndarray)):
        return b is not None and len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)):
        return b is not None and abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)):
        return b is not None and int(a) == int(b)
    return a == b


def _norm(v):
    import pandas as pd

    if isinstance(v, np.ndarray):
        return v.tolist()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tz is not None else v
    try:
        if v is np.nan or (isinstance(v, float) and math.isnan(v)):
            return None
    except TypeError:
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_matches_sql(df, sf_dir: str, sql: str, key, tol: float = 1e-9):
    got = df.toPandas()
    want = duck(sf_dir, sql)
    cols = [f.name for f in df.schema.fields]
    assert list(want.columns) == cols, (list(want.columns), cols)
    key = list(key)
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in cols:
            a, b = _norm(w.at[i, c]), _norm(g.at[i, c])
            if not _same(a, b, tol):
                bad.append((i, c, a, b))
    assert not bad, bad[:10]
