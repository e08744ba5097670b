"""Plain NumPy / DuckDB versions of inputs used by the brute-force tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tests.oracle import duck


def h(seed: int, ident: int) -> int:
    return int(hashlib.md5(f"{seed}:{ident}".encode()).hexdigest()[:15], 16)


def valid_rows(sf_dir: str, dataset: str, require_label: bool | None = None):
    """(row_id, X, label) of the valid rows of a data set, by the assembly rules."""
    df = duck(sf_dir, f"select row_id, coalesce(features, []::double[]) as features, features is null as nofeat, "
                      f"coalesce(label, -1) as label, label is null as nolab "
                      f"from feature_rows where dataset = '{dataset}'")
    df["features"] = [None if nf else f for f, nf in zip(df["features"], df["nofeat"])]
    lens = [len(f) for f in df["features"] if f is not None]
    counts = {}
    for n in lens:
        counts[n] = counts.get(n, 0) + 1
    width = sorted(counts.items(), key=lambda t: (-t[1], t[0]))[0][0]
    labelled = (~df["nolab"]).any() if require_label is None else require_label
    keep = []
    for rid, f, lab, nolab in zip(df["row_id"], df["features"], df["label"], df["nolab"]):
        lab = None if nolab else int(lab)
        if f is None or len(f) != width or not all(v is not None and math.isfinite(v) for v in f):
            continue
        if labelled and lab is None:
            continue
        keep.append((int(rid), np.asarray(f, dtype=float), lab))
    keep.sort()
    return keep


def split(rows, seed=42, ratio=0.8):
    order = sorted(rows, key=lambda r: (h(seed, r[0]), r[0]))
    n_train = math.floor(ratio * len(order))
    return order[:n_train], order[n_train:]


def one_nn(train, test):
    """Label of the nearest train row (lowest row_id on ties) for each test row."""
    out = {}
    for rid, x, _ in test:
        best = min(train, key=lambda t: (float(np.sum((t[1] - x) ** 2)), t[0]))
        out[rid] = best[2]
    return out
