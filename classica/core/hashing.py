"""Portable seeded hash used for every reproducible random choice.

h(seed, id) is the first 15 hex digits of md5('<seed>:<id>') read as a base-16
integer, so it lies in [0, 2^60). The same value is easy to compute in any SQL
engine, in Python's hashlib, and on Spark, and it depends only on (seed, id):
results never depend on partitioning or row order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SCALE = float(2**HASH_BITS)


def seeded_hash(seed: int, id_col: Column | str) -> Column:
    """Spark column computing h(seed, id) as a long."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{int(seed)}:"), col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def uniform01(seed: int, id_col: Column | str) -> Column:
    """A uniform draw in [0, 1) derived from h(seed, id)."""
    return seeded_hash(seed, id_col).cast("double") / F.lit(HASH_SCALE)


def py_hash(seed: int, ident: int) -> int:
    """Pure-Python h(seed, id), for tests and driver-side draws."""
    digest = hashlib.md5(f"{int(seed)}:{int(ident)}".encode("utf-8")).hexdigest()
    return int(digest[:15], 16)
