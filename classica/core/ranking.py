"""Exact ranks without a single-task sort.

A global `row_number()` over an unpartitioned window sends every row to one
task. Instead rows are put into buckets that are monotone in the sort order
(the top bits of a uniform hash, or an id range), bucket sizes are counted, a
prefix sum over the small count table gives each bucket its offset, and
`row_number()` runs inside each bucket only. The rank is exact, and no task
sees more than one bucket. Optional `by` columns rank within groups; the
bucket column also splits a hot group across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classica.core.guards import join_small

# Rows per bucket that one task sorts comfortably.
TARGET_BUCKET_ROWS = 2_000_000


def bucket_count(n: int, target: int = TARGET_BUCKET_ROWS) -> int:
    return max(1, int(math.ceil(n / max(1, target))))


def hash_bucket(hash_col: Column, n_buckets: int, hash_bits: int = 60) -> Column:
    """Bucket from the top bits of a uniform hash in [0, 2^hash_bits)."""
    bits = max(0, int(math.ceil(math.log2(max(1, n_buckets)))))
    shift = hash_bits - bits
    return F.shiftright(hash_col, shift) if bits > 0 else F.lit(0)


def range_bucket(df: DataFrame, col: str, n_buckets: int) -> Column:
    """Bucket from equal-width ranges of a numeric column (computes min and max)."""
    if n_buckets <= 1:
        return F.lit(0)
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return F.lit(0)
    width = max(1.0, (float(hi) - float(lo) + 1.0) / n_buckets)
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("long")


def exact_rank(df: DataFrame, order_cols: Sequence[str | Column], bucket: Column,
               by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Add a 0-based rank within `by` groups in `order_cols` order.

    `bucket` must be non-decreasing in the sort order within each group.
    Also adds `<rank_col>_group_size`, the number of rows of the group.
    """
    by = list(by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    prior = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias(f"{rank_col}_group_size"),
    )
    joined = join_small(b, offsets, on=[*by, "_bucket"], how="inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
    return joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner) - 1).drop("_bucket", "_offset")


def exact_running(df: DataFrame, order_cols: Sequence[str | Column], bucket: Column, by: Sequence[str] = (),
                  sums: dict | None = None, rank_col: str = "rank") -> DataFrame:
    """Like `exact_rank`, and also inclusive running sums of the `sums` columns.

    Per-bucket totals are prefix-summed over the small bucket table, then added
    to running sums inside each bucket, so a hot group is still split across
    tasks and the result is exact.
    """
    by = list(by)
    sums = sums or {}
    b = df.withColumn("_bucket", bucket)
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.sum(c).alias(f"_tot_{k}") for k, c in sums.items()]
    counts = b.groupBy(*by, "_bucket").agg(*aggs)
    prior = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_tot_{k}").over(prior), F.lit(0)).alias(f"_off_{k}") for k in sums],
    )
    joined = join_small(b, offsets, on=[*by, "_bucket"], how="inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner) - 1)
    for k, c in sums.items():
        out = out.withColumn(k, F.col(f"_off_{k}") + F.sum(c).over(running))
    drop = ["_bucket", "_offset"] + [f"_off_{k}" for k in sums]
    return out.drop(*drop)
