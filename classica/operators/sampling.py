"""Reproducible splits, samples, folds and top-k flags.

All random choices come from the seeded hash h(seed, id), and all positions
come from the exact bucketed rank, so results are independent of partitioning
and no step sorts the whole table in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.guards import join_small
from classica.core.hashing import HASH_BITS, seeded_hash
from classica.core.ranking import bucket_count, exact_rank, hash_bucket, range_bucket

# Keys among which the last train row is looked up on Spark's driver.
KEYS_TO_COLLECT = 100_000


def exact_floor(ratio: float, n: int) -> int:
    return math.floor(Fraction(str(ratio)) * n)


def hash_rank(rows: DataFrame, seed: int, id_col: str = "row_id", n: int | None = None,
              target_bucket_rows: int | None = None) -> DataFrame:
    """Add `_h` = h(seed, id) and a 0-based `rank` in (h, id) order."""
    n = rows.count() if n is None else n
    buckets = bucket_count(n, target_bucket_rows) if target_bucket_rows else bucket_count(n)
    hashed = rows.withColumn("_h", seeded_hash(seed, id_col))
    return exact_rank(hashed, ["_h", id_col], hash_bucket(F.col("_h"), buckets))


def id_rank(rows: DataFrame, id_col: str = "row_id", by=(), n: int | None = None,
            target_bucket_rows: int | None = None) -> DataFrame:
    """Add a 0-based `rank` in id order (within `by` groups) and `rank_group_size`."""
    n = rows.count() if n is None else n
    buckets = bucket_count(n, target_bucket_rows) if target_bucket_rows else bucket_count(n)
    return exact_rank(rows, [id_col], range_bucket(rows, id_col, buckets), by=by)


def last_key(keys: DataFrame, ratio: float, id_col: str) -> tuple[int, int, bool] | None:
    """Hash and id of the last of the first floor(ratio n) `keys` (_h, id), and whether equal keys follow it.

    Each pass counts the keys by 12 more bits of the hash and goes on in the
    bucket that holds the wanted one, until few keys are left to look at.
    """
    wanted, shift, size = None, HASH_BITS, None
    while size is None or (size > KEYS_TO_COLLECT and shift > 0):
        shift -= 12
        bucket = F.shiftright("_h", shift)
        sizes = sorted(tuple(r) for r in keys.groupBy(bucket.alias("bucket")).count().collect())
        if wanted is None:
            wanted = exact_floor(ratio, sum(n for _, n in sizes))
            if wanted == 0:
                return None
        for found, size in sizes:
            if size >= wanted:
                break
            wanted -= size
        keys = keys.where(bucket == found)
    for h, ident, n in sorted(tuple(r) for r in keys.groupBy("_h", id_col).count().collect()):
        if n >= wanted:
            return h, ident, n > wanted
        wanted -= n
    raise AssertionError("the counted keys have changed")


def split_train_test(rows: DataFrame, seed: int = 42, ratio: float = 0.8, id_col: str = "row_id",
                     target_bucket_rows: int | None = None) -> DataFrame:
    """Rows ordered by (h(seed, id), id); the first floor(ratio n) are 'train', the rest 'test'.

    Adds a `split` column to every row that has an id. The rows are labelled
    where they lie by comparison with the last train key; only if that key is
    stored several times, across the border, are they ranked.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    hashed = rows.withColumn("_h", seeded_hash(seed, id_col))
    last = last_key(hashed.select("_h", id_col), ratio, id_col)
    if last is None:
        return rows.withColumn("split", F.lit("test"))
    h, ident, shared = last
    if shared:
        n = rows.count()
        train = F.col("rank") < F.lit(exact_floor(ratio, n))
        hashed = hash_rank(rows, seed, id_col, n, target_bucket_rows)
    else:
        train = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(id_col) <= ident))
    return hashed.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("_h", "rank", "rank_group_size")


def sample_n(rows: DataFrame, n: int = 8000, seed: int = 42, id_col: str = "row_id",
             target_bucket_rows: int | None = None) -> DataFrame:
    """The min(n, count) rows of smallest (h(seed, id), id), with their 0-based `rank`."""
    ranked = hash_rank(rows, seed, id_col, None, target_bucket_rows)
    return ranked.where(F.col("rank") < F.lit(n)).drop("_h", "rank_group_size")


def sample_with_replacement(spark: SparkSession, rows: DataFrame, m: int, seed: int = 42,
                            id_col: str = "row_id", target_bucket_rows: int | None = None) -> DataFrame:
    """m draws: draw j takes the row of id-rank h(seed, j) mod n. Columns (draw, <id_col>)."""
    n = rows.count()
    if n == 0 or m <= 0:
        return spark.createDataFrame([], f"draw long, {id_col} long")
    ranked = id_rank(rows.select(id_col), id_col, n=n, target_bucket_rows=target_bucket_rows)
    draws = spark.range(m).select(F.col("id").alias("draw"))
    draws = draws.withColumn("rank", F.pmod(seeded_hash(seed, "draw"), F.lit(n)))
    return draws.join(ranked.select("rank", id_col), "rank").select("draw", id_col)


def split_per_class(rows: DataFrame, share: float = 0.8, id_col: str = "row_id", label_col: str = "label",
                    train_size=None, target_bucket_rows: int | None = None) -> DataFrame:
    """First rows of each class (by id) are 'train'.

    m_c = floor(share n_c) by default, or `train_size(n_c_column)`; a class with at
    least two rows keeps at least one row on each side.
    """
    labelled = rows.where(F.col(label_col).isNotNull())
    ranked = id_rank(labelled, id_col, by=[label_col], target_bucket_rows=target_bucket_rows)
    n_c = F.col("rank_group_size")
    if train_size is None:
        frac = Fraction(str(share))
        m = F.floor(n_c * F.lit(frac.numerator) / F.lit(frac.denominator))
    else:
        m = train_size(n_c)
    m = F.when(n_c >= 2, F.least(F.greatest(m, F.lit(1)), n_c - 1)).otherwise(m)
    return ranked.withColumn("split", F.when(F.col("rank") < m, F.lit("train")).otherwise(F.lit("test"))).drop(
        "rank", "rank_group_size"
    )


def stratified_folds(rows: DataFrame, k: int = 5, id_col: str = "line_id", label_col: str = "label",
                     target_bucket_rows: int | None = None) -> DataFrame:
    """Fold 1..k per class in contiguous id blocks, sizes differing by at most one, larger first."""
    labelled = rows.where(F.col(label_col).isNotNull())
    ranked = id_rank(labelled, id_col, by=[label_col], target_bucket_rows=target_bucket_rows)
    n_c = F.col("rank_group_size")
    r = F.col("rank")
    q = F.floor(n_c / k)
    rem = n_c - q * k
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1)) + 1).otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1))) + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("rank", "rank_group_size")


def label_by_block(rows: DataFrame, block: int = 200, id_col: str = "row_id",
                   target_bucket_rows: int | None = None) -> DataFrame:
    """label = floor(rank / block) with rows ranked by id."""
    ranked = id_rank(rows.select(id_col), id_col, target_bucket_rows=target_bucket_rows)
    return ranked.select(id_col, F.floor(F.col("rank") / block).cast("int").alias("label"))


def flag_top_k(rows: DataFrame, score, k: int, id_col: str = "row_id", flag: str = "extreme") -> DataFrame:
    """Flag the k rows of largest `score` (ties to the lowest id).

    The k winners are found with a bounded top-k (per-partition heaps merged),
    then joined back; k is a parameter, so the broadcast side is bounded by it.
    """
    scored = rows.withColumn("_score", score)
    top = scored.orderBy(F.col("_score").desc(), F.col(id_col).asc()).limit(k).select(id_col, F.lit(True).alias(flag))
    out = join_small(scored, top, on=id_col, how="left", small_rows=k)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_score")
