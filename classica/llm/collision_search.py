"""Approximate largest inner products by collision counting on single projections.

Every vector is projected on random lines, and each line keeps its vectors in
sorted order. A query opens a window around its own value on every line. A
vector collides where it lies in the window; once it has collided on enough
lines, its exact inner product is computed. If the vectors verified so far do
not settle the k nearest, all windows widen by a constant factor (the same
arrays serve every width), and counting goes on with what the windows gained.

Largest inner product becomes smallest distance by one more component, which
brings all vectors of a block to the same length.

Defined results for unusual input: vectors that are null, zero or hold null or
non-finite components take no part; vectors are only compared with vectors of
their own width; equal scores are ordered by id; fewer than k rows give them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.blocks import best_of_blocks, search_in_blocks

FOUND = "query_id long, vec_id long, score double"


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.longest = np.sqrt(squares.max())
        extra = np.sqrt(np.maximum(0, squares.max() - squares))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        values = (np.column_stack([vectors, extra]) / self.longest) @ self.lines
        self.order = np.argsort(values, axis=0).T.copy()
        self.sorted = np.take_along_axis(values, self.order.T, axis=0).T.copy()

    def nearest(self, query_id: int, query: np.ndarray, k: int, share: float, width: float, growth: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors of other ids that were verified.

        `share` is the part of the lines a vector must collide on, `width` the
        half width of a window per unit of distance, `growth` the factor by
        which the searched distance grows.
        """
        n, lines = len(self.ids), len(self.order)
        length = np.linalg.norm(query)
        centre = (query / length) @ self.lines[:-1]
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre, strict=True)])
        counts, verified = np.zeros(n, np.int16), self.ids == query_id
        ids, scores, distance = np.empty(0, np.int64), np.empty(0), 0.5
        while True:
            at = np.array([np.searchsorted(s, (c - width * distance, c + width * distance))
                           for s, c in zip(self.sorted, centre, strict=True)])
            for order, new, a, b in zip(self.order, at, low, high, strict=True):
                counts[order[new[0]:a]] += 1  # a line holds every vector once
                counts[order[b:new[1]]] += 1
            low, high = at.T
            new = np.flatnonzero((counts >= share * lines) & ~verified)
            verified[new] = True
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if verified.all():
                break
            if len(ids) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k] / (length * self.longest)
                if np.sqrt(max(0.0, 2 - 2 * worst)) <= distance:
                    break
            distance *= growth
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, lines: int = 32, share: float = 0.75, width: float = 1.3,
                     growth: float = 1.2, seed: int = 11, query_rows: int = 1 << 9, block_rows: int = 1 << 16) -> DataFrame:
    """The k largest inner products found for every query: `query_id, rank, vec_id, score`.

    Both tables have `id long, value array<double>`.
    """

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = ProjectionIndex(block["id"].to_numpy(), np.stack(block["value"].to_numpy()), lines, seed)
        out = []
        for query_id, query in zip(wanted["id"], wanted["value"], strict=True):
            ids, scores = index.nearest(query_id, query, k, share, width, growth)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out)

    def usable(side: DataFrame) -> DataFrame:
        finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (side.where(F.col("id").isNotNull() & finite & F.exists("value", lambda x: x != 0))
                .withColumn("width", F.size("value")))

    found = search_in_blocks(usable(queries).dropDuplicates(["id", "value"]), usable(vectors), search, FOUND,
                             "width", query_rows, block_rows)
    return best_of_blocks(found, k, [F.desc("score"), "vec_id"]).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 embeddings with the largest inner product found for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("value"))
    return largest_products(vectors, vectors.where(F.col("id") % 20 == 0), k)
