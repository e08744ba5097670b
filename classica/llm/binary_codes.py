"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments, each with its own index from segment value
to codes. If two codes differ in d bits, some segment differs in at most
d / segments bits. So the search looks up all segment values within radius 0 of
the query's, then 1, and so on, one segment at a time, verifies what it finds,
and ends as soon as the kth smallest distance found lies within the distance
that the radii searched so far are proven to cover.

Defined results for unusual input: a null code takes no part; codes are only
compared with codes of the same length; equal distances are ordered by id; an id
stored with the same code more than once counts once, with different codes once
for each; fewer than k rows give them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.blocks import best_of_blocks, search_in_blocks
from classica.llm.storage import stored

SEGMENT_BITS = 16
FOUND = "query_id long, vec_id long, distance int"


def _as_bytes(codes: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(code, np.uint8) for code in codes])


class SegmentIndex:
    """Codes of one block, indexed by each of their segments.

    `codes` holds one row of bytes per code. Of equal codes only the `k`
    smallest ids can be among the k nearest, so only those are kept.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int) -> None:
        order = np.lexsort((ids, *codes.T))
        codes, ids = codes[order], ids[order]
        first = np.r_[True, (codes[1:] != codes[:-1]).any(axis=1)][: len(ids)]
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
        self.ids, codes = ids[place < k], codes[place < k]
        self.words = self._words(codes)
        segments = self._segments(codes)
        self.order = [np.argsort(s, kind="stable") for s in segments]
        self.starts = [np.searchsorted(s[o], np.arange(2**SEGMENT_BITS + 1)) for s, o in zip(segments, self.order, strict=True)]
        values = np.arange(2**SEGMENT_BITS, dtype=np.int64)
        bits = np.bitwise_count(values)
        self.flips = [values[bits == r] for r in range(SEGMENT_BITS + 1)]

    @staticmethod
    def _words(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)

    @staticmethod
    def _segments(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, codes.shape[1] % 2))).view(np.uint16).astype(np.int64).T

    def nearest(self, query_id: int, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes of other ids."""
        word, segments = self._words(code[None])[0], self._segments(code[None])[:, 0]
        seen = self.ids == query_id
        ids, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius, flips in enumerate(self.flips):
            for j, value in enumerate(segments):
                a, b = self.starts[j][value ^ flips], self.starts[j][(value ^ flips) + 1]
                a, sizes = a[b > a], (b - a)[b > a]
                at = np.arange(sizes.sum()) + np.repeat(a - np.cumsum(sizes) + sizes, sizes)
                new = self.order[j][at]
                new = new[~seen[new]]
                seen[new] = True
                ids = np.concatenate([ids, self.ids[new]])
                distances = np.concatenate([distances, np.bitwise_count(self.words[new] ^ word).sum(axis=1, dtype=np.int64)])
                covered = len(segments) * radius + j
                if len(ids) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                    best = np.lexsort((ids, distances))[:k]
                    return ids[best], distances[best]
        best = np.lexsort((ids, distances))[:k]
        return ids[best], distances[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, query_rows: int = 1 << 9, block_rows: int = 1 << 17) -> DataFrame:
    """The k nearest codes of every query: `query_id, rank, vec_id, distance`, from `id long, value binary` tables."""

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "distance": []})
        index = SegmentIndex(block["id"].to_numpy(), _as_bytes(block["value"]), k + 1)
        out = []
        for query_id, code in zip(wanted["id"], _as_bytes(wanted["value"]), strict=True):
            ids, distances = index.nearest(query_id, code, k)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "distance": distances}))
        return pd.concat(out)

    def with_length(side: DataFrame) -> DataFrame:
        return side.where("id is not null and length(value) > 0").withColumn("code_length", F.length("value"))

    # with ids told apart, at most one of k + 1 equal codes is the query's own
    found = search_in_blocks(with_length(queries).dropDuplicates(["id", "value"]), with_length(codes).dropDuplicates(["id", "value"]),
                             search, FOUND, "code_length", query_rows, block_rows)
    return best_of_blocks(found, k, ["distance", "vec_id"]).select("query_id", "rank", "vec_id", "distance")


def sign_codes(vectors: DataFrame) -> DataFrame:
    """Binary codes with one bit per vector component: set where it is above 0."""

    @F.pandas_udf("binary")
    def signs(column: pd.Series) -> pd.Series:
        return column.map(lambda v: np.packbits(np.asarray(v) > 0).tobytes())

    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
            .select(F.col("vec_id").cast("long").alias("id"), signs("embedding").alias("value")))


def nearest_sign_codes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 nearest sign codes, by Hamming distance, of every vector whose id is divisible by 50."""
    codes = stored(sign_codes(spark.read.parquet(table_path(folder, "embeddings"))), "sign-codes")
    return nearest_codes(codes, codes.where(F.col("id") % 50 == 0), k)
