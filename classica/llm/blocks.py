"""Searches of a query set against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_in_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     schema: str, group: str, query_rows: int, block_rows: int) -> DataFrame:
    """`search(queries, rows)` for every pair of a query block and a row block of the same `group`.

    Both sides have columns `id`, `value` and `group`. A task holds one block
    of each side, so its memory does not depend on the size of the tables;
    a query block crosses the network once per row block, and the reverse.
    """
    n_queries = max(1, -(-queries.count() // query_rows))
    n_rows = max(1, -(-rows.count() // block_rows))

    def dealt(side: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id", "value"), F.lit(own_n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))))

    left = dealt(queries, "query_block", n_queries, "row_block", n_rows).groupBy(group, "query_block", "row_block")
    right = dealt(rows, "row_block", n_rows, "query_block", n_queries).groupBy(group, "query_block", "row_block")
    return left.cogroup(right).applyInPandas(search, schema)


def best_of_blocks(found: DataFrame, k: int, order: list) -> DataFrame:
    """The k best rows per query over all blocks, with their rank."""
    best = Window.partitionBy("query_id").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
