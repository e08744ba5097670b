"""One result per key from the partial results of many partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32


def merge_partials(partials: DataFrame, keys: Sequence[str], merge: Callable[[pd.DataFrame], pd.DataFrame],
                   fan_in: int = FAN_IN) -> DataFrame:
    """Merge rows that are unique by `keys` and `part` (0, 1, ...) until each key has one row.

    The merges form a tree: `merge` never gets more than `fan_in` rows, however
    many partitions there are. It returns one row of the same columns. The
    partials are read twice, so the caller persists them.
    """
    parts = (partials.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        partials = (partials.withColumn("part", F.floor(F.col("part") / fan_in).cast("int"))
                    .groupBy(*keys, "part").applyInPandas(merge, partials.schema))
        parts = -(-parts // fan_in)
        if parts == 1:
            return partials
