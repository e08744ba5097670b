"""Size guards for anything that reaches the driver or is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a model-sized table may have before it is collected.
DEFAULT_COLLECT_LIMIT = 2_000_000
# Largest number of rows that is broadcast as the small side of a join.
DEFAULT_BROADCAST_ROWS = 1_000_000


class TooLargeError(RuntimeError):
    pass


def collect_bounded(df: DataFrame, limit: int = DEFAULT_COLLECT_LIMIT, what: str = "table"):
    """Collect a table whose size is bounded by the model, refusing if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join, broadcasting `small` only when its row count is within `max_rows`."""
    n = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)
