"""Stored intermediate tables and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import fresh_output, remove_output

WORD = r"[^\x20\x09-\x0D]+"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs only the tasks it was running.
    """
    path = fresh_output(frame.sparkSession, f"llm-{name}")
    frame.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def only_last_kept(spark: SparkSession) -> Iterator[None]:
    """Of the tables that `stored` writes within the block, all but the last one are removed at its end."""
    written: list[str] = []
    before = _written.set(written)
    try:
        yield
    finally:
        _written.reset(before)
    if (outer := _written.get()) is not None:
        outer += written[-1:]
    for path in written[:-1]:
        remove_output(spark, path)


def field(name: str) -> Column:
    """A top-level column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed_row(frame: DataFrame, columns: list[str]) -> Column:
    """The given columns as one struct, so that added columns cannot clash with them."""
    return F.struct(*[field(c).alias(c) for c in columns])


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
