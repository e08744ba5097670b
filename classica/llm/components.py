"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classica.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of the links `a, b`; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then every node and its smaller neighbours
    go to the smallest. Long chains halve in each round, and no neighbourhood
    is ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component-edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
        large = (both.where("b > a").join(lowest, F.col("a") == F.col("of"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        large = large.unionByName(lowest.where("low != of").select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct()
        lowest = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("of")).select("b", "low")
        edges = stored(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct(), "component-edges")
