"""Link documents whose word-shingle sets are similar, by adaptive multi-match prefixes.

All shingles have one global order, rare ones first. Two sets of n and k
shingles with Jaccard similarity t share at least o = ceil(t (n + k) / (1 + t)),
so among the first n - o + m and k - o + m of them there are at least m common
ones. A prefix is stored for the smallest partner possible. Every
document chooses its m by what its prefix would cost: where prefix shingles
are frequent, a longer prefix with more matches required leaves fewer
candidates to verify.

Groups of copies never become pairs. Documents with equal sets are joined
first. Then each shingle links its documents to one pivot, verified links are
collapsed into components, and only shingles that still span several
components are compared in full, across components.

Defined results for unusual input: null texts and texts without words have no
shingles and stay alone; documents with fewer words than a shingle have their
whole sequence as the only one; rows that repeat an id belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.components import components
from classica.llm.shingles import shingle_sets
from classica.llm.storage import field, stored

COUNTERS = 1 << 20
FAN_IN = 32
MOST_MATCHES = 3
STAR_ROUNDS = 1


def set_keys(documents: DataFrame, width: int) -> DataFrame:
    """`doc_id, n, high, low`: size of each shingle set and a 128-bit key that equal sets share."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"], width):
                with np.errstate(over="ignore"):
                    other = (s ^ (s >> np.uint64(27))) * np.uint64(0xD6E8FEB86659FD93)
                    rows.append((len(s), s.sum(dtype=np.uint64).astype(np.int64), (other ^ (other >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "high", "low"]).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n", "high", "low"]]

    return documents.mapInPandas(keys, "doc_id long, n long, high long, low long")


def shingle_counts(documents: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur over all documents, in a fixed number of hashed counters.

    The counters only decide the order of shingles; any order gives the same
    links. Partitions are added up in groups of `FAN_IN` at a time.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for s in shingle_sets(batch["text"], width):
                total[(s >> np.uint64(44)).astype(np.int64)] += 1
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "counts": [total.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS, np.uint32)
        for counts in group["counts"]:
            total += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"part": [int(group["part"].iloc[0]) // FAN_IN], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    parts, n = documents.mapInPandas(count, schema), documents.rdd.getNumPartitions()
    while n > 1:
        parts, n = stored(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(add, schema), "shingle-counts"), -(-n // FAN_IN)
    row = parts.first()
    return np.frombuffer(row["counts"], np.uint32) if row else np.zeros(COUNTERS, np.uint32)


def prefixes(documents: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The first shingles of every set, each with its `place` in the global order: `shingle, doc_id, n, place`."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sizes, places, found = [], [], [], []
            for doc_id, s in zip(batch["doc_id"], shingle_sets(batch["text"], width), strict=True):
                base = len(s) - -(-percent * len(s) // 100)
                order = np.lexsort((s, shared.value[(s >> np.uint64(44)).astype(np.int64)]))[: base + MOST_MATCHES]
                found.append(s[order].astype(np.int64))
                places.append(np.arange(len(order)))
                ids.append(np.full(len(order), doc_id))
                sizes.append(np.full(len(order), len(s)))
            if found:
                yield pd.DataFrame({"shingle": np.concatenate(found), "doc_id": np.concatenate(ids),
                                    "n": np.concatenate(sizes), "place": np.concatenate(places)})

    return documents.mapInPandas(first_shingles, "shingle long, doc_id long, n int, place int")


def similar_pairs(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs `a, b` whose whole sets have at least the wanted similarity."""

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    texts = [documents.select(F.col("doc_id").alias(f"id_{side}"), F.col("text").alias(f"text_{side}")) for side in "ab"]
    joined = pairs.join(texts[0], F.col("a") == F.col("id_a")).join(texts[1], F.col("b") == F.col("id_b"))
    return joined.select("a", "b", "text_a", "text_b").mapInPandas(verified, "a long, b long")


def _compatible(percent: int) -> Column:
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _star_pairs(postings: DataFrame, percent: int, seed: int) -> DataFrame:
    """Each shingle's documents of other components with the shingle's pivot, if they meet in several shingles."""
    draw = F.xxhash64(F.lit(seed), "doc_id") if seed else F.col("doc_id")
    pivots = postings.groupBy("shingle").agg(F.min(F.struct(draw.alias("draw"), "doc_id", "n", "component")).alias("pivot"))
    met = postings.join(pivots, "shingle").withColumn("other_n", F.col("pivot.n")).where(
        (F.col("component") != F.col("pivot.component")) & _compatible(percent))
    return (met.groupBy(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b"))
            .agg(F.count("*").alias("met"), F.min("n").alias("n")).where(F.col("met") >= F.least(F.lit(MOST_MATCHES), F.col("n"))).select("a", "b"))


def _all_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs across components that share as many prefix shingles as both documents ask for."""
    own_length = F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent))
    cost = [F.sum(F.when(F.col("place") < own_length + m, F.col("holding") - 1).otherwise(0)) for m in range(1, MOST_MATCHES + 1)]
    # candidates with m matches: each takes up m of the rows that the prefix meets, and each costs a verification
    by_cost = F.array(*[F.struct((c + 8 * c / m).alias("cost"), F.lit(m).alias("matches")) for m, c in enumerate(cost, 1)])
    wanted = postings.groupBy("doc_id").agg(F.array_min(by_cost)["matches"].alias("matches"))
    rows = postings.join(wanted, "doc_id").select("shingle", "doc_id", "n", "place", "component", F.least("matches", "n").alias("matches"))
    others = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "component", "matches")])
    # what similar sets share at least, which can be less than the matches that small sets ask for
    shared = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    matches = F.least("matches", "other_matches", shared)
    beyond = matches - shared
    met = rows.join(others, "shingle").where(
        (F.col("doc_id") < F.col("other_doc_id")) & (F.col("component") != F.col("other_component")) & _compatible(percent)
        & (F.col("place") < F.col("n") + beyond) & (F.col("other_place") < F.col("other_n") + beyond))
    return (met.groupBy(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"))
            .agg(F.count("*").alias("met"), F.min(matches).alias("matches")).where("met >= matches").select("a", "b"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` per document.

    Documents are linked when their sets of `width`-word shingles have a
    Jaccard similarity of at least `percent` / 100; a component is named by
    the smallest id that links lead to.
    """
    texts = documents.select(field("doc_id").cast("long").alias("doc_id"), field("text").alias("text"))
    keyed = stored(set_keys(texts.where("doc_id is not null"), width), "shingle-keys")
    classes = keyed.where("n > 0").groupBy("n", "high", "low").agg(F.min("doc_id").alias("first"))
    same = keyed.join(classes, ["n", "high", "low"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b")
    distinct = stored(texts.join(classes.select("first").distinct(), F.col("doc_id") == F.col("first")).drop("first"), "shingle-distinct")
    first = prefixes(distinct, width, percent, shingle_counts(distinct, width))
    rows = stored(first, "shingle-prefixes")
    held = rows.groupBy("shingle").agg(F.count("*").alias("holding")).where("holding > 1")
    postings = stored(rows.join(held, "shingle"), "shingle-postings")
    links = stored(same, "shingle-links")
    for round_ in range(STAR_ROUNDS + 1):
        found = components(links).select(F.col("node"), F.col("component").alias("of_node"))
        placed = postings.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("of_node", "doc_id"))
        several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        open_rows = stored(placed.join(several, "shingle", "left_semi").drop("node", "of_node"), "shingle-open")
        pairs = _star_pairs(open_rows, percent, round_) if round_ < STAR_ROUNDS else _all_pairs(open_rows, percent)
        links = stored(links.unionByName(similar_pairs(pairs, distinct, width, percent)), "shingle-links")
    found = components(links)
    sizes = keyed.select("doc_id", F.col("n").alias("n_shingles"))
    return sizes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more of their four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), width=4, percent=85)
