"""Mix sources to target weights: capped water-filling and seeded repetition.

Every source gets a share of the mix in proportion to its weight, but never
more than `max_epochs` times its own size; what a capped source cannot take is
shared among the others by weight, until none is above its cap. The shares
are then drawn from the documents: whole repetitions of the entire source plus
one fractional repetition, for which documents are taken in the order of a
seeded hash until the target is reached.

Defined results for unusual input: a null text has size 0 and takes nothing;
a null source is a source of its own, last in order; repeated rows are
separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.storage import field, packed_row, stored, word_count

BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Target size per source from `source, source_size`.

    Sources in ascending order of cap / weight fill up first. The water level
    seen by a source is what the earlier, smaller ones leave, divided by the
    weight still open; a source whose cap lies below that level is capped, and
    the first one above it fixes the level for all that follow.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("place", F.row_number().over(order) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share))))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = ranked.withColumn("level", level)
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place_in_fill", "level"))).over(everything)
    return (levelled.withColumn("place_in_fill", F.row_number().over(filling))
            .withColumn("open_level", open_level["level"])
            .withColumn("target", F.when(F.col("open_level").isNull(), F.col("cap"))
                        .otherwise(F.least("cap", F.col("open_level") * F.col("weight"))))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[float] = (3.0, 1.0, 2.0),
        share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per document: `row` (the columns of `keep`), `size` in
    words, `source_size`, the source's `target` and `taken`, the words taken
    from this document with repetitions counted. Only the document at which a
    source reaches its target is taken in part.

    No group is ordered as a whole: documents fall into hash buckets, bucket
    sums locate the bucket in which the target is reached, and only that
    bucket's documents are ordered.
    """
    text_hash = F.xxhash64(F.lit(seed), field("doc_id"), field("text"))
    rows = stored(documents.select(
        packed_row(documents, list(keep)).alias("row"), field("source").alias("source"),
        word_count(field("text")).alias("size"), text_hash.alias("draw"),
        F.pmod(text_hash, F.lit(BUCKETS)).cast("int").alias("bucket")), "mix-sizes")
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    size = F.col("source_size")
    targets = (source_targets(sizes, weights, share, max_epochs)
               .withColumn("epochs", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long"))
               .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * size))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (buckets.withColumn("edge_before", F.coalesce(F.sum("bucket_size").over(running), F.lit(0)))
            .join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("edge_before") < F.col("rest")) & (F.col("rest") <= F.col("edge_before") + F.col("bucket_size")))
            .select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge_bucket"), "edge_before"))
    plan = stored(
        targets.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left")
        .select(F.col("source").alias("of"), "source_size", "target", "epochs", "rest",
                F.coalesce("edge_bucket", F.lit(-1)).alias("edge_bucket"), "edge_before"), "mix-plan")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    in_order = (Window.partitionBy("source").orderBy("draw", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    at_edge = joined.where(F.col("bucket") == F.col("edge_bucket")).withColumn(
        "part", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("edge_before")
                                             - F.coalesce(F.sum("size").over(in_order), F.lit(0)))))
    elsewhere = joined.where(F.col("bucket") != F.col("edge_bucket")).withColumn(
        "part", F.when(F.col("bucket") < F.col("edge_bucket"), F.col("size")).otherwise(0))
    return at_edge.unionByName(elsewhere).select(
        "row", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of the input: each document as often as it is taken.

    The document that is taken in part stays whole if at least half of it is wanted.
    """
    mixed = mix(documents, keep=documents.columns, **options)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (mixed.where(copies > 0)
            .select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
            .select("row.*"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, sources weighing 3, 1, 2 in turn, at most two epochs each."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return mix(documents).select("row.doc_id", "size", "source_size", "target", "taken")
