"""Merkle manifest of a dataset: a digest per row, one per group, one of all, and a proof for every row.

Rows are leaves in order; every `fanout` neighbours become their common digest
until one is left, first within each group and then over the groups. A row's
proof lists the digests beside its path, so that anybody who has the row and
the root can check that the row belongs to the dataset.

No task sees a whole tree. Rows fall into blocks of `fanout ** LEVELS` leaves,
and each block hashes its own subtree. Then blocks exchange digests as in a
butterfly network: in round r a block meets those that differ from it in the
r-th digit of their number, and all of them hash the common ancestor. So every
block walks up to the root by itself and has gathered the upper part of its
leaves' proofs when it arrives; no pass back down is needed.

Defined results for unusual input: null columns count as null, not as empty;
rows without a place come first; equal rows are leaves of their own; a null
group is a group; an empty table has no leaves and no root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classica.core.guards import join_small
from classica.core.session import table_path
from classica.llm.storage import field, packed_row, stored

FANOUT = 8
LEVELS = 4
PATH = "tree string, block long, digest string, before array<string>, after array<string>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, so that no two rows look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _layers(digests: list[str], height: int, fanout: int) -> list[list[str]]:
    """All nodes of a subtree, from the leaves up."""
    layers = [digests]
    for _ in range(height):
        below = layers[-1]
        layers.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return layers


def _height(leaves: int, fanout: int) -> int:
    """Layers above the leaves that a block of a tree with so many leaves hashes by itself."""
    height = 0
    while leaves > 1 and height < LEVELS:
        leaves, height = -(-leaves // fanout), height + 1
    return height


def _placed(leaves: DataFrame, fanout: int) -> DataFrame:
    """Leaves with their exact position in their tree, the block it falls in and the size of the tree.

    A range shuffle brings neighbours together, so only the counts of its parts are summed over all rows.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(leaves.withColumn("copy", F.monotonically_increasing_id())
                   .repartitionByRange(parts, "tree", "place", "digest", "copy").withColumn("part", F.spark_partition_id()), "merkle-leaves")
    whole = Window.partitionBy("tree")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(whole).alias("leaves"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("earlier"))
    inner = Window.partitionBy("tree", "part").orderBy("place", "digest", "copy")
    position = F.col("earlier") + F.row_number().over(inner) - 1
    placed = join_small(dealt, stored(sizes, "merkle-sizes"), ["tree", "part"]).select("tree", "row", "digest", "leaves", position.alias("position"))
    return stored(placed, "merkle-placed").withColumn("block", F.floor(F.col("position") / fanout ** LEVELS))


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Root of every block's tree and the upper part of its leaves' proofs, after all rounds."""
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    for step in range(math.ceil(math.log(max(1, most), fanout) - 1e-9)):
        reach = fanout ** step
        own = F.floor(F.col("block") / reach)
        first = own - own % fanout
        last = F.least(first + fanout, F.ceil(F.col("blocks") / reach)) - 1
        # a peer is asked through the block at the same place below it, or through another one where its subtree ends early
        place = F.col("block") % reach % F.least(F.lit(reach), F.col("blocks") - F.col("peer") * reach)
        asked = (blocks.where(F.col("blocks") > reach).select("tree", "block", "blocks", own.alias("own"), F.explode(F.sequence(first, last)).alias("peer"))
                 .select("tree", "block", "own", "peer", (F.col("peer") * reach + place).alias("source")))
        told = asked.join(blocks.select("tree", F.col("block").alias("source"), F.col("digest").alias("told")), ["tree", "source"])

        def joined(side: Column) -> Column:
            return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(side, F.struct("peer", "told")))), lambda p: p["told"]), "")

        peers = told.groupBy("tree", "block").agg(
            joined(F.lit(True)).alias("all"), joined(F.col("peer") < F.col("own")).alias("left"), joined(F.col("peer") > F.col("own")).alias("right"))
        met = F.col("all").isNotNull()
        blocks = stored(blocks.join(peers, ["tree", "block"], "left").select(
            "tree", "block", "blocks", F.when(met, F.sha2("all", 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(met, F.array_append("before", F.col("left"))).otherwise(F.col("before")).alias("before"),
            F.when(met, F.array_append("after", F.col("right"))).otherwise(F.col("after")).alias("after")), "merkle-round")
    return blocks


def _rooted(placed: DataFrame, fanout: int) -> DataFrame:
    """One row per block: `tree, block, digest` of the tree's root, and `before, after` above the block."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        leaves = int(rows["leaves"].iloc[0])
        digests = list(rows.sort_values("position")["digest"])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "blocks": -(-leaves // fanout ** LEVELS),
                             "digest": _layers(digests, _height(leaves, fanout), fanout)[-1]})

    none = F.array().cast("array<string>")
    subtrees = (placed.select("tree", "block", "leaves", "position", "digest").groupBy("tree", "block")
                .applyInPandas(top, "tree string, block long, blocks long, digest string"))
    return _exchange(stored(subtrees.withColumns({"before": none, "after": none}), "merkle-blocks"), fanout)


def _proofs(placed: DataFrame, upper: DataFrame, fanout: int, added: dict[str, str]) -> DataFrame:
    """Every leaf with the digests beside its whole path; `added` columns of `upper` come along."""
    schema = ", ".join([f"row {placed.schema['row'].dataType.simpleString()}, leaf string, before array<string>, after array<string>",
                        *[f"{c} {t}" for c, t in added.items()]])

    def paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        layers = _layers(list(rows["digest"]), _height(int(rows["leaves"].iloc[0]), fanout), fanout)[:-1]
        sides = []
        for layer in layers:
            runs = [layer[i:i + fanout] for i in range(0, len(layer), fanout)]
            sides.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        upper_before, upper_after = list(above["before"].iloc[0]), list(above["after"].iloc[0])
        beside = [[side[i // fanout ** k] for k, side in enumerate(sides)] for i in range(len(rows))]
        return pd.DataFrame({"row": rows["row"], "leaf": rows["digest"],
                             "before": [[b for b, _ in own] + upper_before for own in beside],
                             "after": [[a for _, a in own] + upper_after for own in beside]} | {c: above[c].iloc[0] for c in added})

    return placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInPandas(paths, schema)


def merkle_manifest(rows: DataFrame, columns: Sequence[str], place: str, group: str, keep: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """Digests and proof of every row.

    Returns `row` (the columns `keep`), `leaf`, `subroot` (of the row's group),
    `root`, and the proof: `before` and `after` hold, layer by layer, the
    digests to the left and right of the path, each joined into one string.
    """
    leaves = rows.select(packed_row(rows, list(keep or [place])).alias("row"), field(place).alias("place"),
                         F.coalesce(F.concat(F.lit("="), field(group).cast("string")), F.lit("")).alias("tree"),
                         leaf_digest([field(c) for c in columns]).alias("digest"))
    placed = _placed(leaves, fanout)
    upper = _rooted(placed, fanout)
    groups = _placed(upper.where("block = 0").select(F.struct("tree", F.col("digest").alias("subroot")).alias("row"),
                                                     F.col("tree").alias("place"), F.lit("").alias("tree"), "digest"), fanout)
    over_all = _rooted(groups, fanout)
    top = stored(_proofs(groups, over_all.withColumnRenamed("digest", "root"), fanout, {"root": "string"}), "merkle-groups").select(
        "row.tree", "row.subroot", "root", F.col("before").alias("top_before"), F.col("after").alias("top_after"))
    full = join_small(upper, top, "tree").select("tree", "block", "subroot", "root", F.concat("before", "top_before").alias("before"),
                                                 F.concat("after", "top_after").alias("after"))
    return _proofs(placed, full, fanout, {"subroot": "string", "root": "string"})


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """Root that a leaf leads to by a proof."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents, and what a check against it says after the text of every third one was lower-cased."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
                     ).otherwise(F.col("text"))
    received = documents.select(*columns, leaf_digest([*[F.col(c) for c in columns[:-1]], altered]).alias("received"))
    made = merkle_manifest(received, columns, place="doc_id", group="lang", keep=["doc_id", "received"])
    beside = F.zip_with("before", "after", lambda b, a: F.concat(b, a))
    return made.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                       folded(F.col("row.received"), F.col("before"), F.col("after")).alias("folded_root")
                       ).withColumn("verified", F.col("folded_root") == F.col("root"))
