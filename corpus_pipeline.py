"""From raw documents to packed training sequences, in stored stages.

Each stage gets what the one before it kept, written as Parquet and read again,
so a failed run loses one stage at most. Tables that a stage needs on its way are
removed when it is done:

1. toxicity        documents that the classifier chain calls toxic go
2. near_duplicates one document of each group of similar documents stays
3. repeated_text   byte strings of 200 and more that occur elsewhere are cut out
4. mixing          sources are repeated or thinned to their target weights
5. packing         the mix is tokenised and packed into sequences of 2048 tokens

Defined results for unusual input: documents with a null or empty text pass
the first three stages and leave with the fourth, which takes nothing of them;
so do documents of which `repeated_text` leaves nothing. Without usable labels
no document is toxic. Documents without an id are never near duplicates. Rows
stored twice are copies, of which one stays. Very long texts are read whole.
Columns of any name pass through until packing. An empty table gives an empty
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.guards import join_small
from classica.core.session import table_path
from classica.llm.mixing import mixed_documents
from classica.llm.packing import pack
from classica.llm.shingle_join import near_duplicates
from classica.llm.storage import only_last_kept, packed_row, stored
from classica.llm.suffix_dedup import remove_repeated_strings
from classica.llm.toxicity import score_toxicity, toxicity_chain

# Nearly all passages of more than 50 words have as many bytes.
REPEATED_BYTES = 200
REPEATED_WINDOW = 136


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    chain = toxicity_chain(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, chain, keep=docs.columns).where(~F.col("is_toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles; documents without an id stay.

    An id stored with different texts names a document for each of them.
    """
    own, text_key = docs.where("doc_id is not null"), F.xxhash64("text")
    several = stored(own.groupBy(F.col("doc_id").alias("of_id")).agg(F.min(text_key).alias("low"), F.max(text_key).alias("high"))
                     .where("low != high").select("of_id"), "pipeline-repeated-ids")
    key = F.when(F.col("of_id").isNull(), F.col("row.doc_id").cast("long")).otherwise(F.xxhash64("row.doc_id", "row.text"))
    keyed = join_small(own.select(packed_row(own, own.columns).alias("row")), several, F.col("row.doc_id") == F.col("of_id"), "left").select(
        "row", key.alias("key"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_key")).distinct()
    kept = keyed.join(first, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that occur elsewhere; characters cut in half go too."""
    cut = remove_repeated_strings(docs, keep=[c for c in docs.columns if c != "text"], length=REPEATED_BYTES, window=REPEATED_WINDOW,
                                  characters=True)
    text = F.col("kept").cast("string")
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(F.char_length(text)).cast(
            docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the `documents` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with only_last_kept(spark):
            docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
