"""Shared loading steps of the registered jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classica.core.session import fresh_output

from classica.sources.libsvm import ParsedSparse, read_corpus
from classica.sources.samples import Assembled, assemble_samples
from classica.sources.tables import read_table


def samples(spark: SparkSession, sf_dir: str, dataset: str, width: int | None = None,
            require_label: bool | None = None) -> Assembled:
    """Valid rows and quarantine of one data set of the `feature_rows` table."""
    return assemble_samples(read_table(spark, sf_dir, "feature_rows"), dataset, width, require_label)


def corpus(spark: SparkSession, sf_dir: str, name: str, persist: bool = True) -> ParsedSparse:
    """Parsed rows, quarantine and skipped-line count of one corpus of `libsvm_lines`.

    The parse is kept by default. Otherwise Spark filters by its result before
    the lines are dealt over the cluster, in the few tasks that read them.
    """
    return read_corpus(read_table(spark, sf_dir, "libsvm_lines"), name, persist=persist)


def side_table(spark: SparkSession, job: str, name: str, df: DataFrame) -> str:
    """Write a job's side output (quarantine, metrics, history, model) and return its folder."""
    path = f"{fresh_output(spark, job)}/{name}"
    df.write.parquet(path)
    return path


def written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write a job's main result once and read it back, cutting its lineage."""
    path = f"{fresh_output(spark, job)}/result"
    df.write.parquet(path)
    return spark.read.parquet(path)
