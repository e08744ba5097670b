"""Validation and assembly of dense labelled samples.

A sample table has (row_id, dataset, features array<double>, label int).
A data set's rows are valid when the features are present, have the data
set's common width and are all finite, and (for a labelled data set) the label
is present. Invalid rows are kept aside in a quarantine table with one reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classica.core.guards import collect_bounded, join_small

REASONS = ("null_features", "wrong_width", "non_finite", "null_label")


@dataclass
class Assembled:
    rows: DataFrame
    quarantine: DataFrame
    width: int | None
    labelled: bool


def non_finite(col: Column) -> Column:
    """True when any element is null, NaN or infinite."""
    return F.exists(col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def width_profile(rows: DataFrame):
    """Most frequent features length (smaller on ties) and whether any label is present."""
    stats = collect_bounded(
        rows.groupBy(F.when(F.col("features").isNotNull(), F.size("features")).alias("w")).agg(
            F.count(F.lit(1)).alias("n"), F.max(F.col("label").isNotNull().cast("int")).alias("lab")
        ),
        limit=100_000,
        what="feature width profile",
    )
    labelled = any((r["lab"] or 0) > 0 for r in stats)
    widths = [(r["n"], r["w"]) for r in stats if r["w"] is not None]
    if not widths:
        return None, labelled
    widths.sort(key=lambda t: (-t[0], t[1]))
    return int(widths[0][1]), labelled


def reason_column(width: int | None, labelled: bool, require_label: bool | None = None) -> Column:
    need_label = labelled if require_label is None else require_label
    reason = (
        F.when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != F.lit(-1 if width is None else width), F.lit("wrong_width"))
        .when(non_finite(F.col("features")), F.lit("non_finite"))
    )
    if need_label:
        reason = reason.when(F.col("label").isNull(), F.lit("null_label"))
    return reason


def assemble_samples(feature_rows: DataFrame, dataset: str, width: int | None = None,
                     require_label: bool | None = None) -> Assembled:
    """Valid rows (row_id, features, label) of one data set and the quarantine (row_id, reason).

    `require_label=True` also quarantines unlabelled rows of an unlabelled data set;
    by default labels are required exactly when the data set has any.
    """
    rows = feature_rows.where(F.col("dataset") == F.lit(dataset)).select(
        "row_id", F.col("features").cast("array<double>").alias("features"), F.col("label").cast("int").alias("label")
    )
    default_width, labelled = width_profile(rows)
    width = default_width if width is None else width
    tagged = rows.withColumn("_reason", reason_column(width, labelled, require_label))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("row_id", F.col("_reason").alias("reason"))
    return Assembled(valid, quarantine, width, labelled)


def assemble_all(feature_rows: DataFrame) -> DataFrame:
    """Rows of every data set (row_id, dataset, features, label) with the `reason` they are invalid for, null where valid.

    Width and need of a label are each data set's own, as in `assemble_samples`.
    """
    rows = feature_rows.select("row_id", "dataset", F.col("features").cast("array<double>").alias("features"), F.col("label").cast("int").alias("label"))
    width = F.when(F.col("features").isNotNull(), F.size("features")).alias("width")
    profile = (rows.groupBy("dataset", width).agg(F.count("*").alias("n"), F.max(F.col("label").isNotNull()).alias("labelled"))
               .groupBy("dataset").agg(F.min_by("width", F.when(F.col("width").isNotNull(), F.struct(-F.col("n"), F.col("width")))).alias("width"),
                                       F.max("labelled").alias("labelled")))
    reason = reason_column(F.coalesce("width", F.lit(-1)), False).when(F.col("labelled") & F.col("label").isNull(), "null_label")
    return join_small(rows, profile, "dataset").select("row_id", "dataset", "features", "label", reason.alias("reason"))
