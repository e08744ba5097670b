"""Decoded grey-scale images: validation and scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class ValidImages:
    rows: DataFrame
    quarantine: DataFrame


def image_reason(require_digit: bool, expected_len: int | None = None):
    n = F.col("n_rows") * F.col("n_cols")
    reason = (
        F.when(F.col("pixels").isNull(), F.lit("null_pixels"))
        .when(F.size("pixels") != n, F.lit("ragged_pixels"))
    )
    if expected_len is not None:
        reason = reason.when(F.size("pixels") != F.lit(expected_len), F.lit("wrong_shape"))
    reason = reason.when(F.exists("pixels", lambda p: p.isNull() | (p < 0) | (p > 255)), F.lit("bad_pixel"))
    if require_digit:
        reason = reason.when(F.col("digit").isNull(), F.lit("null_digit"))
    return reason


def valid_images(pixel_samples: DataFrame, require_digit: bool = True, expected_len: int | None = None) -> ValidImages:
    tagged = pixel_samples.withColumn("_reason", image_reason(require_digit, expected_len))
    rows = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("sample_id", F.col("_reason").alias("reason"))
    return ValidImages(rows, quarantine)


def source_kind(col="source_file"):
    """'train' for train-images files, 't10k' for test files."""
    return F.when(F.col(col).startswith("train"), F.lit("train")).otherwise(F.lit("t10k"))


def scale_pixels(images: DataFrame) -> DataFrame:
    """(p / 255 - 0.5) / 0.5 for every pixel: 0 maps to -1, 255 to 1."""
    return images.select(
        "sample_id",
        F.transform("pixels", lambda p: (p.cast("double") / 255.0 - 0.5) / 0.5).alias("features"),
        "digit",
    )
