"""Jobs that find rows which don't fit the rest of their data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.operators.outlying import flag_outliers
from classica.plans.common import side_table
from classica.sources.samples import assemble_all
from classica.sources.tables import read_table


def feature_outliers(spark: SparkSession, sf_dir: str, limit: float = 10.0, by_label: bool = True) -> DataFrame:
    """Distance of every valid row from the rest of its class (or data set), and whether it is a gross outlier.

    Data sets without labels are judged whole. Invalid rows are written aside.
    """
    rows = assemble_all(read_table(spark, sf_dir, "feature_rows"))
    side_table(spark, "feature_outliers", "quarantine", rows.where("reason is not null").select("row_id", "dataset", "reason"))
    group = F.to_json(F.struct("dataset", "label") if by_label else F.struct("dataset"))
    valid = rows.where("reason is null").select("row_id", "dataset", "features", group.alias("group"))
    return flag_outliers(valid, "group", limit).select("row_id", "dataset", "distance", "outlier")
