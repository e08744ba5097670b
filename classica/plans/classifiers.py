"""Jobs fitting Gaussian and linear discriminants and reporting predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.operators import discriminants as D
from classica.operators import preparation as prep
from classica.operators import sampling
from classica.operators.statistics import class_moments
from classica.plans.common import samples, side_table
from classica.sources.pixels import source_kind, valid_images
from classica.sources.tables import read_table


def digit_rows(spark: SparkSession, sf_dir: str, classes=(0, 1), job: str = "digits"):
    """Valid images of the chosen digits as (sample_id, digit, kind, features); quarantine written aside."""
    images = valid_images(read_table(spark, sf_dir, "pixel_samples"), require_digit=True, expected_len=784)
    side_table(spark, job, "quarantine", images.quarantine)
    kept = images.rows.where(F.col("digit").isin(*classes))
    return kept.select("sample_id", "digit", source_kind().alias("kind"),
                       F.col("pixels").cast("array<double>").alias("features"))


def _digit_job(spark, sf_dir, classes, kind, job):
    rows = digit_rows(spark, sf_dir, classes, job)
    train = rows.where(F.col("kind") == "train")
    test = rows.where(F.col("kind") == "t10k")
    cm = class_moments(train.withColumnRenamed("digit", "label"))
    if len(cm.labels) == 0:
        return spark.createDataFrame([], "sample_id long, digit int, predicted int")
    model = D.fit_gaussian_linear(cm) if kind == "linear" else D.fit_gaussian_quadratic(cm)
    pred = D.predict_gaussian(test, model, ["sample_id", "digit"])
    metrics = pred.agg(F.count(F.lit(1)).alias("n_test"),
                       F.avg((F.col("digit") == F.col("predicted")).cast("double")).alias("accuracy"))
    side_table(spark, job, "metrics", metrics)
    return pred.select("sample_id", "digit", "predicted")


def digit_gaussian_linear(spark: SparkSession, sf_dir: str, classes=(0, 1)) -> DataFrame:
    """Shared-covariance Gaussian rule fitted on the training files, applied to the test files."""
    return _digit_job(spark, sf_dir, classes, "linear", "digit_gaussian_linear")


def digit_gaussian_quadratic(spark: SparkSession, sf_dir: str, classes=(0, 1)) -> DataFrame:
    """Per-class Gaussian quadratic rule with a floored log-determinant."""
    return _digit_job(spark, sf_dir, classes, "quadratic", "digit_gaussian_quadratic")


def planar_perceptron(spark: SparkSession, sf_dir: str, positive: int = 1, negative: int = 2,
                      max_epochs: int = 100) -> DataFrame:
    """Batch perceptron on the signed pair rows; one row per epoch run."""
    rows = samples(spark, sf_dir, "planar").rows
    y = prep.signed_pair(rows, positive, negative)
    hist = D.batch_perceptron(y, max_epochs)
    data = [(e, n, [float(v) for v in a]) for e, n, a in hist]
    return spark.createDataFrame(data, "epoch int, errors long, a array<double>")


def planar_ho_kashyap(spark: SparkSession, sf_dir: str, positive: int = 1, negative: int = 2,
                      max_rounds: int = 10_000) -> DataFrame:
    """Ho-Kashyap margin search on the signed pair rows; one summary row."""
    rows = samples(spark, sf_dir, "planar").rows
    y = prep.signed_pair(rows, positive, negative)
    r = D.ho_kashyap(y, max_rounds)
    return spark.createDataFrame([(r.status, r.rounds, [float(v) for v in r.a], r.accuracy, r.squared_error)],
                                 "status string, rounds int, a array<double>, accuracy double, squared_error double")


def planar_least_squares(spark: SparkSession, sf_dir: str, ridge: float = 1e-9) -> DataFrame:
    """Least squares on one-hot targets without bias; first 8 of every 10 rows per class train."""
    rows = samples(spark, sf_dir, "planar").rows.where(F.col("label").isNotNull())
    split = sampling.split_per_class(rows, train_size=lambda n: F.lit(8) * F.ceil(n / F.lit(10)))
    classes = prep.class_list(rows)
    split = prep.one_hot(split, classes).persist()
    A = D.least_squares(split.where(F.col("split") == "train"), len(classes), ridge)
    test = split.where(F.col("split") == "test")
    if A is None:
        return spark.createDataFrame([], "row_id long, label int, predicted int")
    scores = F.array(*[D.dot_literal("features", A[:, c]) for c in range(len(classes))])
    cls = F.array(*[F.lit(int(c)) for c in classes])
    out = test.select("row_id", "label", scores.alias("_s")).select(
        "row_id", "label", F.element_at(cls, F.array_position("_s", F.array_max("_s")).cast("int")).alias("predicted")
    )
    metrics = out.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
    side_table(spark, "planar_least_squares", "metrics", metrics)
    return out.select("row_id", "label", F.col("predicted").cast("int"))
