"""Jobs on the forest corpus: the stored train/test split, scoring with given
weights, and logistic, SVM and network training with per-round histories."""

from __future__ import annotations

import hashlib
import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import output_root, path_exists, read_marker, write_marker
from classica.functions import vectors as V
from classica.operators import linear as L
from classica.operators import networks as NN
from classica.operators import sampling
from classica.plans.common import corpus, side_table
from classica.sources.libsvm import densify

WIDTH = 54
# A fixed weight vector used when a scoring job is run without one: small
# alternating weights over the 54 columns and the appended constant.
DEFAULT_WEIGHTS = [0.001 * ((j % 7) - 3) for j in range(WIDTH + 1)]


def forest_rows(spark: SparkSession, sf_dir: str, job: str = "forest") -> DataFrame:
    """Valid forest lines as (line_id, label 0/1, features of 54 columns then 1.0); quarantine written aside."""
    parsed = corpus(spark, sf_dir, "forest", persist=True)
    side_table(spark, job, "quarantine", parsed.quarantine)
    rows = parsed.rows.where(F.col("label").isin(1, 2))
    return rows.select(
        "line_id",
        F.when(F.col("label") == 2, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        F.concat(densify(F.col("indices"), F.col("values"), WIDTH), F.array(F.lit(1.0))).alias("features"),
    )


def default_split_folder(spark: SparkSession, sf_dir: str, seed: int, ratio: float) -> str:
    """Stable folder of the stored split for one input folder, seed and ratio."""
    key = hashlib.md5(f"{sf_dir}|{seed}|{ratio}".encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/stored/forest_split-{key}"


def materialize_split(spark: SparkSession, sf_dir: str, folder: str | None = None, seed: int = 42,
                      ratio: float = 0.8) -> DataFrame:
    """The stored split under `folder` if complete, else computed, stored and returned.

    Each attempt writes a fresh sub-folder partitioned by split; the attempt is
    published by atomically writing the COMMITTED marker naming it, after the
    data write has succeeded. An attempt without the marker is never read.
    """
    folder = folder or default_split_folder(spark, sf_dir, seed, ratio)
    marker = f"{folder}/COMMITTED"
    done = read_marker(spark, marker)
    if done and path_exists(spark, f"{folder}/{done}/_SUCCESS"):
        return spark.read.parquet(f"{folder}/{done}").select("line_id", "split", "label", "features")
    rows = forest_rows(spark, sf_dir, "materialize_split").persist()
    split = sampling.split_train_test(rows, seed, ratio, id_col="line_id")
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    split.select("line_id", "split", "label", "features").write.partitionBy("split").parquet(f"{folder}/{attempt}")
    rows.unpersist()
    write_marker(spark, marker, attempt)
    return spark.read.parquet(f"{folder}/{attempt}").select("line_id", "split", "label", "features")


def linear_predict(spark: SparkSession, sf_dir: str, kind: str = "logistic", w=None) -> DataFrame:
    """Score every stored row with weights w: probability and 0/1 class, or margin and its sign."""
    w = DEFAULT_WEIGHTS if w is None else list(w)
    rows = materialize_split(spark, sf_dir)
    score, pred = L.logistic_score("features", w) if kind == "logistic" else L.svm_score("features", w)
    return rows.select("line_id", "split", score.alias("score"), pred.cast("int").alias("predicted"))


def linear_objectives(spark: SparkSession, sf_dir: str, w=None, alpha: float = 1.0, c: float = 1.0) -> DataFrame:
    """Regularised log and hinge objectives and both accuracies of w per split, as column aggregates."""
    w = DEFAULT_WEIGHTS if w is None else list(w)
    rows = materialize_split(spark, sf_dir)
    t = V.dot("features", V.literal_vector(w))
    y = F.col("label").cast("double")
    ys = F.lit(2.0) * y - F.lit(1.0)
    pen = 0.5 * alpha * float(np.dot(w, w))
    p, log_pred = L.logistic_score("features", w)
    _, svm_pred = L.svm_score("features", w)
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(pen) + F.avg(V.log1p_exp(t) - y * t)).alias("log_objective"),
        (F.lit(pen) + F.lit(c) * F.avg(F.greatest(F.lit(0.0), F.lit(1.0) - ys * t))).alias("hinge_objective"),
        F.avg((log_pred == F.col("label")).cast("double")).alias("log_accuracy"),
        F.avg((svm_pred == ys.cast("int")).cast("double")).alias("svm_accuracy"),
    )


def logistic_gradient(spark: SparkSession, sf_dir: str, w=None, alpha: float = 1.0) -> DataFrame:
    """alpha w + mean((sigmoid(x.w) - y) x) over the stored train rows, one column aggregate per weight."""
    w = DEFAULT_WEIGHTS if w is None else list(w)
    rows = materialize_split(spark, sf_dir).where(F.col("split") == "train")
    resid = V.sigmoid(V.dot("features", V.literal_vector(w))) - F.col("label").cast("double")
    aggs = [F.avg(resid * F.get(F.col("features"), j)).alias(f"g{j}") for j in range(len(w))]
    out = rows.agg(F.count(F.lit(1)).alias("n"), *aggs)
    grad = F.array(*[F.lit(alpha * w[j]) + F.coalesce(F.col(f"g{j}"), F.lit(0.0)) for j in range(len(w))])
    return out.select(F.col("n").cast("long"), grad.alias("gradient"))


# ---- training -------------------------------------------------------------------------

def _prepare(spark, sf_dir, center: bool, alpha: float = 0.0):
    rows = materialize_split(spark, sf_dir)
    train = rows.where(F.col("split") == "train")
    n, mean, std = L.column_stats(train)
    A = L.standardiser(mean, std, center=center, alpha=alpha)
    shards = L.shard_count(n)
    return rows, L.with_shards(train, shards), A, n, shards


def _history(spark, job, ev: pd.DataFrame, steps_per_model: int, metrics):
    steps = ((ev["model"] + 1) * steps_per_model).astype("int32")
    history = ev.assign(step=steps).melt(["step", "split"], metrics, "metric", "value")
    side_table(spark, job, "history", spark.createDataFrame(history, "step int, split string, metric string, value double"))


def _save_weights(spark, job, w):
    side_table(spark, job, "weights", spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)],
                                                            "index int, weight double"))


def _linear_job(spark, sf_dir, job, rule: L.Rule, center: bool):
    rows, train, A, n, shards = _prepare(spark, sf_dir, center, rule.alpha)
    if rule.batch == 0:
        rule.batch = max(1, math.ceil(n / (shards * 100)))
    d = A.shape[0]
    models_v = L.train_rounds(train, rule, A, np.zeros(d))
    weights = [A @ v for v in models_v]
    ev = L.objectives(L.evaluate_models(rows, weights), weights, rule.alpha, rule.c)
    _history(spark, job, ev, rule.steps // len(weights),
             ["log_objective", "hinge_objective", "log_accuracy", "svm_accuracy"])
    _save_weights(spark, job, weights[-1])
    return ev, len(weights) - 1


def _best(ev, acc_col, last, unit):
    out = []
    for split in ("train", "test"):
        e = ev[ev["split"] == split].sort_values("model")
        if e.empty:
            continue
        final = e[e["model"] == last].iloc[0]
        best = e[acc_col].max()
        first = int(e[e[acc_col] == best]["model"].min())
        out.append((split, float(final[acc_col]), final, float(best), (first + 1) * unit))
    return out


def forest_logistic_sag(spark: SparkSession, sf_dir: str, lr: float = 0.1, alpha: float = 0.0,
                        steps: int = 5000, rounds: int = 20) -> DataFrame:
    """Logistic regression by block SAG (stored block gradients, averaged) in shard rounds.

    Every step's model is evaluated, so the best step is exact.
    """
    rule = L.Rule("sag", lr=lr, alpha=alpha, steps=steps, rounds=rounds, every=1)
    ev, last = _linear_job(spark, sf_dir, "forest_logistic_sag", rule, center=alpha == 0.0)
    rows = [(s, acc, float(f["log_objective"]), best, int(step))
            for s, acc, f, best, step in _best(ev, "log_accuracy", last, 1)]
    return spark.createDataFrame(rows, "split string, accuracy double, objective double, best_accuracy double, "
                                       "best_step int")


def forest_logistic_svrg(spark: SparkSession, sf_dir: str, lr: float = 0.1, alpha: float = 0.0,
                         outer: int = 100, inner: int = 100, rounds: int = 10) -> DataFrame:
    """Logistic regression by SVRG: snapshot gradients, inner steps, restart from the mean iterate."""
    rule = L.Rule("svrg", lr=lr, alpha=alpha, steps=outer * inner, rounds=rounds, inner=inner, batch=0,
                  every=inner)
    ev, last = _linear_job(spark, sf_dir, "forest_logistic_svrg", rule, center=alpha == 0.0)
    rows = [(s, acc, float(f["log_objective"]), best, int(step))
            for s, acc, f, best, step in _best(ev, "log_accuracy", last, 1)]
    return spark.createDataFrame(rows, "split string, accuracy double, objective double, best_accuracy double, "
                                       "best_round int")


def forest_logistic_sgd(spark: SparkSession, sf_dir: str, lr: float = 0.01, alpha: float = 1.0,
                        steps: int = 10_000, rounds: int = 10) -> DataFrame:
    """Logistic regression by plain stochastic steps on mini-batch mean gradients."""
    rule = L.Rule("sgd", lr=lr, alpha=alpha, steps=steps, rounds=rounds, batch=0)
    ev, last = _linear_job(spark, sf_dir, "forest_logistic_sgd", rule, center=alpha == 0.0)
    final = ev[ev["model"] == last]
    rows = [(str(r["split"]), float(r["log_accuracy"]), float(r["log_objective"])) for _, r in final.iterrows()]
    return spark.createDataFrame(rows, "split string, accuracy double, objective double")


def forest_svm_sag(spark: SparkSession, sf_dir: str, lr: float = 0.01, alpha: float = 1.0, c: float = 1.0,
                   steps: int = 10_000, rounds: int = 10) -> DataFrame:
    """Linear soft-margin SVM by block SAG on hinge subgradients; labels as -1/+1."""
    rule = L.Rule("svm_sag", lr=lr, alpha=alpha, c=c, steps=steps, rounds=rounds)
    ev, last = _linear_job(spark, sf_dir, "forest_svm_sag", rule, center=alpha == 0.0)
    final = ev[ev["model"] == last]
    rows = [(str(r["split"]), float(r["hinge_objective"]), float(r["svm_accuracy"])) for _, r in final.iterrows()]
    return spark.createDataFrame(rows, "split string, objective double, accuracy double")


def forest_logistic_reference_fit(spark: SparkSession, sf_dir: str, max_iter: int = 200) -> DataFrame:
    """Spark ML's L2 logistic regression (penalty 1/n, intercept free, raw scale) on all valid forest rows."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows = forest_rows(spark, sf_dir, "forest_logistic_reference_fit")
    data = rows.select(array_to_vector(F.slice("features", 1, WIDTH)).alias("x"),
                       F.col("label").cast("double").alias("y"), F.slice("features", 1, WIDTH).alias("f")).persist()
    n = data.count()
    if n == 0:
        return spark.createDataFrame([], "n long, train_accuracy double, objective double")
    lr = LogisticRegression(featuresCol="x", labelCol="y", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12)
    model = lr.fit(data)
    w = [float(v) for v in model.coefficients.toArray()]
    b = float(model.intercept)
    t = V.dot("f", V.literal_vector(w)) + F.lit(b)
    y = F.col("y")
    stats = data.agg(F.avg(V.log1p_exp(t) - y * t).alias("ll"),
                     F.avg(((V.sigmoid(t) > 0.5).cast("double") == y).cast("double")).alias("acc")).first()
    data.unpersist()
    objective = float(stats["ll"]) + float(np.dot(w, w)) / (2.0 * n)
    return spark.createDataFrame([(n, float(stats["acc"]), objective)],
                                 "n long, train_accuracy double, objective double")


def forest_relu_network(spark: SparkSession, sf_dir: str, hidden: int = 128, lr: float = 1e-3,
                        rounds: int = 5, steps_per_round: int = 1000, batch: int = 32) -> DataFrame:
    """55 -> hidden ReLU -> 1 sigmoid network by plain stochastic steps; loss and accuracy per split."""
    rows, train, A, n, shards = _prepare(spark, sf_dir, center=True)
    d = A.shape[0]
    rule = L.Rule("relu_net", lr=lr, steps=rounds * steps_per_round, rounds=rounds, batch=batch,
                  extra={"shape": (d, hidden)})
    params = L.train_rounds(train, rule, A, NN.relu_init(d, hidden), local=NN.local_relu)
    ev = NN.evaluate_networks(rows, params, "relu", (d, hidden), A)
    ev["loss"] = ev["loss"] / ev["n"]
    ev["accuracy"] = ev["hits"] / ev["n"]
    _history(spark, "forest_relu_network", ev, steps_per_round, ["loss", "accuracy"])
    final = ev[ev["model"] == len(params) - 1]
    out = [(str(r["split"]), float(r["loss"]), float(r["accuracy"])) for _, r in final.iterrows()]
    return spark.createDataFrame(out, "split string, loss double, accuracy double")
