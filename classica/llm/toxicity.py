"""Toxicity scores from a classifier chain.

The chain predicts its categories one after another. Each link is a logistic
regression on the distinct words and word beginnings of the whole text and on
the probabilities of all earlier categories. For training, those probabilities
come from models that did not see the row (out-of-fold), so later links learn
from values like the ones they will get.

The chain is fitted on a bounded number of labelled documents; every document
is scored on its whole text by the executors.

Defined results for unusual input: a null or empty text has no words and gets
the scores of an empty text; labels with a null or for unknown documents are
not used; a repeated label row counts once; a category without training rows of
both classes has probability 0 throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.storage import field, packed_row

WORDS = re.compile(r"\w+")
START = 5
LEAST_RATIO = 1.0
LINKS = "place int, features array<string>, weights array<double>, earlier array<double>, bias double"


def features(text: str | None) -> set[str]:
    """Distinct words of a text and their first letters, which inflected forms share."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {"^" + w[:START] for w in words}


@dataclass
class Link:
    """Logistic regression of one category: a weight per feature and per earlier probability."""

    category: str
    weights: dict[str, float]
    earlier: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.known = frozenset(self.weights)

    def probability(self, found: set[str], earlier: Sequence[float]) -> float:
        margin = self.bias + sum(map(self.weights.__getitem__, found & self.known)) / max(len(found), 1) ** 0.5 + float(self.earlier @ np.asarray(earlier))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


class TrainingRows:
    """Sparse rows of the labelled documents, each scaled to length 1."""

    def __init__(self, texts: Sequence[str | None], least_documents: int) -> None:
        ids: dict[str, int] = {}
        found = [np.array([ids.setdefault(f, len(ids)) for f in features(t)], np.int32) for t in texts]
        sizes = np.array([len(f) for f in found], np.int64)
        column = np.concatenate([*found, np.empty(0, np.int32)])
        common = np.bincount(column, minlength=len(ids)) >= least_documents
        place = (np.cumsum(common) - 1).astype(np.int32)
        self.vocabulary = {f: int(place[i]) for f, i in ids.items() if common[i]}
        kept = common[column]
        self.row = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[kept]
        self.column = place[column[kept]]
        self.value = (np.maximum(sizes, 1) ** -0.5)[self.row]
        self.size = len(texts)

    def fit(self, target: np.ndarray, earlier: np.ndarray, rows: np.ndarray, steps: int, penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Weights, weights of earlier probabilities and bias, by full-gradient steps scaled per coordinate (AdaGrad).

        Features enter scaled by the log-ratio of their document shares in the
        two classes; those with nearly equal shares are left out.
        """
        width, extra = len(self.vocabulary), earlier.shape[1]
        of_class = [np.bincount(self.column[c], minlength=width) + 1 for c in (rows[self.row] & (target[self.row] == k) for k in (0, 1))]
        ratio = np.log(of_class[1] / (2 + target[rows].sum())) - np.log(of_class[0] / (2 + (1 - target[rows]).sum()))
        ratio[np.abs(ratio) < LEAST_RATIO] = 0
        chosen = rows[self.row] & (ratio[self.column] != 0)
        row, column = self.row[chosen], self.column[chosen]
        value = self.value[chosen] * ratio[column]
        share = target[rows].mean()
        weights = np.r_[np.zeros(width + extra), np.log(share / (1 - share))]
        squares = np.full(len(weights), 1e-12)
        for _ in range(steps):
            error = np.where(rows, _sigmoid(self._margins(weights, earlier, row, column, value)) - target, 0) / rows.sum()
            gradient = np.r_[np.bincount(column, error[row] * value, minlength=width), error @ earlier, error.sum()]
            gradient[:-1] += penalty * weights[:-1]
            squares += gradient**2
            weights -= gradient / np.sqrt(squares)
        return weights[:width] * ratio, weights[width:-1], float(weights[-1])

    def _margins(self, weights: np.ndarray, earlier: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> np.ndarray:
        width = len(self.vocabulary)
        return np.bincount(row, weights[column] * value, minlength=self.size) + earlier @ weights[width:-1] + weights[-1]

    def predict(self, weights: tuple[np.ndarray, np.ndarray, float], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(self._margins(np.r_[weights[0], weights[1], weights[2]], earlier, self.row, self.column, self.value))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_chain(labelled: pd.DataFrame, categories: Sequence[str], folds: int = 3, steps: int = 80, penalty: float = 1e-5,
              least_documents: int = 3) -> list[Link]:
    """Fit the links in order on rows with `text` and a 0/1 column per category."""
    rows = TrainingRows(labelled["text"].tolist(), least_documents)
    fold = np.random.default_rng(5).permutation(rows.size) % folds
    earlier = np.zeros((rows.size, 0))
    links = []
    for category in categories:
        target = labelled[category].to_numpy(float)
        if min(target.sum(), (1 - target).sum()) < folds:
            links.append(Link(category, {}, np.zeros(earlier.shape[1]), -50.0))
            earlier = np.column_stack([earlier, np.zeros(rows.size)])
            continue
        weights, of_earlier, bias = rows.fit(target, earlier, np.full(rows.size, True), steps, penalty)
        links.append(Link(category, {f: float(weights[i]) for f, i in rows.vocabulary.items() if weights[i]}, of_earlier, bias))
        if category != categories[-1]:
            unseen = np.zeros(rows.size)
            for k in range(folds):
                unseen[fold == k] = rows.predict(rows.fit(target, earlier, fold != k, steps, penalty), earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return links


def toxicity_chain(documents: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
                   most_rows: int = 10_000) -> list[Link]:
    """A chain fitted on at most `most_rows` labelled documents, those with the smallest hash of their id.

    One task of an executor trains on these rows; Spark's driver only gets the weights.
    """
    drawn = (labels.select(F.col("doc_id").alias("labelled_id"), *[F.col(c).cast("int").alias(c) for c in categories])
             .dropna().dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows))
    texts = documents.select(field("doc_id").alias("doc_id"), field("text").alias("text"))
    labelled = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).dropDuplicates(["doc_id"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        links = fit_chain(rows.sort_values("doc_id"), categories)
        return pd.DataFrame([(i, list(link.weights), list(link.weights.values()), link.earlier, link.bias) for i, link in enumerate(links)],
                            columns=["place", "features", "weights", "earlier", "bias"])

    found = labelled.groupBy().applyInPandas(fit, LINKS).collect()
    if not found:
        return fit_chain(pd.DataFrame(columns=["text", *categories]), categories)
    return [Link(categories[row["place"]], dict(zip(row["features"], row["weights"], strict=True)), np.array(row["earlier"]), row["bias"])
            for row in sorted(found, key=lambda row: row["place"])]


def score_toxicity(documents: DataFrame, chain: list[Link], keep: Sequence[str] = ("doc_id",), threshold: float = 0.25) -> DataFrame:
    """The columns `keep` as `row`, a probability `p_<category>` per link, and the decision `is_toxic` by the last one.

    Toxic rows are rare among the labels, so the threshold lies below one half.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{link.category}" for link in chain]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def probabilities(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found, earlier = features(text), []
                for link in shared.value:
                    earlier.append(link.probability(found, earlier))
                rows.append(earlier)
            yield pd.DataFrame(rows, columns=names, dtype=float)

    scored = documents.select(packed_row(documents, list(keep)).alias("row"), probabilities(field("text")).alias("p"))
    return scored.select("row", "p.*", (F.col("p")[names[-1]] > threshold).alias("is_toxic"))


def flag_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity probability of every document, and whether it counts as toxic."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    chain = toxicity_chain(documents, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(documents, chain).select("row.doc_id", "p_quality", "p_toxic", "is_toxic")
