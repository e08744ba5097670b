"""Quality rules: statistics of every text and robust outliers among them.

A few counts describe each text. Plain limits reject the clearest cases; the
others are judged against the texts of the same language and source. Robust
centre and spread of a group come from the minimum covariance determinant: the
most compact majority of its rows. Each step measures all rows by the present
centre and spread, keeps the nearest majority and takes its mean and
covariance, which never makes the determinant larger. A row far from the
centre in this measure (Mahalanobis distance) is an outlier.

Every step is one grouped sum over all rows: distances fall into narrow bins
that hold counts and moments, so the majority of a group is found from its
bins, however many rows it has. Steps start from medians, also taken from
bins, so the result depends neither on partitions nor on a sample.

Defined results for unusual input: a null or empty text has no words and fails
the plain limits; null languages and sources are values of their own; groups
with fewer than `min_rows` texts are judged together, first per language, then
all; if these are too few as well, only the plain limits decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classica.core.guards import join_small
from classica.core.session import table_path
from classica.llm.shingles import mixed, word_hashes
from classica.llm.storage import field, packed_row, stored

CHUNK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\t-\r]")
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Least standard deviation per measure: differences below it are never unusual.
FLOORS = [0.2, 0.05, 0.03, 0.3, 0.1]
BINS_PER_DOUBLING = 32


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts of about `CHUNK_BYTES`."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, found in pieces that end between words."""
    starts, hashes, first = [], [], 0
    while first < len(data):
        gap = SPACE.search(data, first + CHUNK_BYTES)
        end = gap.end() if gap else len(data)
        own, of_word = word_hashes(np.frombuffer(data, np.uint8, end - first, first))
        starts.append(own + first)
        hashes.append(of_word)
        first = end
    return np.concatenate(starts), np.concatenate(hashes)


def _repeated_words(hashes: np.ndarray, of_text: np.ndarray, n_texts: int, window: int) -> np.ndarray:
    """Per text, the words that lie in a run of `window` words which the text holds more than once."""
    runs = max(0, len(hashes) - window + 1)
    value = mixed(of_text[:runs].astype(np.uint64) + np.uint64(1))
    for k in range(window):
        value = mixed(value * np.uint64(3) + hashes[k:k + runs])
    inside = np.flatnonzero(of_text[:runs] == of_text[window - 1:])
    order = inside[np.argsort(value[inside])]
    equal = value[order][1:] == value[order][:-1]
    again = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    return np.bincount(of_text[np.cumsum(change)[:-1] > 0], minlength=n_texts)


def text_counts(texts: Sequence[str], window: int = 3) -> np.ndarray:
    """`COUNTS` of each text, a row each."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    out = np.zeros((len(encoded), len(COUNTS)), np.int64)
    spaces = b"\x20\t\n\x0b\x0c\r"
    with np.errstate(over="ignore"):
        for part in _chunks(encoded):
            own = encoded[part]
            starts, hashes = _words(b" ".join(own) + b" ")
            of_text = np.searchsorted(np.cumsum([len(t) + 1 for t in own]), starts, side="right")
            out[part, 0] = np.bincount(of_text, minlength=len(own))
            out[part, 4] = _repeated_words(hashes, of_text, len(own), window)
            for i, text in enumerate(own, part.start):
                out[i, 1] = len(texts[i]) - (len(text) - len(text.translate(None, spaces)))
                out[i, 2] = len(text) - len(text.translate(None, SYMBOLS))
                lines = [line for line in text.split(b"\n") if line.strip(spaces)]
                out[i, 3] = len(lines) - len(set(lines))
    return out


def with_counts(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """`row` (the columns `keep`), `lang`, `source` and the counts of every document."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_counts(list(text)), columns=COUNTS)

    return documents.select(packed_row(documents, list(keep)).alias("row"), field("lang").alias("lang"), field("source").alias("source"),
                            count(F.coalesce(field("text"), F.lit(""))).alias("c")).select("row", "lang", "source", "c.*")


def measures() -> list[Column]:
    """The counts as measures whose bulk is roughly symmetric."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log(words), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
            F.log1p(100 * F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _grouped(rows: DataFrame, min_rows: int) -> DataFrame:
    """Adds `peers`: the group that a row is judged in; null where too few rows are left to judge by."""
    of_both, of_lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    keys = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < min_rows, F.col("n")).otherwise(0)
    keys = keys.withColumn("n_lang", F.sum(small).over(Window.partitionBy("lang")))
    rest = F.when((F.col("n") < min_rows) & (F.col("n_lang") < min_rows), F.col("n")).otherwise(0)
    keys = keys.withColumn("n_all", F.sum(rest).over(Window.partitionBy()))
    peers = (F.when(F.col("n") >= min_rows, F.concat(F.lit("both"), of_both)).when(F.col("n_lang") >= min_rows, F.concat(F.lit("lang"), of_lang))
             .when(F.col("n_all") >= min_rows, F.lit("all")))
    keys = stored(keys.select(F.struct("lang", "source").alias("of"), peers.alias("peers")), "outlier-groups")
    return join_small(rows, keys, F.struct("lang", "source").eqNullSafe(F.col("of")), "left").drop("of")


def _middle(counted: DataFrame, name: str) -> DataFrame:
    """Weighted median of `value` per group and measure, from `peers, k, value, n`."""
    own = Window.partitionBy("peers", "k")
    reached = F.sum("n").over(own.orderBy("value")) * 2 >= F.sum("n").over(own)
    return counted.withColumn("reached", reached).where("reached").groupBy("peers", "k").agg(F.min("value").alias(name))


def _start(rows: DataFrame) -> DataFrame:
    """`peers, centre, precision` from medians and median deviations."""
    grain = 256
    counted = stored(rows.select("peers", F.posexplode("x").alias("k", "v")).groupBy("peers", "k", F.round(F.col("v") * grain).alias("value"))
                     .agg(F.count("*").alias("n")), "outlier-values")
    middle = _middle(counted, "middle")
    away = counted.join(middle, ["peers", "k"]).groupBy("peers", "k", F.abs(F.col("value") - F.col("middle")).alias("value")).agg(F.sum("n").alias("n"))
    both = middle.join(_middle(away, "spread"), ["peers", "k"])
    floor = F.element_at(F.array(*[F.lit(f) for f in FLOORS]), F.col("k") + 1)
    own = both.select("peers", "k", (F.col("middle") / grain).alias("centre"),
                      (1 / (F.pow(1.4826 * F.col("spread") / grain, 2) + F.pow(floor, 2))).alias("weight"))
    sorted_rows = F.array_sort(F.collect_list(F.struct("k", "centre", "weight")))
    size = len(FLOORS)
    diagonal = [F.lit(0.0) if i != j else F.col("m")[i]["weight"] for i in range(size) for j in range(size)]
    return own.groupBy("peers").agg(sorted_rows.alias("m")).select(
        "peers", F.transform("m", lambda m: m["centre"]).alias("centre"), F.array(*diagonal).alias("precision"))


def _products(size: int) -> dict[str, str]:
    """SQL for the products of every two differences between `x` and `centre`, by name."""
    return {f"s{i}_{j}": f"(x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])" for i in range(size) for j in range(i, size)}


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of `x` from `centre`."""
    places = [(i, j) for i in range(size) for j in range(i, size)]
    return F.expr(" + ".join(f"{1 if i == j else 2} * precision[{i * size + j}] * {product}"
                             for (i, j), product in zip(places, _products(size).values(), strict=True)))


def _chi_square(share: float, size: int) -> float:
    """Quantile of the squared distance of normal rows (Wilson-Hilferty)."""
    return size * (1 - 2 / (9 * size) + NormalDist().inv_cdf(share) * (2 / (9 * size)) ** 0.5) ** 3


def _nearest(rows: DataFrame, estimate: DataFrame, majority: float) -> DataFrame:
    """Count, moments and radius of the nearest `majority` of every group under an estimate.

    Rows as far as the last of them count too, so ties never depend on order.
    """
    size = len(FLOORS)
    moments = {f"s{i}": f"x[{i}] - centre[{i}]" for i in range(size)} | _products(size)
    ring = F.ceil(F.log2(_distance(size) + 1e-9) * BINS_PER_DOUBLING).cast("int")
    rings = (join_small(rows, estimate, "peers").groupBy("peers", ring.alias("ring"))
             .agg(F.count("*").alias("n"), *[F.expr(f"sum({value}) as {name}") for name, value in moments.items()]))
    own = Window.partitionBy("peers")
    inside = (F.sum("n").over(own.orderBy("ring")) - F.col("n")) < majority * F.sum("n").over(own)
    return (rings.withColumn("inside", inside).where("inside").groupBy("peers")
            .agg(F.max("ring").alias("ring"), F.sum("n").alias("n"), *[F.expr(f"sum({name}) as {name}") for name in moments]))


def _estimated(nearest: DataFrame, before: DataFrame, majority: float) -> DataFrame:
    """Next `peers, centre, precision, size` (log determinant) from the moments of the nearest rows."""
    size = len(FLOORS)
    floor = np.diag(np.square(FLOORS))
    # so many times smaller is the spread of the nearest rows of a normal group than that of all
    shrunk = 1 / max(1e-9, _truncated(majority, size))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for row in b.to_dict("records"):
                mean = np.array([row[f"s{i}"] for i in range(size)]) / row["n"]
                second = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)]) / row["n"]
                cov = (second - np.outer(mean, mean)) * shrunk + floor
                out.append((row["peers"], list(np.asarray(row["centre"]) + mean), list(np.linalg.inv(cov).ravel()), float(np.linalg.slogdet(cov)[1])))
            yield pd.DataFrame(out, columns=["peers", "centre", "precision", "size"])

    return nearest.join(before.select("peers", "centre"), "peers").mapInPandas(
        solve, "peers string, centre array<double>, precision array<double>, size double")


def _truncated(share: float, size: int) -> float:
    """Variance per axis of the nearest `share` of normal rows, as a part of the variance of all."""
    steps = (np.arange(2000) + 0.5) / 2000 * share
    return float(np.mean([_chi_square(s, size) for s in steps]) / size)


def compact_estimates(rows: DataFrame, majority: float = 0.75, tolerance: float = 1e-3, max_steps: int = 30) -> DataFrame:
    """Minimum-covariance-determinant centre and precision per `peers` of the rows `peers, x`."""
    estimate = stored(_start(rows), "outlier-start")
    before = None
    for _ in range(max_steps):
        estimate = stored(_estimated(_nearest(rows, estimate, majority), estimate, majority), "outlier-step")
        total = estimate.agg(F.avg("size")).first()[0]
        if total is None or (before is not None and abs(before - total) <= tolerance):
            break
        before = total
    return estimate.select("peers", "centre", "precision")


def judge_quality(documents: DataFrame, keep: Sequence[str] = ("doc_id",), min_words: int = 50, max_repeated: int = 50,
                  majority: float = 0.75, cutoff: float = 0.99999, min_rows: int = 50) -> DataFrame:
    """Counts and verdict of every document.

    Returns `row` (the columns `keep`), the counts, `base_failed` (fewer than
    `min_words` words, or more than `max_repeated` per cent of them repeated),
    `distance` (squared, from the centre of the document's peers; null without
    any) and `kept`. `cutoff` is the share of normal rows that would be kept.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = stored(with_counts(documents, keep).withColumn("base_failed", failed).withColumn("x", F.array(*measures())), "outlier-counts")
    grouped = _grouped(counted.where("not base_failed"), min_rows)
    estimate = compact_estimates(grouped.where("peers is not null").select("peers", "x"), majority)
    judged = join_small(grouped, estimate, "peers", "left").withColumn("distance", _distance(len(FLOORS)))
    near = F.coalesce(F.col("distance") <= _chi_square(cutoff, len(FLOORS)), F.lit(True))
    columns = ["row", *COUNTS, "base_failed", "distance", "kept"]
    return judged.withColumn("kept", near).select(*columns).unionByName(
        counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}).select(*columns))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    judged = judge_quality(spark.read.parquet(table_path(folder, "documents")))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "distance")
