"""Text statistics against plain loops, robust estimates against NumPy, and verdicts on rows made for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from classica.llm.outliers import FLOORS, _truncated, compact_estimates, judge_quality, text_counts


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again)]


def test_counts(monkeypatch):
    monkeypatch.setattr("classica.llm.outliers.CHUNK_BYTES", 300)
    draw = random.Random(4)
    texts = ["", " \n\t ", "a", "a a a a", "a b c a b c", "x\nx\n x\n\n\n", "é é $$ <b>|\r\n", "a b", "a b c", "w" * 900, "w " * 900]
    texts += ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "#", "\x1f"]) for _ in range(draw.randint(0, 200))) for _ in range(150)]
    assert text_counts(texts).tolist() == [counts(t) for t in texts]


def compact(x, majority=0.75):
    """The same steps on one group in memory, with exact order statistics."""
    floor = np.square(FLOORS)
    centre = np.median(x, axis=0)
    cov = np.diag(np.square(1.4826 * np.median(np.abs(x - centre), axis=0)) + floor)
    for _ in range(50):
        away = x - centre
        near = x[np.argsort(np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away))[:int(np.ceil(majority * len(x)))]]
        centre, cov = near.mean(axis=0), np.cov(near.T, bias=True) / _truncated(majority, x.shape[1]) + np.diag(floor)
    return centre, cov


def test_estimates_ignore_a_fifth_of_outliers(spark):
    draw = np.random.default_rng(3)
    mix = np.tril(draw.normal(size=(5, 5)) * 0.3) + np.eye(5)
    x = draw.normal(size=(3000, 5)) @ mix.T + 2
    x[:600] = draw.normal(size=(600, 5)) * 0.3 + 15
    rows = [("a", list(map(float, r))) for r in x] + [("equal", [1.0] * 5)] * 40
    made = {r["peers"]: r for r in compact_estimates(spark.createDataFrame(rows, "peers string, x array<double>")).collect()}
    centre, cov = compact(x)
    got = np.linalg.inv(np.reshape(made["a"]["precision"], (5, 5)))
    assert np.abs(np.array(made["a"]["centre"]) - centre).max() < 0.05
    assert np.abs(got - cov).max() < 0.15
    # the majority holds nearly all good rows here, so their spread is somewhat overstated
    assert np.all(np.abs(np.diag(got) / np.diag(mix @ mix.T) - 1.25) < 0.3)
    assert np.allclose(made["equal"]["centre"], 1)


def test_verdicts(spark):
    draw = random.Random(8)

    def prose(n, mark=""):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) + mark for _ in range(n))

    # made-up texts: plain prose, prose full of symbols, short ones and repetitions
    rows = [(i, prose(draw.randint(80, 300)), "en", "a" if i % 3 else None) for i in range(400)]
    rows += [(1000 + i, prose(120, "$$"), "en", "a") for i in range(30)]
    rows += [(2000, None, None, None), (2001, "", "en", "a"), (2002, prose(49), "en", "a"), (2003, "one two three " * 60, "en", "a"), (2004, prose(90), "xx", "lone")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("kept", F.lit(7))
    got = {r["row"]["doc_id"]: r for r in judge_quality(table, ["doc_id", "kept"]).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["kept"] for i in range(400)) >= 398
    assert not any(got[1000 + i]["kept"] or got[1000 + i]["base_failed"] for i in range(30))
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (2000, 2001, 2002, 2003))
    assert got[2004]["kept"] and got[2004]["distance"] is None
    assert judge_quality(table.limit(0)).count() == 0
