"""Fill-in-the-middle training texts: cut a text twice and put the middle part last.

A model that reads such texts learns to write what belongs between a prefix
and a suffix. Cuts fall between units (lines here) that a seeded draw names by
rank. The units of a text form an indexable skip list: express lanes skip many
units at once, and every link carries its width in units and in code points.
Descending the lanes by accumulated widths reaches a rank exactly and tells the
place to cut, without a walk along all units for each cut.

Defined results for unusual input: a null or empty text and one that already
holds a marker stay as they are (form `plain`); both cuts may fall on the same
place or the ends, which leaves parts empty; rows with equal ids get equal
draws; a null id draws as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.storage import field, packed_row

MARKERS = ("<P>", "<S>", "<M>")
SKIP = 16
MADE = "n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Widths of units in express lanes; a link of one lane spans `SKIP` links of the lane below."""

    def __init__(self, code_points: np.ndarray) -> None:
        self.lanes = [(np.ones(len(code_points), np.int64), code_points)]
        while len(self.lanes[-1][0]) > SKIP:
            units, points = self.lanes[-1]
            first = np.arange(0, len(units), SKIP)
            self.lanes.append((np.add.reduceat(units, first), np.add.reduceat(points, first)))

    def cut(self, rank: int) -> int:
        """Code points before the unit of a rank."""
        node = passed = place = 0
        for units, points in reversed(self.lanes):
            node *= SKIP
            while node < len(units) and passed + units[node] <= rank:
                passed += int(units[node])
                place += int(points[node])
                node += 1
        return place


def line_lengths(text: str) -> np.ndarray:
    """Code points of every line, its line feed included."""
    lengths = np.fromiter(map(len, text.split("\n")), np.int64) + 1
    lengths[-1] -= 1
    return lengths if lengths[-1] else lengths[:-1]


def rearranged(text: str, draws: Sequence[int], markers: Sequence[str], rate: int, suffix_first: int) -> tuple:
    """`MADE` of one text, given four draws: two cuts, whether to cut at all, and the order of the parts."""
    lengths = line_lengths(text)
    n = len(lengths)
    if not text or draws[2] % 100 >= rate or any(m in text for m in markers):
        return n, "plain", None, None, text
    units = SkipList(lengths)
    first, second = sorted(units.cut(d % (n + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = markers
    form, output = ("spm", s + suffix + p + prefix) if draws[3] % 100 < suffix_first else ("psm", p + prefix + s + suffix)
    return n, form, first, second - first, output + m + middle


def fill_in_middle(documents: DataFrame, keep: Sequence[str] = ("doc_id",), markers: Sequence[str] = MARKERS, rate: int = 100,
                   suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Rearranged text of every document.

    `rate` per cent of the texts are cut, `suffix_first` per cent of these put
    the suffix before the prefix. Returns `row` (the columns `keep`), `n`
    (lines), `form` (`psm`, `spm` or `plain`), `prefix_chars`, `middle_chars`
    and `output`.
    """
    if len(set(markers)) < 3 or any(a[i:] == b[:len(a) - i] for a in markers for b in markers for i in range(1, len(a))):
        raise ValueError("markers must differ, and none may begin with the end of another")

    @F.pandas_udf(MADE)
    def make(text: pd.Series, draws: pd.Series) -> pd.DataFrame:
        made = [rearranged(t, [int(d) for d in own], markers, rate, suffix_first) for t, own in zip(text, draws, strict=True)]
        frame = pd.DataFrame(made, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(field("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    return documents.select(packed_row(documents, list(keep)).alias("row"),
                            make(F.coalesce(field("text"), F.lit("")), draws).alias("made")).select("row", "made.*")


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the rearranged text and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(table_path(folder, "documents")))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
