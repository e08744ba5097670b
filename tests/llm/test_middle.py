"""Fill-in-the-middle texts: exact cuts and round trips."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from classica.llm.middle import SkipList, fill_in_middle, line_lengths, restored


def expected(doc_id, text, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    draw = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\r\nb c\n", "with <M> inside\nx", "end <\nS>\n<", "ä€😀\n" * 9, "\n".join("x" * (i % 7) for i in range(9000))]
    texts += ["".join(draw.choice("ab é😀\n\n<SPM>") for _ in range(draw.randint(1, 400))) for _ in range(150)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, "again", "clash"), (None, "no\nid\nat all", "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for rate, suffix_first in ((100, 50), (60, 0)):
        made = fill_in_middle(table, ["doc_id", "text", "output"], rate=rate, suffix_first=suffix_first)
        got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
        assert len(got) == len(rows)
        for r in got:
            assert tuple(r)[1:6] == expected(r["row"]["doc_id"], r["row"]["text"], rate, suffix_first)
            assert r["back"] == (r["row"]["text"] or "")
    assert fill_in_middle(table.limit(0)).count() == 0


def test_every_rank_is_reached():
    text = "".join("x" * (i * i % 11) + "\n" for i in range(700)) + "end"
    units = SkipList(line_lengths(text))
    lines = text.splitlines(keepends=True)
    assert len(units.lanes) == 3
    assert [units.cut(rank) for rank in range(702)] == [len("".join(lines[:rank])) for rank in range(702)]


def test_ambiguous_markers_are_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "a")], "doc_id long, text string"), markers=("<a", "a>", "<M>"))
