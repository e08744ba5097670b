"""Merkle manifest against trees built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from classica.llm.merkle import folded, merkle_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """Root of the nodes and, for each, the (left, right) digests along its path."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            first = p - p % fanout
            paths[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + fanout])))
            place[i] = p // fanout
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for i, lang, text in rows:
        fields = [None if i is None else str(i), lang, text]
        leaf = digest("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))
        groups.setdefault(lang, []).append((i is not None, i, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in order}
    root, tops = tree([trees[g][0] for g in order], fanout)
    return root, {(leaf, trees[g][0], tuple(path + top)) for g, top in zip(order, tops, strict=True)
                  for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True)}


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_trees_built_row_by_row(spark, fanout):
    # fanout 2 gives blocks of 16 leaves, so the large group needs several rounds between blocks
    rows = [(i * 7 % 1000, "large", f"text {i}") for i in range(165)] + [(i, "é", "same") for i in range(17)]
    rows += [(3, "one", None), (5, None, ""), (6, None, "ü" * 3000), (5, "é", "same"), (None, "é", "no place"), (1, "", "empty name")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash"))
    made = merkle_manifest(table, ["doc_id", "lang", "text"], place="doc_id", group="lang", keep=["doc_id", "root"], fanout=fanout)
    got = made.withColumn("again", folded(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    root, paths = expected(rows, fanout)
    assert len(got) == len(rows) and all(r["root"] == root == r["again"] and r["row"]["root"] == "clash" for r in got)
    assert {(r["leaf"], r["subroot"], tuple(zip(r["before"], r["after"], strict=True))) for r in got} == paths


def test_altered_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(i, "a", "Text") for i in range(9)], "doc_id long, lang string, text string")
    made = merkle_manifest(table, ["text"], place="doc_id", group="lang")
    other = folded(F.sha2(F.lit("4:text"), 256), F.col("before"), F.col("after"))
    assert made.where(other == F.col("root")).count() == 0
    assert merkle_manifest(table.limit(0), ["text"], place="doc_id", group="lang").count() == 0
