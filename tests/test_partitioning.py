"""Results do not depend on how the input is partitioned."""

import os

import numpy as np
import pandas as pd

from classica.core.merging import merge_partials
from classica.operators import sampling
from classica.plans.common import samples
from tests.helpers import h


def _rows(spark, data_root):
    return samples(spark, os.path.join(data_root, "sf0.01"), "vehicle").rows.persist()


def test_merges_never_hold_more_than_the_fan_in(spark, data_root):
    rows = _rows(spark, data_root)
    largest = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)
    partials = rows.repartition(40).select("label").mapInPandas(_counted, "part int, n long").persist()

    def add(group):
        calls.add(1)
        largest.add(int(len(group) > 3))
        return group.head(1).assign(n=group["n"].sum())

    assert [r["n"] for r in merge_partials(partials, [], add, fan_in=3).collect()] == [rows.count()]
    assert calls.value >= 14 + 5 + 2 + 1 and largest.value == 0


def _counted(batches):
    from pyspark import TaskContext

    yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "n": [sum(len(b) for b in batches)]})


def test_split_finds_the_last_train_row_bit_by_bit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "KEYS_TO_COLLECT", 1)
    rows = spark.range(30_000).withColumnRenamed("id", "row_id")
    got = {r["row_id"] for r in sampling.split_train_test(rows, 7, 0.3).where("split = 'train'").collect()}
    assert got == set(sorted(range(30_000), key=lambda i: (h(7, i), i))[:9000])
    repeated = rows.limit(3).crossJoin(spark.range(10).select("id"))
    assert sampling.split_train_test(repeated, 7, 0.5).groupBy("split").count().where("count = 15").count() == 2
    assert sampling.split_train_test(rows.limit(0), 7, 0.5).count() == 0
