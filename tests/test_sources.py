"""Readers on small inputs that the tests build, including malformed rows."""

import struct
import tempfile

import numpy as np
import pytest

from classica.operators import sampling
from classica.sources.idx import read_idx
from classica.sources.shards import read_array_shards


def test_idx_reader_rejects_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="idx-test-")
    import os

    os.makedirs(f"{folder}/images")
    os.makedirs(f"{folder}/labels")
    pix = np.arange(3 * 4, dtype=np.uint8).reshape(3, 4)
    with open(f"{folder}/images/good", "wb") as f:
        f.write(struct.pack(">iiii", 2051, 3, 2, 2) + pix.tobytes())
    with open(f"{folder}/labels/good", "wb") as f:
        f.write(struct.pack(">ii", 2049, 3) + bytes([7, 8, 9]))
    with open(f"{folder}/images/badmagic", "wb") as f:
        f.write(struct.pack(">iiii", 2050, 1, 2, 2) + bytes(4))
    with open(f"{folder}/labels/badmagic", "wb") as f:
        f.write(struct.pack(">ii", 2049, 1) + bytes([1]))
    with open(f"{folder}/images/badcount", "wb") as f:
        f.write(struct.pack(">iiii", 2051, 5, 2, 2) + bytes(4))
    with open(f"{folder}/labels/badcount", "wb") as f:
        f.write(struct.pack(">ii", 2049, 5) + bytes([1]))
    got = read_idx(spark, folder, slice_records=2)
    rows = sorted((r["record_no"], list(r["pixels"]), r["digit"]) for r in got.rows.collect())
    assert rows == [(i, pix[i].tolist(), 7 + i) for i in range(3)]
    assert {r["source_file"]: r["reason"] for r in got.rejected.collect()} == {"badmagic": "bad_magic",
                                                                               "badcount": "bad_count"}


def test_array_shards_reader(spark):
    import io
    import os

    folder = tempfile.mkdtemp(prefix="shards-test-")
    buf = io.BytesIO()
    np.savez(buf, row_id=np.array([5, 6]), features=np.array([[1.0, np.nan], [3.0, 4.0]]),
             label=np.array([1, 0]), label_mask=np.array([False, True]), dataset=np.array("toy"))
    with open(os.path.join(folder, "s0.npz"), "wb") as f:
        f.write(buf.getvalue())
    rows = sorted(read_array_shards(spark, folder).collect(), key=lambda r: r["row_id"])
    assert rows[0]["dataset"] == "toy" and rows[0]["label"] == 1 and np.isnan(rows[0]["features"][1])
    assert rows[1]["label"] is None and rows[1]["features"] == [3.0, 4.0]


@pytest.mark.parametrize("parts", [1, 7])
def test_split_does_not_depend_on_partitioning(spark, parts):
    ids = spark.range(1000).withColumnRenamed("id", "row_id").repartition(parts)
    got = {r["row_id"]: r["split"] for r in sampling.split_train_test(ids, 42, 0.8, target_bucket_rows=97).collect()}
    from tests.helpers import h

    order = sorted(range(1000), key=lambda i: (h(42, i), i))
    assert {i for i, s in got.items() if s == "train"} == set(order[:800])
