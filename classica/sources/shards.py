"""Reader for folders of array shards: NumPy `.npz` archives read without pickles.

Each shard holds named arrays: `row_id` (n int64), `features` (n x d float64),
`label` (n int64), `label_mask` (n bool, true where the label is missing) and
`dataset` (a 0-d unicode string). The NPY and NPZ layouts are documented by
NumPy, and loading with `allow_pickle=False` refuses any object array, so a
shard cannot carry executable content. A shard is bounded by its writer (at
most a fixed number of rows), so one task decodes one shard.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHARD_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.IntegerType()),
])


def decode_shard(content: bytes):
    """One Arrow record batch of a shard; NaN feature values stay NaN (they are not nulls)."""
    import pyarrow as pa

    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        ids = z["row_id"].astype(np.int64)
        feats = z["features"].astype(np.float64).reshape(len(ids), -1)
        label = z["label"].astype(np.int32)
        mask = z["label_mask"].astype(bool)
        name = str(z["dataset"])
    d = feats.shape[1]
    offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * d)
    features = pa.ListArray.from_arrays(offsets, pa.array(feats.ravel(), type=pa.float64(), from_pandas=False))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array([name] * len(ids), type=pa.string()), features, pa.array(label, mask=mask)],
        names=["row_id", "dataset", "features", "label"])


def _decode(batches):
    for batch in batches:
        for content in batch.column("content").to_pylist():
            yield decode_shard(content)


def read_array_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every `.npz` shard under `folder`."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npz")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("content").mapInArrow(_decode, SHARD_SCHEMA)
