"""Reader for big-endian IDX image and label file pairs (the classic digit format).

An image file is a 16-byte header (magic 2051, count, rows, cols as 32-bit
big-endian integers) followed by count x rows x cols unsigned bytes; a label
file is an 8-byte header (magic 2049, count) and count bytes. A pair shares
its file name under `images/` and `labels/`.

Records are fixed width, so files are cut into record slices and every task
reads the same slice of the image and of the label file by byte range: no
file passes whole through one task, and image and label meet by position
without a join. Files whose magic number or declared count does not match
their size are rejected with a reason.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classica.core.files import open_input
from classica.core.session import list_files

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
SLICE_RECORDS = 10_000


@dataclass
class IdxRead:
    rows: DataFrame
    rejected: DataFrame


HEADER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("image_path", T.StringType()),
    T.StructField("label_path", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("n_rows", T.IntegerType()), T.StructField("n_cols", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _check_pair(batches):
    for pdf in batches:
        out = []
        for name, ip, isz, lp, lsz in zip(pdf["name"], pdf["image_path"], pdf["image_size"], pdf["label_path"],
                                         pdf["label_size"]):
            reason, count, rows, cols = None, None, None, None
            if ip is None or lp is None:
                reason = "missing_pair"
            else:
                with open_input(ip) as f:
                    head = f.read_at(16, 0)
                with open_input(lp) as f:
                    lhead = f.read_at(8, 0)
                if len(head) < 16 or len(lhead) < 8:
                    reason = "short_header"
                else:
                    magic, count, rows, cols = struct.unpack(">iiii", head)
                    lmagic, lcount = struct.unpack(">ii", lhead)
                    if magic != IMAGE_MAGIC or lmagic != LABEL_MAGIC:
                        reason = "bad_magic"
                    elif isz != 16 + count * rows * cols or lsz != 8 + lcount or count != lcount:
                        reason = "bad_count"
            out.append((name, ip, lp, count, rows, cols, reason))
        yield pd.DataFrame(out, columns=[f.name for f in HEADER_SCHEMA.fields])


ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("record_no", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())), T.StructField("digit", T.IntegerType()),
])


def _read_slices(batches):
    for pdf in batches:
        for name, ip, lp, rows, cols, start, stop in zip(pdf["name"], pdf["image_path"], pdf["label_path"],
                                                         pdf["n_rows"], pdf["n_cols"], pdf["start"], pdf["stop"]):
            size = int(rows) * int(cols)
            n = int(stop) - int(start)
            with open_input(ip) as f:
                img = np.frombuffer(f.read_at(n * size, 16 + int(start) * size), dtype=np.uint8).reshape(n, size)
            with open_input(lp) as f:
                lab = np.frombuffer(f.read_at(n, 8 + int(start)), dtype=np.uint8)
            yield pd.DataFrame({"source_file": name, "record_no": np.arange(start, stop, dtype=np.int64),
                                "pixels": list(img.astype(np.int32)), "digit": lab.astype(np.int32)})


def read_idx(spark: SparkSession, folder: str, slice_records: int = SLICE_RECORDS) -> IdxRead:
    """Rows (source_file, record_no, pixels, digit) of every valid pair under `folder`."""
    files = list_files(spark, folder)
    by_name: dict = {}
    for path, size in files:
        parts = path.rstrip("/").split("/")
        if len(parts) >= 2 and parts[-2] in ("images", "labels") and not parts[-1].startswith((".", "_")):
            by_name.setdefault(parts[-1], {})[parts[-2]] = (path, size)
    meta = [(n, *(v.get("images", (None, None))), *(v.get("labels", (None, None)))) for n, v in sorted(by_name.items())]
    pairs = spark.createDataFrame(meta, "name string, image_path string, image_size long, label_path string, "
                                        "label_size long")
    headers = pairs.mapInPandas(_check_pair, HEADER_SCHEMA).persist()
    good = headers.where(F.col("reason").isNull())
    slices = good.withColumn("s", F.explode(F.sequence(F.lit(0), F.greatest(
        F.ceil(F.col("count") / F.lit(slice_records)) - 1, F.lit(0))))).select(
        "name", "image_path", "label_path", "n_rows", "n_cols",
        (F.col("s") * slice_records).alias("start"),
        F.least((F.col("s") + 1) * slice_records, F.col("count")).alias("stop"),
    ).where(F.col("stop") > F.col("start"))
    parts = max(1, min(slices.count(), 10_000))
    rows = slices.repartition(parts).mapInPandas(_read_slices, ROW_SCHEMA)
    rejected = headers.where(F.col("reason").isNotNull()).select(F.col("name").alias("source_file"), "reason")
    return IdxRead(rows, rejected)
