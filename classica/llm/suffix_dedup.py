"""Remove every byte that a long repeated byte string covers.

A suffix array of the whole corpus would put equal prefixes next to each other.
This one is built as difference-cover algorithms do, from a sample of the
suffixes, and is truncated at `length` bytes, as nothing longer matters:

1. sample: every start of a string belongs to the place within its first
   `window` bytes where a hash of the bytes is smallest. Equal strings have that
   place at the same distance, so neighbouring starts share one sampled suffix;
2. name: a sampled suffix is named by the prefix that all strings of its starts
   hold. A name that occurs once settles all of them: nothing is repeated;
3. name again: where a name repeats, a second name stands for all bytes that
   the strings of its starts reach. If that one repeats too, so do all of them;
4. merge and compare: starts with a repeated first and a single second name lie
   at the edge of a repeated passage. Only these suffixes are compared with those
   of the same first name by their first `length` bytes: first in bundles of
   neighbours, by the bytes that all of a bundle share, then one by one.

Names are 64-bit hashes and are compared in pairs, never across documents. A
text passes through a task in pieces of `PIECE_BYTES`, so neither long texts
nor large groups of copies need memory in proportion.

Defined results for unusual input: a null text counts as empty; texts shorter
than `length` bytes stay whole; a text stored more than once is removed in every
copy; very long texts are handled like any other; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.shingles import mixed
from classica.llm.storage import field, only_last_kept, packed_row, stored

LENGTH = 400
WINDOW = 192
BUNDLE = 16
SEED_BYTES = 32
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
KEYS = ["key_a", "key_b"]
NAMES = ["name", "context"]


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i < size."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class ByteHashes:
    """Hashes of any substrings of one byte array, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(10, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def everywhere(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n else np.empty(0, np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of values[i:i + width] for every i."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def sampled_suffixes(data: np.ndarray, ends: np.ndarray, length: int, window: int) -> np.ndarray:
    """Runs of starts that share a sampled suffix, in texts that end at `ends`.

    Columns: first start, number of starts, distance from there to the sampled suffix, name and second name.
    """
    hashes = ByteHashes(data)
    places = np.arange(len(data), dtype=np.uint64)
    seeds = hashes.everywhere(SEED_BYTES)
    sample = _lowest((seeds & ~np.uint64(0xFFFFFFFF)) | places[:len(seeds)], window) & np.uint64(0xFFFFFFFF)
    starts = np.concatenate([np.arange(a, max(a, b - length + 1)) for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)])
    if not len(starts):
        return np.empty((5, 0), np.int64)
    sample = sample[starts].astype(np.int64)
    new = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, count, sample = starts[new], np.diff(new, append=len(starts)), sample[new]
    context = hashes.between(first, first + count - 1 + length) ^ ((sample - first) * 1000 + count).astype(np.uint64)
    return np.stack([first, count, sample - first, hashes.between(sample, sample + length - window).view(np.int64), mixed(context).view(np.int64)])


def _pieces(texts: list[bytes], length: int, size_wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of about `size_wanted` at a time: the data, and for each text in it where it ends, its number and its first byte's place.

    Pieces of one text overlap, so that every string of `length` bytes lies in exactly one of them.
    """
    held: list[tuple[bytes, int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        for first in range(0, max(1, len(text) - length + 1), size_wanted):
            held.append((text[first:first + size_wanted + length - 1], i, first))
            size += len(held[-1][0])
            if size >= size_wanted:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    parts, of_text, first = zip(*held, strict=True)
    return (np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(of_text), np.array(first))


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in texts]


def repeated_suffixes(texts: DataFrame, length: int, window: int, piece_bytes: int) -> DataFrame:
    """Runs of starts whose first name occurs at another place too: `key_a, key_b, first, n, away, name, context`."""

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[KEYS].to_numpy()
            for data, ends, of_text, offset in _pieces(_encoded(batch["text"]), length, piece_bytes):
                first, n, away, name, context = sampled_suffixes(data, ends, length, window)
                own = np.searchsorted(ends, first, side="right")
                begin = first - np.r_[0, ends[:-1]][own] + offset[own]
                yield pd.DataFrame({"key_a": keys[of_text[own], 0], "key_b": keys[of_text[own], 1], "first": begin, "n": n, "away": away,
                                    "name": name, "context": context})

    with only_last_kept(texts.sparkSession):
        sampled = stored(texts.mapInPandas(names, "key_a long, key_b long, first int, n short, away short, name long, context long"), "suffix-names")
        where = F.xxhash64(*KEYS, "first")
        repeated = (sampled.groupBy("name").agg(F.min(where).alias("low"), F.max(where).alias("high")).where("low != high").select("name"))
        # stored first, so that the join can split a name that very many texts hold
        return stored(sampled.join(stored(repeated, "suffix-again"), "name").distinct(), "suffix-repeated")


def _bundles(hashes: ByteHashes, first: np.ndarray, n: np.ndarray, away: np.ndarray, length: int) -> dict[str, np.ndarray | list]:
    """Strings of the starts of some runs, in bundles that lie alike before the sampled suffix of their run.

    `run` is the number of the run, `place` the bundle's first start in it, and `core` names the bytes that all its strings share.
    """
    run = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    bundle = (away[run] - place) // BUNDLE
    new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (bundle[1:] != bundle[:-1])])
    starts = first[run] + place
    core = first[run[new]] + away[run[new]] - BUNDLE * bundle[new]
    return {"run": run[new], "place": place[new], "core": hashes.between(core, core + length - BUNDLE + 1).view(np.int64),
            "strings": np.split(hashes.between(starts, starts + length).view(np.int64), new[1:])}


def _in_several(strings: DataFrame, key: str) -> DataFrame:
    """Values of `key` that occur under one name with different second names."""
    return (strings.groupBy("name", key).agg(F.min("context").alias("low"), F.max("context").alias("high"), F.max("single").alias("any_single"))
            .where("low != high and any_single").select("name", key))


def edge_starts(texts: DataFrame, found: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """Second names with a repeated start: `name, context, places`, the starts within the run; null for all of them."""
    where = F.xxhash64(*KEYS, "first")
    contexts = stored(found.groupBy(*NAMES).agg(F.min(F.struct(*KEYS, "first", "n", "away")).alias("run"),
                                                (F.min(where) == F.max(where)).alias("single")), "suffix-contexts")
    of_run = ["name", "context", "single", "run.first", "run.n", "run.away"]
    runs = (contexts.join(_in_several(contexts.withColumn("all", F.lit(0)), "all").select("name"), "name")
            .groupBy("run.key_a", "run.key_b").agg(*[F.collect_list(c).alias(c.removeprefix("run.")) for c in of_run]))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.key_a, row.key_b) == last:  # another copy of the same text
                    continue
                last, text = (row.key_a, row.key_b), row.text.encode("utf-8", "surrogatepass")
                of_piece = row.first // piece_bytes
                for piece in np.unique(of_piece):
                    own = np.flatnonzero(of_piece == piece)
                    begin, n = int(piece) * piece_bytes, row.n[own].astype(np.int64)
                    hashes = ByteHashes(np.frombuffer(text[begin:begin + piece_bytes + int(n.max()) + length], np.uint8))
                    made = _bundles(hashes, row.first[own].astype(np.int64) - begin, n, row.away[own].astype(np.int64), length)
                    of_bundle = own[made.pop("run")]
                    yield pd.DataFrame({c: getattr(row, c)[of_bundle] for c in (*NAMES, "single")} | made)

    with only_last_kept(texts.sparkSession):
        bundles = stored(texts.join(runs, KEYS).mapInPandas(
            strings, "name long, context long, single boolean, place short, core long, strings array<long>"), "suffix-bundles")
        near = (bundles.join(_in_several(bundles, "core"), ["name", "core"], "left_semi")
                .select(*NAMES, "single", "place", F.posexplode("strings").alias("k", "string"))
                .select(*NAMES, "single", (F.col("place") + F.col("k")).cast("short").alias("place"), "string"))
        near = stored(near, "suffix-starts")
    edges = stored(near.where("single").join(_in_several(near, "string"), ["name", "string"], "left_semi").select(*NAMES, "place"), "suffix-edges")
    whole = contexts.where("not single").select(*NAMES, F.lit(None).cast("array<short>").alias("places"))
    return whole.unionByName(edges.groupBy(*NAMES).agg(F.collect_set("place").alias("places")))


def repeated_starts(texts: DataFrame, length: int, window: int, piece_bytes: int) -> DataFrame:
    """`key_a, key_b, runs` of the texts that hold repeated strings; a run is 1024 times its first start plus its length."""
    found = repeated_suffixes(texts, length, window, piece_bytes)
    joined = found.join(edge_starts(texts, found, length, piece_bytes), NAMES)
    first = F.col("first").cast("long") * 1024
    runs = F.when(F.col("places").isNull(), F.array(first + F.col("n"))).otherwise(F.transform("places", lambda p: first + p * 1024 + 1))
    return joined.select(*KEYS, runs.alias("runs")).groupBy(*KEYS).agg(F.flatten(F.collect_list("runs")).alias("runs"))


def without_runs(text: bytes, runs: np.ndarray, length: int, characters: bool) -> tuple[int, int, bytes]:
    """Removed bytes, removed spans and the rest of a text whose strings from the starts in `runs` on are repeated."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, runs // 1024, 1)
    np.add.at(change, runs // 1024 + runs % 1024 - 1 + length, -1)
    gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
    data, cut = np.frombuffer(text, np.uint8), gone
    if characters and len(data):
        first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
        cut = np.repeat(np.logical_or.reduceat(gone, first_bytes), np.diff(first_bytes, append=len(data)))
    return int(gone.sum()), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])), data[~cut].tobytes()


def remove_repeated_strings(documents: DataFrame, keep: list[str] | None = None, length: int = LENGTH, window: int = WINDOW,
                            characters: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Remaining bytes of every document.

    Returns `row` (the columns `keep`), `n_bytes`, `n_removed`, `n_spans`
    (maximal removed runs) and `kept` (the remaining bytes). With `characters`,
    `kept` also lacks the other bytes of characters that a removed run cuts.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        parts = [(0, 0, None) if t is None else without_runs(t.encode("utf-8", "surrogatepass"), r, length, characters)
                 for t, r in zip(text, runs, strict=True)]
        return pd.DataFrame(parts, columns=["n_removed", "n_spans", "kept"])

    text = F.coalesce(field("text"), F.lit(""))
    rows = documents.select(packed_row(documents, keep or ["doc_id"]).alias("row"), text.alias("text"),
                            F.xxhash64(F.lit(1), text).alias("key_a"), F.xxhash64(F.lit(2), text).alias("key_b"))
    long = rows.where(F.octet_length("text") >= length).select(*KEYS, "text")
    copies = long.groupBy(*KEYS).agg(F.count("*").alias("copies")).where("copies > 1")
    with only_last_kept(documents.sparkSession):
        changed = stored(repeated_starts(long, length, window, piece_bytes).join(copies, KEYS, "full"), "suffix-changed")
    n_bytes, copied = F.octet_length("text").cast("long"), F.col("copies").isNotNull()
    part = F.when(F.col("runs").isNotNull() & ~copied, F.col("text"))
    joined = rows.join(changed, KEYS, "left").select("row", "text", n_bytes.alias("n_bytes"), copied.alias("copied"), cut(part, "runs").alias("cut"))
    return joined.select(
        "row", "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.col("cut.n_removed")).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.col("cut.n_spans")).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.lit(b"")).otherwise(F.coalesce("cut.kept", F.col("text").cast("binary"))).alias("kept"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much 400-byte strings that occur elsewhere cover, and a digest of the rest."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeated_strings(documents).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
