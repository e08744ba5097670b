"""Pack tokenised documents into as few fixed-length sequences as possible.

The plan is made on the histogram of piece lengths, which has at most
`capacity` entries however many documents there are:

1. linear grouping: large lengths are split into groups of equal cardinality
   and rounded up to the largest length of their group;
2. the few rounded sizes are packed by column generation over configurations
   (how many pieces of each size share a sequence);
3. actual pieces take the places of the rounded ones, the last place of a
   sequence going to the largest piece that fits the room so gained;
4. the rest, and all small pieces, go into the fullest sequence they fit in.

The plan gives runs of equal pieces a run of sequences, so a piece finds its
place from its length and its rank among pieces of that length.

Defined results for unusual input: a null text is an empty document, which
still has its end token; repeated rows are separate documents; an empty table
gives no sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.storage import field, stored

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long")
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoder(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE `tokenizers` file.

    Token ids equal those of the `tokenizers` library; its merges are in the
    order of the ids, so the vocabulary alone gives the merge ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of a document: only the first may be shorter than the capacity."""
    first = length % capacity or capacity
    return list(zip([0, *range(first, length, capacity)], range(first, length + 1, capacity), strict=True))


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of all documents, each with its rank `nth` among equal lengths of its partition `part`."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(tokenizer_file)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                for k, (a, b) in enumerate(_pieces_of(len(ids), capacity)):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]).astype(
                {"doc_id": "Int64"})

    return documents.select(field("doc_id").cast("long").alias("doc_id"), field("text").alias("text")).mapInPandas(
        cut, PIECE_SCHEMA)


def _best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Counts per size of the most valuable set of pieces that fits one sequence."""
    best, choice = np.zeros(capacity + 1), []
    while True:  # each pass allows one more piece
        grown, took = best.copy(), np.full(capacity + 1, -1)
        for g in np.flatnonzero(values > 1e-12):
            s = sizes[g]
            offer = best[:-s] + values[g]
            better = offer > grown[s:] + 1e-12
            grown[s:][better] = offer[better]
            took[s:][better] = g
        if (took < 0).all():
            break
        choice.append(took)
        best = grown
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for took in reversed(choice):
        if took[room] >= 0:
            counts[took[room]] += 1
            room -= sizes[took[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each: the linear programme's optimum, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    amounts = np.linalg.solve(basis, demand.astype(float))
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(prices, sizes, capacity)
        if prices @ column <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, column.astype(float))
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        amounts = amounts - ratio[leaves] * change
        amounts[leaves] = ratio[leaves]
        basis[:, leaves] = column
    return [(basis[:, j].astype(np.int64), int(n)) for j, n in enumerate(np.floor(amounts + 1e-7)) if n > 0]


class PackingPlan:
    """Places for runs of equal pieces: (length, first rank) -> first sequence and offset in it."""

    def __init__(self, histogram: dict[int, int], capacity: int, small: int, groups: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.left = {length: n for length, n in histogram.items() if n > 0}
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = {}
        self.ascending = sorted(self.left)
        self._pack_large(small, groups)
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next `count` pieces of a length go to sequences `sequence`, `sequence + 1`, ..., one each."""
        self.runs.append((length, self.used[length], sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _pack_large(self, small: int, groups: int) -> None:
        lengths = np.array([x for x in self.ascending if x > small], np.int64)
        if not len(lengths):
            return
        counts = np.array([self.left[x] for x in lengths])
        group = np.minimum((np.cumsum(counts) - 1) * groups // counts.sum(), groups - 1)
        members = [lengths[group == g] for g in np.unique(group)]
        sizes = np.array([m[-1] for m in members])
        demand = np.array([sum(self.left[x] for x in m) for m in members])
        queues = [m.tolist() for m in members]
        for configuration, times in configurations(sizes, demand, self.capacity):
            places = [g for g, n in enumerate(configuration) for _ in range(n)]
            while times and all(sum(self.left[x] for x in queues[g]) >= configuration[g] for g in set(places)):
                chosen = self._substitutes(queues, places)
                same = min(self.left[x] // chosen.count(x) for x in set(chosen))
                run = min(times, same)
                first, offset = self._open(run), 0
                for x in chosen:
                    self._place(x, run, first, offset)
                    offset += x
                self.room.setdefault(self.capacity - offset, []).append((first, run))
                times -= run

    def _substitutes(self, queues: list[list[int]], places: list[int]) -> list[int]:
        """An actual length for each place: the largest left in its group, and last the largest that still fits."""
        chosen: list[int] = []
        for g in places[:-1]:
            while not self.left[queues[g][-1]]:
                queues[g].pop()
            chosen.append(next(x for x in reversed(queues[g]) if self.left[x] > chosen.count(x)))
        room = self.capacity - sum(chosen)
        while not self.left[self.ascending[-1]]:
            self.ascending.pop()
        at = bisect_right(self.ascending, room)
        chosen.append(next(x for x in reversed(self.ascending[:at]) if self.left[x] > chosen.count(x)))
        return chosen

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            room = min((r for r in self.room if r >= length), default=None)
            if room is None:
                self.room.setdefault(self.capacity, []).append((self._open(n := -(-self.left[length] // (self.capacity // length))), n))
                continue
            first, run = self.room[room].pop()
            if not self.room[room]:
                del self.room[room]
            each = room // length
            full = min(run, self.left[length] // each)
            for k in range(each if full else 0):
                self._place(length, full, first, self.capacity - room + k * length)
            if full:
                self.room.setdefault(room - each * length, []).append((first, full))
            elif self.left[length]:  # fewer pieces are left than one sequence takes
                n = self.left[length]
                for k in range(n):
                    self._place(length, 1, first, self.capacity - room + k * length)
                self.room.setdefault(room - n * length, []).append((first, 1))
                full = 1
            if run > full:
                self.room.setdefault(room, []).append((first + full, run - full))

    def table(self) -> np.ndarray:
        """Runs ordered by length and first rank: columns length, first rank, first sequence, offset."""
        runs = np.array(self.runs, np.int64).reshape(-1, 4)
        return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
         small: int = 683, groups: int = 64) -> DataFrame:
    """Sequence and offset of every piece of every document.

    `small` is the largest length that is packed by best fit only (a third of the
    capacity), `groups`
    the number of rounded sizes among the larger ones.
    """
    spark = documents.sparkSession
    pieces = stored(tokenised_pieces(documents, tokenizer_file, capacity, end_id), "packing-pieces")
    counts = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col("part").alias("of_part"), F.col("length").alias("of_length"),
                          F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(PackingPlan(histogram, capacity, small, groups).table())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, rank, sequence, offset = runs.value.T
        keys = (length << 48) | rank
        for batch in batches:
            own = batch["base"].to_numpy() + batch["nth"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) | own, side="right") - 1
            yield batch.assign(sequence_id=sequence[at] + own - rank[at], offset=offset[at])[
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]].astype({"doc_id": "Int64"})

    ranked = pieces.join(bases, (F.col("part") == F.col("of_part")) & (F.col("length") == F.col("of_length")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "nth", "base").mapInPandas(place, PLACED_SCHEMA)


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 50 K byte-level vocabulary."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents, os.path.join(tokenizers, "byte_bpe_50k.json"))
