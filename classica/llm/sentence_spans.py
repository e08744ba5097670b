"""Remove text repeated across a corpus, by spans of consecutive sentences.

A repeated run of at least `span` consecutive sentences and `min_words` words
keeps its first occurrence, in order of document id and place; the sentences of
any later occurrence are removed. Only the shortest such runs from each
sentence on and up to each sentence are hashed: every longer one consists of
them.

A sentence of more than `LONG` words counts as several: its clauses, and where
a clause is as long, pieces that end at words chosen by the `WINDOW` words
around them. Equal passages are therefore cut alike, wherever they start, and
a long sentence does not hide a copied part.

Defined results for unusual input: a null or empty text has no sentences and
stays as it is; rows that repeat both id and text count as one document and get
equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import table_path
from classica.llm.storage import field, stored

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
CLAUSE = re.compile(r"[^,;:]*(?:[,;:]+\s*|$)")
WORD = re.compile(r"\s*\S+\s*")
LONG = 24
WINDOW = 8
SPAN_SCHEMA = "doc_id long, text_key long, place int, until int, high long, low long"
RESULT_SCHEMA = "doc_id long, n_sentences int, n_removed int, text string"


def sentences(text: str | None) -> list[str]:
    """Sentences and lines with the white space after them; joined they give the text."""
    return [s for s in SENTENCE.findall(text or "") if s]


def _pieces(clause: str) -> list[str]:
    """A clause cut after words whose hash is the smallest of some `WINDOW` consecutive words."""
    words = WORD.findall(clause)
    if len(words) <= LONG:
        return [clause]
    hashes = [xxhash.xxh3_64_intdigest(w.strip()) for w in words]
    bounds, last = [0], -1
    for i in range(len(words) - WINDOW + 1):
        # a word that stays the smallest is not cut again at an equal one, so that "la la la" gives few pieces
        if last < i or hashes[i + WINDOW - 1] < hashes[last]:
            last = min(range(i, i + WINDOW), key=lambda k: (hashes[k], -k))
            bounds.append(last + 1)
    return [p for a, b in zip(bounds, [*bounds[1:], len(words)], strict=True) if (p := "".join(words[a:b]))]


def parts(text: str | None) -> list[tuple[int, str]]:
    """Sentences, long ones in parts, each with its sentence's number; joined they give the text."""
    found = []
    for i, sentence in enumerate(sentences(text)):
        if len(sentence.split()) <= LONG:
            found.append((i, sentence))
        else:
            found += [(i, piece) for clause in CLAUSE.findall(sentence) if clause for piece in _pieces(clause)]
    return found


def shortest_runs(sizes: list[int], span: int, min_words: int) -> set[tuple[int, int]]:
    """From each part on and up to each part, the shortest run of `span` parts and `min_words` words."""
    before = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    place = np.arange(len(sizes))
    until = np.maximum(place + span, np.searchsorted(before, before[:-1] + min_words))
    start = np.minimum(place + 1 - span, np.searchsorted(before, before[1:] - min_words, side="right") - 1)
    runs = {*zip(place.tolist(), until.tolist(), strict=True), *zip(start.tolist(), (place + 1).tolist(), strict=True)}
    return {(a, b) for a, b in runs if a >= 0 and b <= len(sizes)}


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hashed_spans(documents: DataFrame, span: int, min_words: int) -> DataFrame:
    """128-bit hash of the shortest runs of every text."""

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
                words = [part.split() for _, part in parts(text)]
                plain = [" ".join(w) for w in words]
                for a, b in shortest_runs([len(w) for w in words], span, min_words):
                    value = xxhash.xxh3_128_intdigest("\n".join(plain[a:b]))
                    rows.append((doc_id, key, a, b, _signed(value >> 64), _signed(value & (1 << 64) - 1)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "place", "until", "high", "low"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text_key", "text").mapInPandas(spans, SPAN_SCHEMA)


def remove_repeated_spans(documents: DataFrame, span: int = 2, min_words: int = 12) -> DataFrame:
    """Every document's remaining text: `doc_id, n_sentences, n_removed, text`.

    `n_removed` counts the sentences that lost all or part of their words.
    """
    keyed = documents.select(field("doc_id").cast("long").alias("doc_id"), field("text").alias("text"),
                             F.xxhash64(field("text")).alias("text_key"))
    # hashing twice is cheaper than storing every run: only those whose hash occurs again are kept
    hashed = hashed_spans(keyed, span, min_words)
    again = hashed.groupBy("low").agg(F.count("*").alias("times")).where("times > 1").select("low")
    runs = stored(hashed.join(again, "low", "left_semi"), "sentence-spans")
    place = F.struct("doc_id", "text_key", "place")
    repeated = (runs.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                .where("times > 1").select("high", "low", "first"))
    later = runs.join(repeated, ["high", "low"]).where(place != F.col("first"))
    removed = (later.groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
               .agg(F.collect_set(F.struct("place", "until")).alias("runs")))
    joined = keyed.join(removed, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, again in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                own = parts(text)
                gone = set() if again is None else {k for run in again for k in range(run["place"], run["until"])}
                kept = "".join(part for k, (_, part) in enumerate(own) if k not in gone)
                rows.append((doc_id, own[-1][0] + 1 if own else 0, len({own[k][0] for k in gone}), text if text is None else kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_sentences", "n_removed", "text"]).astype({"doc_id": "Int64"})

    return joined.select("doc_id", "text", "runs").mapInPandas(without, RESULT_SCHEMA)


def remove_repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of sentences seen before."""
    return remove_repeated_spans(spark.read.parquet(table_path(folder, "documents")))
