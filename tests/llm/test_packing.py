"""Packing: pieces rebuild the token ids of the `tokenizers` library, and sequences are gapless and few."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from classica.llm.packing import PackingPlan, byte_level_encoder, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_and_places(spark):
    # made up for the test: null, empty, long and repeated texts
    texts = [None, "", "one", " <|endoftext|> é 中\t\n  x", "long text " * 3000, "same", "same"] + ["w " * n for n in range(1, 400, 7)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs, VOCABULARY, capacity=512).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 512 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert pack(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_near_the_lower_bound(seed):
    draw = random.Random(seed)
    histogram = defaultdict(int)
    for _ in range(3000):
        histogram[min(2048, int(draw.lognormvariate(6.3, 0.9)) + 1)] += 1
    plan = PackingPlan(dict(histogram), 2048, 683, 64)
    runs = plan.table()
    assert plan.sequences <= 1.01 * sum(n * c for n, c in histogram.items()) / 2048 + 1
    assert sorted(set(runs[:, 0])) == sorted(histogram)


def test_encoder_takes_long_runs():
    encoder, tokenizer = byte_level_encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in (" " * 20000 + "x", "a" * 5000, "\n \n" * 3000):
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
