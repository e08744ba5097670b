"""Repeated byte strings against brute force over every window of every text."""


import random
from collections import Counter

import pytest

from classica.llm.suffix_dedup import remove_repeated_strings


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if windows[d[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def corpus():
    # made up for the test
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéü ") for _ in range(draw.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    passages = [prose(n) for n in (60, 66, 90, 150, 400)]
    texts = [None, "", "short", "a" * 1500, "ab" * 700, "a" * 399, "x" * 400]
    for _ in range(60):
        texts.append(prose(draw.randint(0, 60)) + draw.choice(passages)[draw.randint(0, 40):] + prose(draw.randint(0, 60)))
    base = prose(500)
    texts += [base] * 4 + [base[:k] + "#" + base[k + 1:] for k in (0, 399, 400, 401, 1000, len(base) - 1)]
    texts += [prose(300) for _ in range(10)] + [base[100:499], base[100:500], base[100:501], texts[30]]
    return texts


@pytest.mark.parametrize("piece", [1 << 20, 700])
def test_every_covered_byte_goes(spark, piece):
    # with small pieces most texts are longer than what a task works on at a time
    texts = corpus()
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_removed int")
    got = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_strings(table, piece_bytes=piece).collect()}
    for i, want in enumerate(expected(texts, 400)):
        assert got[i] == want, (i, got[i][:3], want[:3])
    assert remove_repeated_strings(table.limit(0)).count() == 0
