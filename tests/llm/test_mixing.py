"""Mixing: targets against a direct water-filling loop, and what is taken against the targets."""

import pytest

from classica.llm.mixing import mix, mixed_documents


def filled_targets(sizes, weights, share, cap):
    """Clamp and reshare until no source is above its cap."""
    open_sources, left, targets = set(sizes), share * sum(sizes.values()), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total > cap * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: cap * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        open_sources -= over
    return targets


def corpus(spark):
    # made up for the test: a dominant source, small ones, a null source, null and empty texts, repeated rows
    rows = [(i, "word " * (1 + i % 7), "big", 1) for i in range(400)]
    rows += [(1000 + i, "a\tb\x0bc  d", s, 2) for i in range(9) for s in ("small", "été", None)]
    rows += [(7, "same row", "twice", 3)] * 5 + [(8, None, "none", 4), (9, "", "none", 4), (None, "x y", "big", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.mark.parametrize("cap", [2.0, 1.0, 9.0])
def test_targets_and_words_taken(spark, cap):
    rows = mix(corpus(spark), keep=("doc_id", "source", "size"), max_epochs=cap).collect()
    assert len(rows) == corpus(spark).count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["row"]["source"]] = sizes.get(r["row"]["source"], 0) + r["size"]
        taken[r["row"]["source"]] = taken.get(r["row"]["source"], 0) + r["taken"]
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = filled_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, cap)
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["row"]["source"]])
        assert 0 <= r["taken"] <= -(-r["target"] // max(r["source_size"], 1)) * r["size"]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)


def test_reruns_agree_and_documents_repeat_whole(spark):
    docs = corpus(spark)
    first, second = (sorted(map(str, mix(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == second
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs).count() > 0 and mixed.subtract(docs).count() == 0


def test_empty_table(spark):
    assert mix(corpus(spark).limit(0)).count() == 0
