"""The classifier chain on held-out rows made for the test."""

import random

from classica.llm.toxicity import score_toxicity, toxicity_chain


def test_held_out_accuracy(spark):
    draw = random.Random(6)
    plain = ["".join(draw.choice("abcdefg") for _ in range(4)) for _ in range(200)]
    rude = ["blockhead", "blockheads", "nitwit", "twerp"]  # made up as the toxic vocabulary of the test

    def text(toxic, junk):
        words = [draw.choice(plain) for _ in range(80)] + [draw.choice(rude) for _ in range(3 * toxic)]
        draw.shuffle(words)
        return " ".join(words) + " buy buy click" * junk

    rows = [(i, text(i % 4 == 0, i % 3 == 0), int(i % 3 != 0), int(i % 4 == 0)) for i in range(1200)]
    rows += [(5000, None, 0, 0), (5001, "", None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = table.where("doc_id < 600 or doc_id = 5001").select("doc_id", "quality", "toxic")
    chain = toxicity_chain(table.select("doc_id", "text"), labels.unionByName(labels.limit(5)))
    scored = {r["row"]["doc_id"]: r for r in score_toxicity(table, chain).collect()}
    assert len(scored) == len(rows)
    held_out = [r for r in rows if 600 <= r[0] < 5000]
    assert sum(scored[i]["is_toxic"] == bool(toxic) for i, _, _, toxic in held_out) >= 0.97 * len(held_out)
    assert sum((scored[i]["p_quality"] > 0.5) == bool(quality) for i, _, quality, _ in held_out) >= 0.97 * len(held_out)
    assert not scored[5000]["is_toxic"]
    empty = toxicity_chain(table.limit(0), labels)
    assert score_toxicity(table, empty).where("is_toxic").count() == 0
