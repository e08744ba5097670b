"""Stages of the corpus pipeline on small tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from classica.llm.storage import only_last_kept, stored


def test_only_characters_cut_in_half_go_with_repeated_text(spark):
    # made-up text; its replacement characters stand for damage in a source
    shared = "".join(random.Random(1).choices("abcdefgh ", k=500))
    texts = ["Kept � start é" + "ä" + shared + "ü end �.", "Other ä" + shared + "ý rest"]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_text(spark, table, "").collect()}
    assert got[0]["text"] == "Kept � start é end �." and got[1]["text"] == "Other  rest"
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_repeated_passages_of_short_words_go(spark):
    # made-up text
    draw = random.Random(5)
    own, passage = ([" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n)) for n in (70, 70, 70)], " ".join(
        "".join(draw.choices("klmnop", k=4)) for _ in range(52)))
    texts = [f"{own[0]}\n{passage}\nend", f"start\t{passage}\t{own[1]}", own[2]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_text(spark, table, "").collect()}
    assert got == {0: f"{own[0]}\n\nend", 1: f"start\t\t{own[1]}", 2: own[2]}


def test_only_the_result_of_a_stage_stays_stored(spark, tmp_path):
    before = spark.conf.get("classica.output.dir", None)
    spark.conf.set("classica.output.dir", str(tmp_path))
    try:
        with only_last_kept(spark):
            with only_last_kept(spark):
                inner = stored(stored(spark.range(3).toDF("n"), "first").where("n > 0"), "second")
            assert [p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()] == ["llm-second"]
            result = stored(inner, "result")
        assert [p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()] == ["llm-result"] and result.count() == 2
        stored(result, "later")
        assert len(list(tmp_path.iterdir())) == 2
    finally:
        if before is None:
            spark.conf.unset("classica.output.dir")
        else:
            spark.conf.set("classica.output.dir", before)


def test_different_texts_of_one_id_stay(spark):
    first, second = "one two three four five six seven eight", "quite another text stands here under the same number"
    rows = [(1, first), (1, second), (1, second), (2, first), (3, "a third text that nobody else has"), (None, first), (4, None)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = [r["text"] for r in got if r["doc_id"] is not None]
    assert sorted(texts, key=str) == sorted([first, second, rows[4][1], None], key=str)
    assert len(got) == 5


def test_all_stages_on_odd_rows(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(400)]

    def prose(n, rude=0):
        own = [draw.choice(words) for _ in range(n)] + ["blockhead", "nitwit"] * rude  # made up as the toxic vocabulary of the test
        draw.shuffle(own)
        return " ".join(own)

    rows = [(i, prose(90, 4 if i % 4 == 0 else 0), f"s{i % 3}") for i in range(400)]
    shared, long = prose(100), prose(30000)
    rows += [(1000 + i, prose(40) + " " + shared + " " + prose(40), "s1") for i in range(3)]
    rows += [(2000, rows[1][1], "s2"), (2001, rows[1][1] + " more", None), (3000, None, "s1"), (3001, "", None), (None, prose(60), "s0"), (4000, long, "s0"), rows[2]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text").cast("long"), "of_id": F.lit(1), "row": F.lit("clash"), "key": F.lit(None).cast("string")})
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table.where("doc_id < 400").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = table
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == table.columns
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    toxic = {i for i in range(0, 400, 4)}
    assert len(toxic & set(left["toxicity"])) <= 5 and len(set(range(400)) - toxic - set(left["toxicity"])) <= 3
    once = left["near_duplicates"]
    assert len({1, 2000, 2001} & set(once)) == 1 and once.count(2) == 1 and {3000, 3001, None, 4000, 1000, 1001, 1002} <= set(once)
    assert sorted(left["repeated_text"], key=str) == sorted(once, key=str)
    assert not {3000, 3001} & set(left["mixing"]) and set(left["mixing"]) <= set(once)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left["mixing"])
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
