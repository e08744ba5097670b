"""Sentence spans against a single-machine pass over the same texts."""

from classica.llm.sentence_spans import parts, remove_repeated_spans, sentences


def expected(documents, span, min_words):
    seen, gone = {}, {}
    for i, text in sorted(documents):
        own = sentences(text)
        for k in range(len(own)):
            for end in range(k + span, len(own) + 1):
                run = tuple(" ".join(s.split()) for s in own[k:end])
                if sum(len(s.split()) for s in run) >= min_words and seen.setdefault(run, (i, k)) != (i, k):
                    gone.setdefault(i, set()).update(range(k, end))
    return {i: None if t is None else "".join(s for k, s in enumerate(sentences(t)) if k not in gone.get(i, ())) for i, t in documents}


def test_repeated_passages_go_after_the_first(spark):
    passage = "A passage that many share. It has some sentences!  And one more here?\nThen an end. "
    own = [f"Own words of document {i} stand here. Nobody else says {i * 7}. " for i in range(30)]
    docs = [(i, o + passage * (1 + i % 2) + "The rest " + str(i)) for i, o in enumerate(own)]
    docs += [(100, None), (101, ""), (102, "no end"), (103, "Yes. No. Yes. No. Yes. No."), (104, "\n\n.. !")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, starts string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_spans(table, 3, 12).collect()}
    assert got == expected(docs, 3, 12)
    assert got[0] == docs[0][1] and passage not in got[2]
    assert remove_repeated_spans(table.limit(0)).count() == 0


def test_short_and_long_sentences_do_not_hide_a_copy(spark):
    two = "This passage has only two whole sentences in it. The second one ends it here. "
    words = [f"w{i * i % 997}" for i in range(60)]
    texts = ["Own start. " + two + "Own end.", "Another start. " + two + "Another end.",
             "One " + " ".join(words) + " goes on.", "Something else then " + " ".join(words) + " and stops."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_spans(table).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] == texts[2]
    assert got[1]["text"] == "Another start. Another end." and got[1]["n_removed"] == 2
    left = got[3]["text"].split()
    assert len(set(left) & set(words)) < 30 and left[:3] == ["Something", "else", "then"] and left[-1] == "stops."
    assert (got[3]["n_sentences"], got[3]["n_removed"]) == (1, 1)


def test_sentences_rebuild_the_text():
    for text in ("a. b\n\nc", "..", "x", "\n a! \t b?c", "Zeile eins. zwei", " x" * 99 + " , " + "der " * 50 + ";  ", "\t" + " a b" * 40):
        assert "".join(sentences(text)) == "".join(part for _, part in parts(text)) == text
