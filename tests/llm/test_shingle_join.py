"""Near duplicates against all pairs compared directly, and components against a union-find."""

import random
import re
from itertools import combinations

import pytest

from classica.llm.components import components
from classica.llm.shingle_join import near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def corpus():
    # made up for the test: edited copies in a chain, a shared passage, short and empty texts, repeated rows
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        own = [draw.choice(words) for _ in range(draw.randint(20, 150))]
        for _ in range(draw.randint(1, 12)):
            texts.append(" ".join(own))
            own[draw.randrange(len(own))] = draw.choice(words)
    passage = " ".join(draw.choice(words) for _ in range(30))
    texts += [passage + " " + " ".join(draw.choice(words) for _ in range(draw.randint(1, 40))) for _ in range(40)]
    return texts + [None, "", " \t", "One", "one", "one two", "One\x0btwo", "one two three", "a b c d e f", "u v w x", "t u v w"] + texts[:5]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_no_link_is_lost(spark, width, percent):
    texts = corpus()
    sets = [shingles(t, width) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if (both := len(sets[a] & sets[b])) and 100 * both >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates(table, width, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want and len(rows) == len(texts)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == dict(enumerate(map(len, sets)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 200 + i) for i in range(50)] + [(3, 3), (300, 301), (301, 300)]
    table = spark.createDataFrame(links, "a long, b long")
    want = smallest_reachable({n for e in links for n in e}, links)
    assert {r["node"]: r["component"] for r in components(table).collect()} == {n: c for n, c in want.items() if n != 3}
    assert components(table.limit(0)).count() == 0
