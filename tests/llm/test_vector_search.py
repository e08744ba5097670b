"""Vector searches against brute force: exact for binary codes, at least 0.9 recall for inner products."""

import numpy as np

from classica.llm.binary_codes import nearest_codes
from classica.llm.collision_search import largest_products


def test_nearest_codes_are_exact(spark):
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 256, (700, 8), dtype=np.uint8)
    codes[100:400] = codes[100]  # a large group of equal codes
    rows = [(i, bytearray(c.tobytes())) for i, c in enumerate(codes)]
    odd = [(9000, None), (9001, bytearray(b"\x01")), (None, bytearray(8))]
    table = spark.createDataFrame(rows + odd, "id long, value binary")
    found = nearest_codes(table, table.where("id % 50 = 0"), 12, query_rows=5, block_rows=200).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["distance"], r["vec_id"]))
    for q in range(0, 700, 50):
        distances = np.bitwise_count(codes ^ codes[q]).sum(axis=1)
        assert got[q] == sorted((int(d), i) for i, d in enumerate(distances) if i != q)[:12]
    assert nearest_codes(table.limit(0), table, 3).count() == 0


def test_copies_of_the_query_hide_nothing(spark):
    same, other = bytearray(8), bytearray(b"\xff" * 8)
    table = spark.createDataFrame([(50, same)] * 4 + [(60, same), (61, same), (70, other), (71, other)], "id long, value binary")
    found = nearest_codes(table, table.where("id = 50"), 2).collect()
    assert sorted((r["rank"], r["vec_id"], r["distance"]) for r in found) == [(1, 60, 0), (2, 61, 0)]


def test_largest_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((3000, 32)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[50:300] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32), (9060, [None] * 32), (9080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "id long, value array<double>")
    found = largest_products(table, table.where("id % 20 = 0"), 20, query_rows=64, block_rows=1000).collect()
    hits = 0
    for q in range(0, 3000, 20):
        products = vectors @ vectors[q]
        best = sorted((-p, i) for i, p in enumerate(products) if i != q)[:20]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r["score"] for r in own], products[[r["vec_id"] for r in own]])
        hits += len({i for _, i in best} & {r["vec_id"] for r in own})
    assert hits / (150 * 20) >= 0.9
    assert {r["query_id"] for r in found} == set(range(0, 3000, 20))
