import numpy as np
import pytest

from vitrine.llm import vector_blocks
from vitrine.llm import vector_search as vs


def plain(queries, vectors, k):
    out = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors.items() if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("kind", ["even", "long_tail", "ties", "huge"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_blocks, "GROUP_ROWS", 16)
    monkeypatch.setattr(vector_blocks, "CHUNK_ROWS", 5)
    monkeypatch.setattr(vector_blocks, "STRIPE_ROWS", 60)
    rng = np.random.default_rng(2)
    x = rng.normal(0, 30, (300, 6))
    if kind == "long_tail":
        x *= rng.pareto(1, (300, 1)) + 0.01
    if kind == "ties":
        x[50:250] = x[50]
    if kind == "huge":
        x *= 2**22
    vectors = {k: [int(v) for v in row] for k, row in enumerate(x)}
    queries = {k: v for k, v in vectors.items() if k % 5 == 0}
    frame = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = vs.top_products(frame.filter("id % 5 = 0"), frame, 7)
    assert sorted(tuple(r) for r in got.collect()) == plain(queries, vectors, 7)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01], "x"), (1, None, "x"), (2, [nan, 1.0], "x"), (3, [inf, 1.0], "x"), (4, [None, 1.0], "x"), (5, [1.0], "x"), (6, [], "x"), (None, [1.0, 1.0], "x")]
    frame = vs.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string"), "vec_id", "embedding", 64)
    assert {r.id: r.vector for r in frame.collect()} == {0: [32, -1], 5: [64], 6: []}
    assert sorted(tuple(r) for r in vs.top_products(frame, frame, 2).collect()) == [(0, 1, 5, 2048), (0, 2, 6, 0), (5, 1, 0, 2048), (5, 2, 6, 0), (6, 1, 0, 0), (6, 2, 5, 0)]
    assert vs.top_products(frame.limit(0), frame, 2).count() == vs.top_products(frame, frame.limit(0), 2).count() == 0


def test_many_queries_at_the_real_block_sizes(spark):
    x = np.random.default_rng(5).integers(-100, 100, (12_000, 8))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, vector array<long>").repartition(7)
    got = sorted(tuple(r) for r in vs.top_products(frame.filter("id % 2 = 0"), frame, 20).collect())
    wanted = []
    for q in range(0, len(x), 2):
        scores = x @ x[q]
        order = np.lexsort((np.arange(len(x)), -scores))
        order = order[order != q][:20]
        wanted += [(q, k + 1, int(v), int(scores[v])) for k, v in enumerate(order)]
    assert got == wanted


def test_repeated_ids(spark):
    frame = spark.createDataFrame([(1, [1, 0]), (1, [1, 0]), (2, [3, 0]), (2, [2, 0])], "id long, vector array<long>")
    assert sorted(tuple(r) for r in vs.top_products(frame, frame, 3).collect()) == [(1, 1, 2, 3), (1, 2, 2, 2), (2, 1, 1, 2), (2, 2, 1, 2)]
