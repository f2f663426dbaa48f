import numpy as np
import pytest

from vitrine.llm import hard_negatives, vector_blocks


def plain(rows, is_anchor, n_positives, n_negatives, band):
    out = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), v, other == label) for v, other, y in rows if v != a)
        for positive, p, _ in [s for s in scores if s[2]][:n_positives]:
            near = [(n, s) for s, n, same in scores if not same and band[0] * -positive <= -100 * s <= band[1] * -positive]
            out += [(a, p, k + 1, n, -positive, -s) for k, (n, s) in enumerate(near[:n_negatives])]
    return sorted(out)


@pytest.mark.parametrize("kind", ["even", "long_tail", "copies", "huge", "few_labels"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_blocks, "GROUP_ROWS", 16)
    monkeypatch.setattr(vector_blocks, "CHUNK_ROWS", 5)
    monkeypatch.setattr(vector_blocks, "STRIPE_ROWS", 60)
    rng = np.random.default_rng(3)
    x = rng.normal(0, 30, (300, 5))
    if kind == "long_tail":
        x *= rng.pareto(1, (300, 1)) + 0.01
    if kind == "copies":  # near copies need a high cosine, equal ones tie
        x[50:250] = x[50] + rng.integers(0, 2, (200, 5)) * 3
    if kind == "huge":
        x *= 2**20
    labels = rng.integers(0, 2 if kind == "few_labels" else 6, 300)
    labels[:3] = [90, 91, 91]  # without any, and with a single positive
    rows = [(i, int(l), [int(c) for c in v]) for i, (l, v) in enumerate(zip(labels, x))]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    got = hard_negatives.mine(frame.filter("id % 5 < 2"), frame, 3, 4, (30, 90)).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, lambda i: i % 5 < 2, 3, 4, (30, 90))


def test_coordinate_lists_lose_no_match():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(0, 100, (500, 6)) * [3, 1, 1, 1, 1, 0]).astype(np.int64)
    block = vector_blocks.Block(np.arange(500), np.zeros((500, 1), np.int64), vectors)
    for anchor in block.units[:50]:
        rows = hard_negatives.in_reach(block, anchor, 0.95)
        assert set(np.flatnonzero(block.units @ anchor >= 0.95)) <= set(rows)
        assert len(rows) < 400


def test_odd_rows(spark):
    rows = [(0, 1, [4, 2], "x"), (1, 1, [4], "x"), (2, 2, [2, 1], "x"), (2, 2, [2, 1], "x"), (3, None, [2, 1], "x"), (4, 2, None, "x"), (None, 2, [2, 1], "x"), (5, 2, [], "x")]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>, facts string")
    anchors = frame.filter("id = 0")
    found = hard_negatives.mine(anchors.unionByName(anchors), frame).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 16, 10), (0, 1, 2, 2, 16, 10)]
    assert hard_negatives.mine(frame.limit(0), frame).count() == hard_negatives.mine(anchors, frame.limit(0)).count() == 0


def test_components_round_down_and_unsound_vectors_are_null(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, -0.01], None, [nan], [inf], [None, 1.0], []]
    frame = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [r[0] for r in frame.select(vector_blocks.whole_numbers(frame.v, 64)).collect()] == [[32, -1], None, None, None, None, []]
