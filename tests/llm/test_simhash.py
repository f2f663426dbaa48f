from collections import Counter

import numpy as np
import pytest
import xxhash

from vitrine.llm import simhash


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    counts = Counter(k for s in shingles for k in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> k & 1)
    return sum(1 << k for k in range(64) if 2 * counts[k] > len(shingles))


def plain_components(ids, fps, radius):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, fps):
            for j, b in zip(ids, fps):
                if bin(a ^ b).count("1") <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


TEXTS = [None, "", " \t\n", "One", "one two", "One two three", "a b c d e " * 300, "äb Äb äb äb", "x" * 5000, "q w e r t y u i o p"]


def test_fingerprints_match_their_definition():
    for text in TEXTS:
        assert simhash.fingerprint(text.encode() if text else None, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_links_connect_exactly_the_near_pairs(radius):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12)
    fps = np.array([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, k % 5)) for k, c in enumerate(rng.choice(centres, 300))], np.uint64)
    fps = np.unique(fps)
    i, j = simhash.bucket_links(np.zeros(len(fps), np.int64), fps, radius)
    found = {k: k for k in range(len(fps))}
    for _ in fps:
        for a, b in zip(i.tolist(), j.tolist()):
            found[a] = found[b] = min(found[a], found[b])
    assert found == plain_components(list(range(len(fps))), [int(x) for x in fps], radius)
    assert len(i) == len(fps) - len(set(found.values()))


def test_buckets_split_over_tasks_give_the_same_components(spark):
    rng = np.random.default_rng(5)
    fps = sorted({int(x) ^ (1 << int(b)) for x in rng.integers(0, 2**62, 6) for b in rng.integers(0, 62, 60)})
    rows = spark.createDataFrame([(f, k) for k, f in enumerate(fps)], "fp long, rep long")
    expected = plain_components(list(range(len(fps))), fps, 2)
    for bucket_rows in (7, 4096):
        found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(rows, 2, bucket_rows)).collect()}
        assert {k: found.get(k, k) for k in expected} == expected


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [*TEXTS, base, base.upper(), base + " end", base, None]
    rows = [(k, t, "other", "x") for k, t in enumerate(texts)] + [(3, "One", "other", "x"), (None, "One", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(list(range(len(texts))), prints, 2)
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == expected[3 if r.doc_id is None else r.doc_id]
        assert r.doc_id is None or r.fingerprint == f"{prints[r.doc_id]:016x}"
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
