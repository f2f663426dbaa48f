import hashlib

import pytest

from vitrine.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def levels_up(nodes):
    """All levels from ``nodes`` to the root, and each node's siblings on the way."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    ways = []
    for at in range(len(nodes)):
        way = []
        for level in levels[:-1]:
            first = at - at % 16
            way.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
            at //= 16
        ways.append(way)
    return levels[-1][0], ways


def plain(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, leaf(r), r) for r in rows if r[1] == source), key=lambda r: r[:3])
        trees.append((own, *levels_up([r[2] for r in own])))
    root, tops = levels_up([t[1] for t in trees])
    out = []
    for (own, top, ways), last in zip(trees, tops):
        for (_, _, digest_, row), way in zip(own, ways):
            folded = leaf(changed(row))
            for left, right in way + last:
                folded = digest(left, folded, right)
            out.append((row[0], digest_, top, root, digest(*[s for pair in way + last for s in pair]), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 16, 17], [3] * 20, [70, 2, 300]])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 16)
    compare(spark, sizes)


def test_several_blocks_of_the_real_size(spark):
    compare(spark, [4097, 5000, 256])


def compare(spark, sizes):
    rows = [(1000 * s + i * 7 % n, None if s == 1 else f"quelle ä{s}", None if i % 5 == 0 else "Ab ß" * (i % 4), "x", "x") for s, n in enumerate(sizes) for i in range(n)]
    rows = list({r[:2]: r for r in rows}.values())
    changed = lambda r: (r[0], r[1], r[2].lower() if r[2] is not None and r[0] % 3 == 0 else r[2])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    now = spark.createDataFrame([(*changed(r), "x", "x") for r in rows], SCHEMA)
    manifest = merkle.write_manifest(docs, merkle.new_run_dir(spark, "test"), COLUMNS)
    got = merkle.verify(manifest, now, COLUMNS).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(rows, changed)))


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (2, None, None), (3, "", ""), (4, "a", "gone")]
    docs = spark.createDataFrame([(*r, "t", "p") for r in rows], SCHEMA)
    manifest = merkle.write_manifest(docs, merkle.new_run_dir(spark, "test"), COLUMNS)
    got = merkle.verify(manifest, docs.filter("doc_id is null or doc_id < 4"), COLUMNS).collect()
    expected = [(*r[:5], None, False) if r[0] == 4 else r for r in plain(rows, lambda r: r)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    nothing = merkle.write_manifest(docs.limit(0), merkle.new_run_dir(spark, "test"), COLUMNS)
    assert merkle.verify(nothing, docs, COLUMNS).count() == 0
