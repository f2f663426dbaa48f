import pytest
from pyspark.sql import functions as F

from vitrine.llm import jobs, sharding
from vitrine.session import new_run_dir

SCHEMA = "doc_id long, text string, kind long, shard string, row string"


def split(spark, rows, shards, **options):
    docs = spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA).repartition(3)
    found = sharding.shard(docs, new_run_dir(spark, "test"), shards, **options)
    assert found.columns == ["doc_id", "text", "kind", "row", "slot", "shard"]
    got = [tuple(r) for r in found.collect()]
    assert sorted(map(repr, (r[:3] for r in got))) == sorted(map(repr, rows))
    by_shard = {s: [r for r in got if r[5] == s] for s in range(shards)}
    for members in by_shard.values():
        assert sorted(r[4] for r in members) == list(range(len(members)))
    return by_shard


def size(rows):
    return sum(len((r[1] or "").encode()) + sharding.ROW_BYTES for r in rows)


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_near_equal_bytes_in_ranges_of_the_widest_dimension(spark, shards):
    rows = [(i, "ä" * (i * 37 % 90), i * i) for i in range(900)]
    found = split(spark, rows, shards, dimensions={"kind": F.col("kind")})
    sizes = [size(r) for r in found.values()]
    assert max(sizes) - min(sizes) <= 2 * (180 + sharding.ROW_BYTES)
    ranges = sorted((min(r[2] for r in members), max(r[2] for r in members)) for members in found.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_each_node_is_cut_where_its_documents_differ_most(spark):
    # Two far clusters of one dimension, each spread over the other: first the clusters part, then each is cut.
    rows = [(i, f"{i % 2}", i) for i in range(400)]
    dims = {"cluster": F.col("text").cast("long") * 100, "kind": F.col("kind") * F.lit(0.5)}
    found = split(spark, rows, 4, dimensions=dims)
    assert {tuple(sorted({r[1] for r in members})) for members in found.values()} == {("0",), ("1",)}
    assert all(max(r[2] for r in members) - min(r[2] for r in members) <= 200 for members in found.values())


def test_copies_stay_together_unless_they_fill_a_shard(spark):
    few = [(i, f"text number {i // 3:03}", 0) for i in range(900)]
    found = split(spark, few, 3)
    homes = {}
    for shard, members in found.items():
        for row in members:
            homes.setdefault(row[1], set()).add(shard)
    assert all(len(h) == 1 for h in homes.values())
    many = [(i, "one text for a third of all", 0) if i % 3 == 0 else (i, f"other text, number {i:08}", 0) for i in range(3000)]
    sizes = [size(r) for r in split(spark, many, 8).values()]
    assert max(sizes) < 1.03 * min(sizes)


def test_parts_of_a_shard_are_numbered_on(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 500)
    split(spark, [(i, "x" * (i % 50), i) for i in range(500)], 3)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", 1), (2, "long " * 5000, 2), (3, "a", 3), (3, "b", 3)]
    dims = {"kind": F.col("kind"), "nan": F.lit(float("nan")), "text": sharding.text_place(F.col("text"))}
    assert sum(map(len, split(spark, rows, 4, dimensions=dims).values())) == len(rows)
    split(spark, [], 3)


def test_texts_sort_by_their_first_bytes(spark):
    texts = ["", "a", "aa", "b", "de", "en", "english", "é", "日本"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("place", sharding.text_place(F.col("t")))
    assert [r.t for r in frame.orderBy("place").collect()] == texts


def test_documents_by_language_and_length(spark, sf01):
    found = jobs.shard_documents(spark, sf01)
    rows = found.groupBy("shard").agg(F.sum("size"), F.count(F.lit(1)), F.max("slot")).collect()
    assert sorted(r[0] for r in rows) == list(range(24))
    assert all(r[2] == r[3] + 1 for r in rows)
    assert max(r[1] for r in rows) < 1.2 * min(r[1] for r in rows)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    own = docs.select("doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    assert found.select(own.columns).exceptAll(own).count() == 0
    assert found.count() == docs.count()
