"""What a merge into a bucketed table costs, and that it survives a stop half-way. Rows are made up."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitrine.operators.merge import COPIES_COL, all_copies, counted, upsert, upsert_counted
from vitrine.session import new_run_dir, new_table_name
from vitrine.sources.tables import BUCKET_COL, append_new, create_bucketed_table, current_rows, merge_into_bucketed, rows_near

SCHEMA = "k string, v string"


def table(spark, rows, buckets=8):
    root, name = new_run_dir(spark, "test"), new_table_name("t")
    create_bucketed_table(counted(spark.createDataFrame(rows, SCHEMA)), name, root, "k", buckets)
    return root, name


def merge(spark, root, name, source):
    merge_into_bucketed(spark, name, root, source, "k", lambda target, src: upsert_counted(target, src, "k"))


def content(spark, name):
    return sorted(map(str, all_copies(current_rows(spark, name)).collect()))


ROWS = [("hot", f"v{i % 3}") for i in range(30)] + [(f"k{i}", "old") for i in range(40)] + [(None, "old")]
DELIVERY = [("hot", "new"), ("k1", None), ("k99", "new"), (None, "new")]


def test_counted_upsert_gives_the_same_rows(spark):
    target, source = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(DELIVERY, SCHEMA)
    expected = upsert(target, source, "k")
    got = upsert_counted(counted(target), source, "k")
    assert sorted(map(str, all_copies(got).collect())) == sorted(map(str, expected.collect()))
    again = upsert_counted(got, source.filter("k is not null"), "k")
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_copies_of_a_hot_key_are_stored_once(spark):
    root, name = table(spark, ROWS)
    merge(spark, root, name, spark.createDataFrame(DELIVERY, SCHEMA))
    assert [(r.v, r[COPIES_COL]) for r in current_rows(spark, name).filter("k = 'hot'").collect()] == [("new", 30)]
    assert content(spark, name).count("Row(k='hot', v='new')") == 30


def test_copies_are_made_in_parts(spark, monkeypatch):
    monkeypatch.setattr("vitrine.operators.merge.COPIES_AT_ONCE", 4)
    rows = [("a", 1), ("b", 4), ("c", 5), ("d", 13)]
    got = [r.k for r in all_copies(spark.createDataFrame(rows, "k string, n_copies long")).collect()]
    assert sorted(got) == sorted(k for k, n in rows for _ in range(n))


def test_a_delivery_is_computed_once(spark):
    root, name = table(spark, ROWS)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting(v):
        computed.add(1)
        return v

    source = spark.createDataFrame(DELIVERY, SCHEMA).withColumn("v", counting.asNondeterministic()("v"))
    merge(spark, root, name, source)
    assert computed.value == len(DELIVERY)


def test_catalog_statements_do_not_grow_with_the_touched_buckets(spark, monkeypatch):
    root, name = table(spark, ROWS, buckets=32)
    statements, run = [], SparkSession.sql
    monkeypatch.setattr(SparkSession, "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    merge(spark, root, name, spark.createDataFrame([("k1", "new")], SCHEMA))
    for_one = len(statements)
    merge(spark, root, name, spark.createDataFrame([(f"k{i}", "newer") for i in range(200)], SCHEMA))
    assert len(statements) == 2 * for_one
    assert spark.table(name).select(BUCKET_COL).distinct().count() == 32


@pytest.mark.parametrize("stopped", [False, True])
def test_a_merge_that_stops_before_old_partitions_go_is_repeated_safely(spark, monkeypatch, stopped):
    root, name = table(spark, ROWS)
    before, source = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame([r for r in DELIVERY if r[0]], SCHEMA)
    run = SparkSession.sql

    def failing(self, text, *args, **kwargs):
        if " DROP IF EXISTS PARTITION" in text:
            raise InterruptedError
        return run(self, text, *args, **kwargs)

    if stopped:
        monkeypatch.setattr(SparkSession, "sql", failing)
        with pytest.raises(InterruptedError):
            merge(spark, root, name, source)
        monkeypatch.undo()
        spark.catalog.refreshTable(name)
    expected = sorted(map(str, upsert(before, source, "k").collect()))
    assert not stopped or content(spark, name) == expected
    merge(spark, root, name, source)
    assert content(spark, name) == expected
    assert spark.table(name).count() == current_rows(spark, name).count()


def test_appends_reach_rewritten_buckets(spark):
    root, name = table(spark, ROWS, buckets=2)
    merge(spark, root, name, spark.createDataFrame(DELIVERY, SCHEMA))
    rows = counted(spark.createDataFrame([("k2", "old"), ("fresh", "x"), ("fresh2", "x")], SCHEMA))
    for _ in range(2):
        append_new(spark, name, rows, "k", ["k"])
        assert current_rows(spark, name).filter("k like 'fresh%'").count() == 2
    assert current_rows(spark, name).filter("k = 'k2'").count() == 1
    assert rows_near(spark, name, rows.filter("k = 'fresh'"), "k").filter("k = 'fresh'").count() == 1
    merge(spark, root, name, spark.createDataFrame([("fresh", "y")], SCHEMA))
    assert [r.v for r in current_rows(spark, name).filter("k = 'fresh'").collect()] == ["y"]


def test_an_empty_delivery_changes_nothing(spark):
    root, name = table(spark, ROWS)
    merge(spark, root, name, spark.createDataFrame([], SCHEMA))
    assert content(spark, name) == sorted(map(str, spark.createDataFrame(ROWS, SCHEMA).collect()))
