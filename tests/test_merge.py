"""Dedup by key, distinct rows and the keyed upsert."""


from vitrine.operators.merge import dedup_by_key, distinct_rows, newest_file_first, upsert


def test_upsert_cases(spark):
    target = spark.createDataFrame(
        [("1", "old-a"), ("1", "old-b"), ("2", "keep"), ("3", "old"), (None, "old")], "k string, v string"
    )
    source = spark.createDataFrame([("1", "new"), ("3", None), ("4", "ins"), (None, "new")], "k string, v string")
    got = sorted(upsert(target, source, "k").collect(), key=lambda r: (str(r.k), str(r.v)))
    want = sorted(
        [("1", "new"), ("1", "new"), ("2", "keep"), ("3", None), ("4", "ins"), (None, "old"), (None, "new")],
        key=lambda r: (str(r[0]), str(r[1])),
    )
    assert [tuple(r) for r in got] == want


def test_upsert_is_idempotent_for_keys(spark):
    target = spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string")
    source = spark.createDataFrame([("1", "x"), ("5", "y")], "k string, v string")
    once = upsert(target, source, "k")
    twice = upsert(once, source, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_dedup_newest_file_then_name_then_record(spark):
    cols = "cod_anuncio string, modified_at timestamp, file_name string, titulo string, descricao string, precos string, endereco string, carac_imovel string, carac_cond string, data_anuncio string"
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        ("A", t1, "f1", "old", None, None, None, None, None, None),
        ("A", t2, "f0", "new", None, None, None, None, None, None),
        ("B", t1, "f1", "x", None, None, None, None, None, None),
        ("B", t1, "f2", "y", None, None, None, None, None, None),
        ("C", t1, "f1", None, None, None, None, None, None, None),
        ("C", t1, "f1", "z", None, None, None, None, None, None),
        (None, t1, "f1", "m1", None, None, None, None, None, None),
        (None, t2, "f1", "m2", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {r.cod_anuncio: r.titulo for r in dedup_by_key(df, ["cod_anuncio"], newest_file_first()).collect()}
    assert got == {"A": "new", "B": "y", "C": "z", None: "m2"}


def test_distinct_rows_compare_arrays_in_order(spark):
    df = spark.createDataFrame([(["a", "b"], None), (["a", "b"], None), (["b", "a"], None)], "a array<string>, n string")
    assert distinct_rows(df).count() == 2
