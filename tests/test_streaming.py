"""Incremental loads over landed files: successive runs of the bronze stream and the alert streams.

The landed records here are made up for the tests.
"""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from vitrine.session import allow_colons_in_local_names, new_table_name
from vitrine.streaming import alerts as A


def record(key, rent, title="t"):
    return {"cod_anuncio": key, "titulo": title, "descricao": "d", "precos": {"Aluguel": rent}, "endereco": ["Rua"], "data_anuncio": "01/01 às 10:00"}


def land(root, name, recs, age_days=0):
    path = os.path.join(root, "raw", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in recs:
            f.write((r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)) + "\n")
    when = time.time() - age_days * 86400
    os.utime(path, (when, when))


def shape(table):
    rows = table.collect()
    distinct = table.distinct().count()
    return len(rows), distinct


def test_capture_announce_and_alerts(spark):
    allow_colons_in_local_names(spark)
    work = tempfile.mkdtemp(prefix="vitrine-alerts-")
    root = f"{work}/landing"
    bronze = spark.createDataFrame(
        [("1", "R$ 1", None), ("2", None, None)], "cod_anuncio string, aluguel string, ingestion_time timestamp"
    ).withColumn("ingestion_time", F.current_timestamp())
    land(root, "a.jsonl", [record("1", "R$ 1"), record("1", "R$ 5"), record("3", "R$ 3"), '{"cod_anuncio": "9"'], age_days=2)
    captured = A.capture_landing(spark, root, f"{work}/cap", f"{work}/cp1")
    assert captured.count() == 4 and captured.filter("corrupt_record is not null").count() == 1
    announced, state, alert_table = new_table_name("announced"), new_table_name("known_rents"), new_table_name("alerts")
    new = A.announce_new_listings(spark, root, bronze, announced, f"{work}/new", f"{work}/cp2")
    alerts = A.rent_alerts(spark, root, bronze, state, alert_table, f"{work}/tables", f"{work}/cp3")
    assert {r.cod_anuncio for r in new.collect()} == {"3"}
    assert {tuple(r) for r in alerts.collect()} == {("1", "raw/a.jsonl", "R$ 1", "R$ 5")}

    land(root, "b.jsonl", [record("3", "R$ 4"), record("2", None), record("4", "R$ 1")], age_days=1)
    assert A.capture_landing(spark, root, f"{work}/cap", f"{work}/cp1").count() == 7
    new = A.announce_new_listings(spark, root, bronze, announced, f"{work}/new", f"{work}/cp2")
    alerts = A.rent_alerts(spark, root, bronze, state, alert_table, f"{work}/tables", f"{work}/cp3")
    assert sorted(r.cod_anuncio for r in new.collect()) == ["3", "4"]
    assert {tuple(r) for r in alerts.collect()} == {("1", "raw/a.jsonl", "R$ 1", "R$ 5"), ("3", "raw/b.jsonl", "R$ 3", "R$ 4")}
    # A rerun with nothing new changes nothing.
    assert A.rent_alerts(spark, root, bronze, state, alert_table, f"{work}/tables", f"{work}/cp3").count() == 2
    known = {r.cod_anuncio: r.aluguel for r in A.known_rents(spark, state).collect()}
    assert known == {"1": "R$ 5", "2": None, "3": "R$ 4", "4": "R$ 1"}


def test_replayed_rents_raise_no_new_alerts(spark):
    work = tempfile.mkdtemp(prefix="vitrine-replay-")
    state, alerts = new_table_name("known_rents"), new_table_name("alerts")
    known = spark.createDataFrame([("1", "R$ 1"), ("2", None)], "cod_anuncio string, aluguel string").withColumn("ingestion_time", F.current_timestamp())
    A.create_rent_state(known, state, f"{work}/state", 2)
    A._empty_table(spark, alerts, f"{work}/alerts", A.ALERT_SCHEMA, "cod_anuncio", 2)

    def sightings(*rows):
        found = spark.createDataFrame(rows, "cod_anuncio string, file_name string, hour int, aluguel string")
        return found.select("cod_anuncio", "file_name", F.timestamp_seconds(F.col("hour") * 3600).alias("modified_at"), "aluguel")

    first = sightings(("1", "a", 1, "R$ 5"), ("1", "b", 2, "R$ 5"), ("1", "c", 3, "R$ 6"), ("2", "a", 1, "R$ 2"), ("3", "a", 1, None), ("3", "b", 2, "R$ 3"))
    want = {("1", "a", "R$ 1", "R$ 5"), ("1", "c", "R$ 5", "R$ 6"), ("2", "a", None, "R$ 2"), ("3", "b", None, "R$ 3")}
    # A job that stops after the state is written runs the same batch again.
    for _ in range(3):
        A.apply_rents(first, "batch 0", state, alerts, work)
        assert sorted(map(str, spark.table(alerts).drop("key_bucket").collect())) == sorted(map(str, spark.createDataFrame(list(want), A.ALERT_SCHEMA).collect()))
        assert {tuple(r) for r in A.known_rents(spark, state).collect()} == {("1", "R$ 6"), ("2", "R$ 2"), ("3", "R$ 3")}
    A.apply_rents(sightings(("3", "d", 4, "R$ 4")), "batch 1", state, alerts, work)
    assert spark.table(alerts).count() == 5 and spark.table(alerts).filter("new_aluguel = 'R$ 4'").first().old_aluguel == "R$ 3"
