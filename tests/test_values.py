"""Typed values: money, posted instants, size attributes, kind and address parts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import values as V


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("R$ 2.500", Decimal("2500.00")),
        ("R$ 197,04", Decimal("197.04")),
        ("R$197,4", Decimal("197.40")),
        (" R$ 1.234.567,89 ", Decimal("1234567.89")),
        ("R$ 800", Decimal("800.00")),
        ("R$ 12500", None),
        ("Isento", None),
        ("A combinar", None),
        ("R$", None),
        ("R$ 2.50", None),
        ("R$ 1,234", None),
        (None, None),
    ],
)
def test_parse_money(spark, text, expected):
    assert one(spark, V.parse_money, text, "string") == expected


@pytest.mark.parametrize(
    "stamp,expected",
    [
        ("05/08 às 14:30", dt.datetime(2025, 8, 5, 17, 30)),
        ("05/08 às 14:30", dt.datetime(2025, 8, 5, 17, 30)),
        ("05/08às14:30", dt.datetime(2025, 8, 5, 17, 30)),
        ("31/02 às 10:00", None),
        ("01/01 às 24:00", None),
        ("99/99 às 99:99", None),
        ("N/A", None),
        (None, None),
    ],
)
def test_posted_instant_uses_local_year(spark, stamp, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Ingested 2025-12-31 23:30 in UTC-3 is 2026-01-01 02:30 UTC: the local year is 2025.
    df = spark.createDataFrame([(stamp, dt.datetime(2026, 1, 1, 2, 30))], "s string, t timestamp")
    got = df.select(V.posted_instant(F.col("s"), F.col("t")).alias("r")).first()["r"]
    assert got == expected


def test_attributes(spark):
    tokens = [" 38m² ", "2 quartos", "1 Quarto", "3 BANHEIROS", "1 vaga", "120 m²", "Piscina", "quartos"]
    row = spark.createDataFrame([(tokens,), (None,)], "t array<string>").select(*V.property_attributes(F.col("t"))).collect()
    assert tuple(row[0]) == (120, 2, 3, 1)
    assert tuple(row[1]) == (None, None, None, None)


@pytest.mark.parametrize(
    "title,kind",
    [
        ("Apartamento ampla com 3 quartos", "Apartamento"),
        ("CASA VENTILADA", "Casa"),
        ("Linda cobertura perto da casa", "Cobertura"),
        ("Casarão antigo", None),
        ("Alugo kitnet - Centro", "Kitnet"),
        (None, None),
    ],
)
def test_kind(spark, title, kind):
    assert one(spark, V.listing_kind, title, "string") == kind


def test_street_and_neighbourhood(spark):
    df = spark.createDataFrame([([" Rua Um, 10 ", " Centro , Serra Verde - RJ", "CEP"],), (["Rua"],), (None,)], "a array<string>")
    rows = [tuple(r) for r in df.select(V.street(F.col("a")), V.neighbourhood(F.col("a"))).collect()]
    assert rows == [("Rua Um, 10", "Centro"), ("Rua", None), (None, None)]


def test_run_name_is_colon_free_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 7, 10, 41, 28, 913885),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    name = df.select(V.run_name(F.col("t")).alias("n")).first()["n"]
    assert name == "imoveis_2025-01-07T074128.913885-0300"
    assert ":" not in name
