"""Listing field rules as column expressions, on the worked cases of the extractor."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions import fields as X

HP = X.PROPERTY_FEATURES_HEADING
HC = X.BUILDING_FEATURES_HEADING


def one(spark, col_expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col_expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "link,expected",
    [
        ("https://ads.example/casa-centro-101", "101"),
        ("https://ads.example/casa-101?src=feed", "101?src=feed"),
        ("https://ads.example/101", "https://ads.example/101"),
        ("https://ads.example/casa-", ""),
    ],
)
def test_listing_id(spark, link, expected):
    assert one(spark, X.listing_id, link, "string") == expected


@pytest.mark.parametrize(
    "spans,expected",
    [
        (["Aluguel", "R$ 900", "Condomínio", "Isento"], {"Aluguel": "R$ 900", "Condomínio": "R$ 900"}),
        (["R$ 700", "Aluguel"], {"Aluguel": "R$ 700"}),
        (["IPTU", "R$ 50", "Total", "R$ 950"], {"IPTU": "R$ 950"}),
        (["Aluguel", "A combinar"], {"Aluguel": None}),
        (["Aluguel", "R$ 1", "IPTU", "R$ 2", "Aluguel"], {"Aluguel": "R$ 2", "IPTU": "R$ 2"}),
        (["Aluguel ", "R$ 1"], {}),
        ([], {}),
        (None, None),
    ],
)
def test_price_pairs(spark, spans, expected):
    assert one(spark, X.price_pairs, spans, "array<string>") == expected


@pytest.mark.parametrize(
    "spans,expected",
    [(["h", "a", "b", "x", "y"], ["a", "b"]), (["h", "a", "x", "y"], ["a"]), (["h", "x", "y"], []), (["h"], []), ([], []), (None, None)],
)
def test_address_lines(spark, spans, expected):
    assert one(spark, X.address_lines, spans, "array<string>") == expected


@pytest.mark.parametrize(
    "spans,expected",
    [
        (["Casa", "", "de", "Fechar", "Fechar janela de diálogo", "fechar", "Centro"], "Casa|fechar|Centro"),
        ([" ", "a"], ""),
        ([], ""),
    ],
)
def test_page_text(spark, spans, expected):
    assert one(spark, X.page_text, spans, "array<string>") == expected


@pytest.mark.parametrize(
    "text,imovel,cond,state",
    [
        (f"{HP}|a|b|a|{HC}|c", ["", HC, "a", "b", "c"], ["", "c"], "ok"),
        (f"{HP}|a|{HP}|z|{HC}|c", ["", "a"], ["", "c"], "ok"),
        (f"{HP}|a", None, None, "N/A"),
        ("", None, None, "absent"),
    ],
)
def test_feature_sections(spark, text, imovel, cond, state):
    row = spark.createDataFrame([(text,)], "t string").select(*[c.alias(n) for c, n in zip(X.feature_sections(F.col("t")), ["i", "c", "s"])]).first()
    assert (row["i"], row["c"], row["s"]) == (imovel, cond, state)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("x|05/08 às 14:30|06/08 às 09:00", "05/08 às 14:30"),
        ("05/08 às 14:30", "05/08 às 14:30"),
        ("99/99às99:99", "99/99às99:99"),
        ("5/08 às 14:30", "N/A"),
        ("05/08|às 14:30", "N/A"),
        ("Hoje às 14:30", "N/A"),
        ("a05/08 às 14:30", "N/A"),
    ],
)
def test_posted_date(spark, text, expected):
    assert one(spark, X.posted_date, text, "string") == expected


def test_title_description(spark):
    df = spark.createDataFrame([(["Casa", "Sala"],), (["Só"],), (None,)], "s array<string>")
    t, d = X.title_description(F.col("s"))
    assert [tuple(r) for r in df.select(t, d).collect()] == [("Casa", "Sala"), ("N/A", "N/A"), ("N/A", "N/A")]


def test_fill_missing_renders_sentinels_and_json(spark):
    df = spark.createDataFrame(
        [({"Aluguel": None}, ["Rua"], ["a"], ["b"], "ok"), (None, None, None, None, "N/A"), (None, None, None, None, "absent")],
        "p map<string,string>, e array<string>, i array<string>, c array<string>, s string",
    )
    cols = X.fill_missing_text(F.col("p"), F.col("e"), F.col("i"), F.col("c"), F.col("s"))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    assert rows[0] == ('{"Aluguel":null}', '["Rua"]', '["a"]', '["b"]')
    assert rows[1] == ("N/A", "N/A", "N/A", "N/A")
    assert rows[2] == ("N/A", "N/A", None, None)
