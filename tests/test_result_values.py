"""Results compared with plain-Python computations over the test tables, and with small cases worked out by hand."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.brute import  table_rows
from vitrine.functions.json import is_json_object
from vitrine.functions.values import run_name
from vitrine.operators import gold as G
from vitrine.operators.similarity import near_duplicate_pairs, repost_groups
from vitrine.plans import bronze, records
from vitrine.schemas import RECORD_FIELDS
from vitrine.session import new_run_dir, new_table_name
from vitrine.sources.tables import overwrite_table


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_sql_transform_takes_any_statement(spark, sf001):
    text = "SELECT cod_anuncio, '{{x}}' AS braces FROM {table} WHERE cod_anuncio IS NOT NULL"
    got = records.sql_transform(spark, sf001, text)
    assert got.columns == ["cod_anuncio", "braces"]
    assert {r.braces for r in got.collect()} == {"{x}"}


def test_table_overwrite(spark, data_dir):
    expected = Counter(tuple(r[c] for c in RECORD_FIELDS) for r in table_rows(data_dir, "bronze_listings"))
    got = bronze.table_overwrite(spark, data_dir)
    assert got.columns == RECORD_FIELDS
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_an_overwritten_table_is_read_by_name(spark):
    name, root = new_table_name("copy"), new_run_dir(spark, "test")
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "n long, old string"), name, root)
    overwrite_table(spark.createDataFrame([("x", 1.5), ("x", 1.5), (None, None)], "new string, amount double"), name, root)
    table = spark.table(name)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [("new", "string"), ("amount", "double")]
    assert Counter(tuple(r) for r in table.collect()) == {("x", 1.5): 2, (None, None): 1}
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE amount > 1").first()[0] == 2


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_ingestion_stamp_is_one_instant_in_any_session_zone(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    instant = dt.datetime(2025, 3, 9, 6, 30, tzinfo=dt.timezone.utc)
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = records.ingestion_stamp(spark, sf001, instant).selectExpr("unix_micros(ingestion_time) as at", "ingestion_local").collect()
        assert spark.conf.get("spark.sql.session.timeZone") == zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(rows) == len(table_rows(sf001, "landing_lines"))
    assert {tuple(r) for r in rows} == {(int(instant.timestamp()) * 1_000_000, dt.datetime(2025, 3, 9, 3, 30))}


def test_near_duplicates_find_nearly_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(40):  # made-up descriptions, each with copies in which a few words differ
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(60, 150))]
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(500)}"
            texts.append(" ".join(copy).title())
    texts += ["two words", "two words", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)})
    exact = {}
    for a, b in combinations([i for i, s in enumerate(sets) if s], 2):
        jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jaccard >= 0.8:
            exact[f"{a:03}", f"{b:03}"] = jaccard
    docs = spark.createDataFrame([(f"{i:03}", t) for i, t in enumerate(texts)], "id string, text string")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(docs, "id", "text").collect()}
    assert len(exact) > 200 and len(got.keys() & exact.keys()) >= 0.95 * len(exact)
    assert all(exact[pair] == pytest.approx(jaccard) for pair, jaccard in got.items())


def test_repost_groups_follow_chains(spark):
    rows = [("9", "text", "Rua A"), ("5", "text", "Rua B"), ("7", "other", " rua   b"), ("8", "other", "rua b"), ("3", None, "RUA B "), ("2", None, None), ("1", None, None), ("4", "alone", "Rua C")]
    got = {tuple(r) for r in repost_groups(spark.createDataFrame(rows, "cod_anuncio string, descricao string, street string")).collect()}
    assert got == {("5", "5", 4), ("7", "5", 4), ("8", "5", 4), ("9", "5", 4)}


def test_landed_lines_must_be_json(spark):
    lines = ['{"a": NaN}', '{"a": -Infinity}', '{"a": 1}', "{'a': 1}", '{"a": "NaN"}', '{"a": 1} x']
    frame = spark.createDataFrame([(t,) for t in lines], "line string")
    assert [r[0] for r in frame.select(is_json_object(frame.line)).collect()] == [False, False, True, False, True, False]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_run_names_hold_the_offset_of_their_instant(spark, zone):
    # New York's clocks go back at 06:00 UTC on this day and forward at 07:00 UTC on 9 March.
    before = spark.conf.get("spark.sql.session.timeZone")
    instants = ["2025-11-02T05:30:00Z", "2025-11-02T06:30:00Z", "2025-03-09T07:30:00Z"]
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        frame = spark.createDataFrame([(t,) for t in instants], "t string")
        got = [r[0] for r in frame.select(run_name(frame.t.cast("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["imoveis_2025-11-02T023000.000000-0300", "imoveis_2025-11-02T033000.000000-0300", "imoveis_2025-03-09T043000.000000-0300"]


@pytest.fixture(scope="module")
def silver(spark):
    """Made-up listings of two neighbourhoods and one without any."""
    when = dt.datetime(2025, 2, 1, 1, 0)  # still January on the site's clock
    rows = [
        ("1", "Casa A", "Casa", "Centro", "1000", 50.0, when),
        ("2", "Casa B", "Casa", "Centro", "1200", 0.0, when + dt.timedelta(days=1)),
        ("3", "Apto C", "Apartamento", " centro ", "900", 30.0, when),
        ("4", "Casa D", "Casa", "Centro", "4000", None, when),
        ("5", "Apto E", "Apartamento", None, "100", 10.0, None),
        ("6", "Apto F", "Apartamento", None, "1000", 10.0, when),
        ("7", "Apto G", "Apartamento", None, None, 10.0, when),
        ("8", "Apto H", "Apartamento", None, "1000", 10.0, when),
    ]
    rows = [(*r[:4], Decimal(r[4]) if r[4] else None, None, None, r[5], None, r[6]) for r in rows]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = "cod_anuncio string, titulo string, kind string, bairro string, rent decimal(12,2), condo_fee decimal(12,2), property_tax decimal(12,2), area_m2 double, rooms int, posted_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_rent_outliers(silver):
    got = {r.cod_anuncio: (r.bairro_median, r.ratio) for r in G.rent_outliers(silver, G.rent_by_area(silver)).collect()}
    assert got == {"4": (1200.0, pytest.approx(10 / 3)), "5": (1000.0, 0.1)}


def test_rent_per_m2(silver):
    got = {r.bairro: (r.n_listings, r.avg_rent_per_m2) for r in G.rent_per_m2_by_area(silver).collect()}
    assert got == {"Centro": (1, 20.0), " centro ": (1, 30.0), None: (3, pytest.approx(70.0))}


def test_listing_filter(silver):
    find = lambda **f: sorted(r.cod_anuncio for r in G.listing_filter(silver, **f).collect())
    assert find(bairro="CENTRO ") == ["1", "2", "3", "4"]
    assert find(bairro="Centro", kind="casa", min_rent=1000, max_rent=1200) == ["1", "2"]
    assert find(max_rent=100) == ["5"]
    assert find() == list("12345678")


def test_rent_trend_by_month_on_the_sites_clock(silver):
    got = {(r.bairro, str(r.month)): (r.n_listings, r.median_rent) for r in G.rent_trend_monthly(silver).collect()}
    assert got == {
        ("Centro", "2025-01-01"): (2, 2500.0),
        ("Centro", "2025-02-01"): (1, 1200.0),
        (" centro ", "2025-01-01"): (1, 900.0),
        (None, "2025-01-01"): (2, 1000.0),
    }


def test_feature_counts(spark):
    rows = [(["Varanda", " Varanda ", ""], ["Piscina"]), (["Varanda"], None), (None, ["Piscina", "Varanda"])]
    got = {tuple(r) for r in G.feature_counts(spark.createDataFrame(rows, "array_carac_imovel array<string>, array_carac_cond array<string>")).collect()}
    assert got == {("imovel", "Varanda", 2), ("condominio", "Piscina", 2), ("condominio", "Varanda", 1)}
