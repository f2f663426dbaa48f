"""Listings over many crawls: small made-up cases with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from vitrine.operators import presence as P
from vitrine.operators.gold import market_figures
from vitrine.operators.rents import rent_index
from vitrine.plans.market import retire_vanished
from vitrine.session import new_run_dir, new_table_name
from vitrine.sources.tables import create_bucketed_table
from vitrine.streaming.raw import capture_growing, exact_names, field_report

START = dt.datetime(2025, 1, 10, 12)


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture
def crawls(spark):
    rows = [(10, 1, day(0), True), (11, 1, day(1), True), (12, 1, day(2), True), (13, 1, day(3), True), (20, 2, day(1.5), True), (14, 1, day(9), True)]
    return spark.createDataFrame(rows, "crawl_id long, search_id long, started_at timestamp, pages_kept boolean")


@pytest.fixture
def found(spark, crawls):
    """a: in the first crawl only; b: missed once; c: new; d: last seen by another search."""
    seen = [("a", 10), ("b", 10), ("b", 11), ("b", 12), ("c", 13), ("d", 10), ("d", 20)]
    links = spark.createDataFrame([(c, 1, 0, f"https://site.example/casa-{i}") for i, c in seen], "crawl_id long, page_no int, pos int, link string")
    none = spark.createDataFrame([], "crawl_id long, cod_anuncio string")
    return P.presence(P.listings_seen(crawls, none, links))


def test_presence(found):
    assert {r.cod_anuncio: (r.first_seen_at, r.last_seen_at, r.vanished_at) for r in found.collect()} == {
        "a": (day(0), day(0), day(2)),
        "b": (day(0), day(2), None),
        "c": (day(3), day(3), None),
        "d": (day(0), day(1.5), day(3)),
    }


def test_retired_rows_move_once(spark, found):
    rows = [("a", 1), ("a", 1), ("b", 1), (None, 1), ("z", 1)]
    bronze = spark.createDataFrame([(i, day(n)) for i, n in rows], "cod_anuncio string, ingestion_time timestamp")
    work, table, archive = new_run_dir(spark, "test"), new_table_name("bronze"), new_table_name("archive")
    create_bucketed_table(bronze, table, f"{work}/t", "cod_anuncio", 4)
    create_bucketed_table(bronze.limit(0), archive, f"{work}/a", "cod_anuncio", 4)
    for statuses in ({"a": "vanished", "b": "listed", "z": "unseen"}, {"b": "listed", "z": "unseen"}):
        report = retire_vanished(spark, table, f"{work}/t", archive, found)
        assert {r.cod_anuncio: r.status for r in report.collect()} == statuses
        assert sorted(str(r.cod_anuncio) for r in spark.table(table).collect()) == ["None", "b", "z"]
        assert [r.cod_anuncio for r in spark.table(archive).collect()] == ["a", "a"]


def test_crawl_freshness(spark, crawls):
    links = [(10, "x-1"), (10, "x-1"), (10, "x-2"), (11, "x-2"), (11, "x-3"), (20, "x-1")]
    links = spark.createDataFrame([(c, 1, 0, u) for c, u in links], "crawl_id long, page_no int, pos int, link string")
    got = {r.crawl_id: (r.hours_since_previous, r.n_listings, r.n_new, r.new_share) for r in P.crawl_freshness(crawls, links).collect()}
    assert got == {10: (None, 2, 2, 1.0), 11: (24.0, 2, 1, 0.5), 12: (24.0, 0, 0, None), 13: (24.0, 0, 0, None), 14: (144.0, 0, 0, None), 20: (None, 1, 1, 1.0)}


def test_time_on_market(spark):
    rows = [("a", day(0), day(0), day(2)), ("b", day(0), day(2), None), ("c", day(0), day(2.5), day(9)), ("", day(0), day(7), None)]
    found = spark.createDataFrame(rows, "cod_anuncio string, first_seen_at timestamp, last_seen_at timestamp, vanished_at timestamp")
    bairros = spark.createDataFrame([("a", "Centro"), ("b", "Centro"), ("c", "Centro")], "cod_anuncio string, bairro string")
    got = sorted(tuple(r) for r in P.time_on_market(found, bairros).collect())
    assert [r[:4] for r in got] == [("Centro", 0, 3, 1), ("Centro", 2, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([2 / 3, 1 / 3])


def test_rent_index_compares_listings_with_themselves(spark):
    def record(listing, month, rent, bairro="Centro"):
        return (listing, (dt.datetime(2025, month, 15, 12), month), rent and Decimal(rent), bairro)

    rows = [record("x", 1, 1000), record("x", 2, 1100, None), record("y", 1, 2000), record("y", 2, 2000), record("y", 4, 3000), record("new", 2, 9000), record("x", 3, None)]
    records = spark.createDataFrame(rows, "cod_anuncio string, at struct<started_at: timestamp, crawl_id: long>, rent decimal(12,2), bairro string")
    got = sorted((r.month.month, r.n_pairs, r.change, r.rent_index) for r in rent_index(records).collect())
    up = 1.1**0.5
    assert [g[:2] for g in got] == [(1, 0), (2, 2), (3, 0), (4, 0)]
    assert [g[2] for g in got] == [None, pytest.approx(up), None, None]
    assert [g[3] for g in got] == pytest.approx([100, 100 * up, 100 * up, 100 * up])


def test_market_figures_levels(spark):
    silver = spark.createDataFrame([("Centro", "Casa", 100, 10), ("Centro", None, 300, 0), (None, "Casa", None, 10)], "bairro string, kind string, rent int, area_m2 int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in market_figures(silver).collect()}
    assert got[("all", None, None)] == (3, 2, 200.0, 10.0)
    assert got[("bairro", None, None)] == (1, 0, None, None)
    assert got[("kind", None, "Casa")] == (2, 1, 100.0, 10.0)
    assert got[("bairro_kind", "Centro", None)] == (1, 1, 300.0, None)
    assert len(got) == 1 + 2 + 2 + 3


def test_new_keys_become_columns(spark, tmp_path):
    table, root = new_table_name("raw"), tmp_path / "in"
    root.mkdir()
    job = (str(root), table, str(tmp_path / "table"), str(tmp_path / "schema"), str(tmp_path / "checkpoint"))
    (root / "1.jsonl").write_text(json.dumps({"id": "1", "x": [1]}) + "\nnot a record\n")
    capture_growing(spark, *job)
    (root / "2.jsonl").write_text(json.dumps({"id": "2", "ID": "other", "late": None}) + "\n")
    capture_growing(spark, *job)
    capture_growing(spark, *job)
    got = [tuple(r) for r in field_report(spark, table, job[3]).collect()]
    assert got == [("id", "1.jsonl", 2), ("x", "1.jsonl", 1), ("ID", "2.jsonl", 1), ("late", "2.jsonl", 0)]
    with exact_names(spark):
        rows = [(r["_corrupt_line"], r["id"], r["ID"], r["x"]) for r in spark.table(table).collect()]
    assert sorted(rows, key=str) == [("not a record", None, None, None), (None, "1", None, "[1]"), (None, "2", "other", None)]
