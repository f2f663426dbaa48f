"""Jobs over the bronze table, compared with plain-Python computations on the test tables."""

import re
import statistics
from decimal import Decimal

import pytest

from tests.brute import table_rows
from vitrine.plans import bronze
from vitrine.schemas import BRONZE_COLUMNS, RECORD_FIELDS


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def frozen(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (row[c] for c in BRONZE_COLUMNS))


def test_current_listings_and_duplicates(spark, data_dir):
    rows = table_rows(data_dir, "bronze_listings")
    want = {frozen(r) for r in rows}
    got = bronze.current_listings(spark, data_dir).collect()
    assert len(got) == len(want)
    counts = {}
    for r in rows:
        if r["cod_anuncio"] is not None:
            counts.setdefault(r["cod_anuncio"], []).append(frozen(r))
    want_dup = {k: (len(v), len(set(v))) for k, v in counts.items() if len(v) > 1}
    got_dup = {r.cod_anuncio: (r.n_rows, r.n_distinct_rows) for r in bronze.duplicate_key_report(spark, data_dir).collect()}
    assert got_dup == want_dup


MONEY = re.compile(r"^R\$\s*([0-9]{1,3}(?:\.[0-9]{3})*)(?:,([0-9]{1,2}))?$")


def money(text):
    if text is None:
        return None
    m = MONEY.match(text.strip())
    if not m:
        return None
    return Decimal(m.group(1).replace(".", "") + "." + (m.group(2) or "0").ljust(2, "0"))


def test_parse_money(spark, data_dir):
    want = sorted((str(r["cod_anuncio"]), str(money(r["aluguel"])), str(money(r["condominio"])), str(money(r["iptu"]))) for r in table_rows(data_dir, "bronze_listings"))
    got = sorted((str(r.cod_anuncio), str(r.rent), str(r.condo_fee), str(r.property_tax)) for r in bronze.parse_money(spark, data_dir).collect())
    assert got == want


def chosen(data_dir):
    best = {}
    for r in table_rows(data_dir, "bronze_listings"):
        key = r["cod_anuncio"]
        if not key:
            continue
        rank = (r["ingestion_time"], tuple((r[f] is not None, r[f] or "") for f in RECORD_FIELDS))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def neighbourhood(row):
    addr = row["array_endereco"]
    if not addr or len(addr) < 2:
        return None
    return addr[1].split(",", 1)[0].strip()


def test_silver_picks_latest_row(spark, data_dir):
    want = chosen(data_dir)
    got = {r.cod_anuncio: r for r in bronze.silver_listings(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key].rent == money(row["aluguel"])
        assert got[key].bairro == neighbourhood(row)
        titulo = row["titulo"].strip() if row["titulo"] is not None else None
        assert got[key].titulo == (None if titulo == "N/A" else titulo)


def test_rent_by_area(spark, data_dir):
    groups = {}
    for row in chosen(data_dir).values():
        groups.setdefault(neighbourhood(row), []).append(money(row["aluguel"]))
    got = {r.bairro: r for r in bronze.rent_by_area(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for b, rents in groups.items():
        vals = [float(v) for v in rents if v is not None]
        r = got[b]
        assert (r.n_listings, r.n_with_rent) == (len(rents), len(vals))
        if vals:
            assert r.median_rent == pytest.approx(statistics.median(vals))
            assert r.avg_rent == pytest.approx(sum(vals) / len(vals))
            assert float(r.min_rent) == min(vals) and float(r.max_rent) == max(vals)
        else:
            assert r.median_rent is None and r.min_rent is None


def test_approx_median_rent_within_bounds(spark, data_dir):
    exact = {r.bairro: r.median_rent for r in bronze.rent_by_area(spark, data_dir).collect() if r.n_with_rent}
    for r in bronze.approx_median_rent(spark, data_dir).collect():
        assert abs(r.approx_median_rent - exact[r.bairro]) <= 0.05 * abs(exact[r.bairro])
        if r.n_with_rent < 100:
            assert r.approx_median_rent == pytest.approx(exact[r.bairro])


def test_price_band_counts_cover_every_listing(spark, data_dir):
    total = sum(r.n_listings for r in bronze.price_band_counts(spark, data_dir).collect())
    assert total == len(chosen(data_dir))
    for r in bronze.price_band_counts(spark, data_dir).collect():
        assert r.band_start is None or r.band_start % 500 == 0
