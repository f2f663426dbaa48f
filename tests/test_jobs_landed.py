"""Jobs over landed lines, compared with plain-Python computations on the test tables."""

import datetime as dt

import pytest

from tests.brute import parse_line, price, str_list, table_rows
from vitrine.plans import records

DIRS = ["odd", "sf0.01"]


@pytest.fixture(params=DIRS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def lines(data_dir):
    return table_rows(data_dir, "landing_lines")


def test_json_fields(spark, data_dir):
    want = sorted(
        (r["file_name"], r["line_no"], (parse_line(r["line"]) or {}).get("cod_anuncio"), *(price(parse_line(r["line"]), k) for k in ("Aluguel", "Condomínio", "IPTU")))
        for r in lines(data_dir)
    )
    got = sorted(tuple(r) for r in records.json_fields(spark, data_dir).collect())
    assert [tuple(map(str, w)) for w in want] == [tuple(map(str, g)) for g in got]


def test_json_arrays(spark, data_dir):
    want = {}
    for r in lines(data_dir):
        rec = parse_line(r["line"]) or {}
        want[(r["file_name"], r["line_no"])] = (str_list(rec.get("endereco")), str_list(rec.get("carac_imovel")), str_list(rec.get("carac_cond")))
    got = {(r.file_name, r.line_no): (r.array_endereco, r.array_carac_imovel, r.array_carac_cond) for r in records.json_arrays(spark, data_dir).collect()}
    assert got == want


def test_dedup_by_key(spark, data_dir):
    best = {}
    for r in lines(data_dir):
        rec = parse_line(r["line"])
        key = rec.get("cod_anuncio") if rec else None
        key = key if isinstance(key, str) or key is None else str(key)
        fields = tuple(
            None if rec is None else (rec.get(f) if isinstance(rec.get(f), str) or rec.get(f) is None else "<json>")
            for f in ("titulo", "descricao", "precos", "endereco", "carac_imovel", "carac_cond", "data_anuncio")
        )
        rank = (r["modified_at"], r["file_name"], tuple((v is not None, v or "") for v in fields))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["file_name"])
    got = {r.cod_anuncio: r.file_name for r in records.dedup_records(spark, data_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def sightings(data_dir):
    crawls = {c["landing_file"]: c for c in table_rows(data_dir, "crawls") if c["landing_file"]}
    out = {}
    for r in lines(data_dir):
        rec = parse_line(r["line"])
        if rec is None or r["file_name"] not in crawls or rec.get("cod_anuncio") is None:
            continue
        c = crawls[r["file_name"]]
        key = (rec["cod_anuncio"], c["crawl_id"])
        cur = out.get(key)
        if cur is None or r["line_no"] > cur["line_no"]:
            out[key] = {"line_no": r["line_no"], "search_id": c["search_id"], "seen_at": c["finished_at"], "aluguel": price(rec, "Aluguel"), "n": (cur or {}).get("n", 0) + 1}
        else:
            cur["n"] += 1
    return out


def test_listing_sightings(spark, data_dir):
    want = {k: (v["search_id"], v["seen_at"].replace(tzinfo=None), v["aluguel"], v["n"]) for k, v in sightings(data_dir).items()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {(r.cod_anuncio, r.crawl_id): (r.search_id, r.seen_at, r.aluguel, r.n_lines) for r in records.listing_sightings(spark, data_dir).collect()}
    assert got == want


def test_listing_lifetime_and_price_changes(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    seq = {}
    for (key, crawl), v in sightings(data_dir).items():
        seq.setdefault(key, []).append((v["seen_at"].replace(tzinfo=None), crawl, v["aluguel"]))
    want_life, want_changes = {}, set()
    for key, items in seq.items():
        items.sort()
        first, last = items[0][0], items[-1][0]
        want_life[key] = (first, last, len(items), (last - first) // dt.timedelta(days=1))
        for prev, cur in zip(items, items[1:]):
            if prev[2] != cur[2]:
                want_changes.add((key, cur[1], cur[0], prev[2], cur[2]))
    got_life = {r.cod_anuncio: (r.first_seen, r.last_seen, r.n_crawls, r.days_listed) for r in records.listing_lifetime(spark, data_dir).collect()}
    assert got_life == want_life
    got_changes = {tuple(r) for r in records.price_changes(spark, data_dir).collect()}
    assert got_changes == want_changes


def test_landing_file_audit(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = {}
    for r in lines(data_dir):
        f = files.setdefault(r["file_name"], {"n": 0, "bad": 0, "keys": set(), "mtime": r["modified_at"]})
        f["n"] += 1
        rec = parse_line(r["line"])
        if rec is None:
            f["bad"] += 1
        elif rec.get("cod_anuncio") is not None:
            f["keys"].add(str(rec["cod_anuncio"]))
    got = {r.file_name: r for r in records.landing_file_audit(spark, data_dir).collect()}
    assert set(got) == set(files)
    for name, f in files.items():
        row = got[name]
        assert (row.n_lines, row.n_malformed, row.n_keys) == (f["n"], f["bad"], len(f["keys"]))
        stamp = name.split("imoveis_", 1)[1].rsplit(".jsonl", 1)[0]
        name_time = dt.datetime.fromisoformat(stamp).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert row.name_time == name_time
        assert row.old_mtime == (f["mtime"].astimezone(dt.timezone.utc).replace(tzinfo=None) < name_time - dt.timedelta(days=1))
