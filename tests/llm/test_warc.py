import hashlib

from vitrine.llm import warc
from vitrine.session import new_run_dir

BIG = "é<p>" * 50


def _write(spark, rows):
    location = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), location, "page_id", "url", "html")
    return location


def test_round_trip_restores_every_payload(spark):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5 + "\r\n\r\n"
    pages = [(5, BIG), (2, BIG), (9, BIG), (1, "short"), (3, "short"), (4, None), (6, ""), (7, tricky), (8, tricky), (10, "x" * 300_000)]
    location = _write(spark, [(i, f"http://a.example/{i} x", h, "clash") for i, h in pages] + [(None, None, BIG, None)])
    got = warc.resolve_revisits(warc.read_archives(spark, location)).collect()
    assert len(got) == len(pages) + 1
    by_id = {r.source_id: r for r in got}
    first = {}
    for i, html in sorted(pages):
        body, r = (html or "").encode(), by_id[i]
        again = len(body) >= 100 and first.setdefault(body, i) != i
        assert (r.record_type, r.refers_to) == (("revisit", first[body]) if again else ("response", None))
        assert r.payload == body and r.payload_bytes == len(body) and r.payload_digest == hashlib.sha256(body).hexdigest()
        assert r.target_uri == f"http://a.example/{i}%20x"
    assert by_id[None].record_type == "response" and by_id[None].payload == BIG.encode()
    light = warc.resolve_revisits(warc.read_archives(spark, location, payloads=False))
    assert {r.source_id: r.payload_bytes for r in light.collect()} == {r.source_id: r.payload_bytes for r in got}


def test_empty_table(spark):
    assert warc.resolve_revisits(warc.read_archives(spark, _write(spark, []))).count() == 0


def test_repeated_rows_keep_their_payload(spark):
    got = warc.resolve_revisits(warc.read_archives(spark, _write(spark, [(1, "u", BIG, None)] * 2 + [(2, "u", BIG, None)]))).collect()
    assert sorted((r.source_id, r.record_type, r.refers_to) for r in got) == [(1, "response", None), (1, "response", None), (2, "revisit", 1)]
