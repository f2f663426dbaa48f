import re

from pyspark.sql import functions as F

from vitrine.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fits:
                found.append((m.start(), k, m.end()))
    return sorted(found)


# All made up for the test.
TEXTS = [
    None, "", "nothing here", "a.b+c@x-y.example.com, d@e.f@g.h i@j", "a@b.c-d_x@e.f é😀 q@w.e",
    "1.2.3.4.5.6.7.8 10.0.0.256 010.1.1.0001 300.1.1.1 1.2.3", "4003845627459628 4003 8456-2745 9628, 4003845627459629 0000000000000000000000",
    "😀 +1 (868) 555-8981 of +44.20.7946.0958. +1 2 +1234567890123456", "+1 (868) 555-8981 4003845627459628", "x" * 30000 + "@", "1 " * 4000 + "x", "7" * 30000,
    "mail a@b.c\nmail\ta@b.d " * 200,
]


def test_known_forms_match_plain_patterns(spark):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    got = rows.select("doc_id", pd.known_spans(F.coalesce("text", F.lit(""))).alias("s"))
    got = spark.createDataFrame(got.collect(), got.schema)
    for r in got.collect():
        assert sorted((s.start, s.kind, s.end) for s in r.s) == plain(TEXTS[r.doc_id]), r.doc_id


def test_unseen_identifiers_are_found_by_their_context(spark):
    rows = [(k, f"some words then contact {'u%d@x.example' % k if k % 2 else '+1 (868) 555-%04d' % k} and more") for k in range(60)]
    rows += [(100 + k, f"é then contact QX{k:04d}-{k * 7919 % 9973:04d} and more") for k in range(5)]  # an invented form
    rows += [(200 + k, f"section para{k:04d}-x of 2024-01-{k:02d}") for k in range(40)] + [(300, None), (300, None), (None, "contact a@b.c")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = pd.find(docs)
    got = {r.doc_id: r.spans for r in found.select("doc_id", pd.listed(F.col("spans")).alias("spans")).collect()}
    assert found.count() == len(rows)
    assert got[1] == "email:24:36" and got[2] == "phone:24:41" and got[300] == "" and got[None] == "email:8:13"
    assert all(got[100 + k] == "identifier:15:26" for k in range(5))
    assert all(got[200 + k] == "" for k in range(40))
    assert pd.find(docs.limit(0)).count() == 0


def test_identifiers_are_found_wherever_they_occur(spark):
    # All made up for the test.
    rows = [(k, f"some words then contact {'u%d@x.example' % k if k % 2 else '+1 (868) 555-%04d' % k} and more") for k in range(60)]
    forms = [f"QX{k:04d}-{k * 7919 % 9973:04d}" for k in range(5)]
    rows += [(100 + k, f"then contact {v} and more") for k, v in enumerate(forms)] + [(200 + k, f"as said {v.lower()}, and more") for k, v in enumerate(forms)]
    rows += [(300 + k, f"then contact zk{k} and more") for k in range(10, 15)]
    rows += [(400 + k, f"as said page {k} of part {k % 7}") for k in range(60)]
    found = pd.find(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", pd.listed(F.col("spans")).alias("spans")).collect()}
    assert all(got[100 + k] == "identifier:13:24" and got[200 + k] == "identifier:8:20" for k in range(5))
    assert all(got[300 + k] == "identifier:13:17" for k in range(10, 15))
    assert all(got[400 + k] == "" for k in range(60))


def test_masking(spark):
    text = "é a@b.c x +1 (868) 555-8981, 4003845627459628!"
    rows = spark.createDataFrame([(text, plain(text)), ("clean", []), (None, [])], "text string, spans array<struct<start:int,kind:int,end:int>>")
    got = [r[0] for r in rows.select(pd.masked(F.col("text"), F.col("spans"))).collect()]
    assert got[1:] == ["clean", None] and got[0] == "é [email] x [phone], [card]!"
