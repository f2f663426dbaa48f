"""Free-text search against scores computed listing by listing."""

import math
import re
import unicodedata

import pytest

from vitrine.operators.search import plain_words, search, write_word_index
from vitrine.plans import bronze
from vitrine.session import new_run_dir


def words(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M")).lower()
    return re.findall(r"[^\W_]+", bare)


def test_plain_words(spark):
    texts = ["São João: 3 quartos!", "", None, "a_b-c", "ÇÃO İstanbul", "日本 ٣"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(plain_words(frame.t)).collect()] == [["sao", "joao", "3", "quartos"], [], [], ["a", "b", "c"], ["cao", "istanbul"], ["日本", "٣"]]


@pytest.mark.parametrize("table", ["odd", "sf0.1"])
def test_equals_brute_force(spark, data_root, table):
    where = f"{data_root}/{table}"
    texts = {r.cod_anuncio: words(f"{r.titulo or ''} {r.descricao or ''}") for r in bronze.silver_listings(spark, where).collect()}
    texts = {k: w for k, w in texts.items() if w}
    mean = sum(map(len, texts.values())) / len(texts)
    expected = []
    for asked in bronze.EXAMPLE_SEARCHES:
        scores = {}
        for word in set(words(asked)):
            n = sum(word in w for w in texts.values())
            for k, own in texts.items():
                f = own.count(word)
                if f:
                    scores[k] = scores.get(k, 0) + math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
        best = sorted((-round(s, 6), k) for k, s in scores.items())[:20]
        expected += [(asked, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    got = sorted(tuple(r) for r in bronze.description_search(spark, where).collect())
    assert expected
    assert [r[:3] for r in got] == [r[:3] for r in sorted(expected)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(expected)], abs=2e-6)


def test_a_stored_index_answers_further_searches(spark):
    index = new_run_dir(spark, "test")
    listings = spark.createDataFrame([("b", "casa azul"), ("a", "casa azul"), ("c", "casa casa verde"), ("d", None), ("e", "!")], "id string, text string")
    write_word_index(listings, index, "id", listings.text)
    assert [(r.rank, r.id) for r in search(spark, index, ["AZUL azul"]).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    assert [r.id for r in search(spark, index, ["verde", "none"], limit=1).collect()] == ["c"]
    assert search(spark, index, ["", "?"]).count() == 0
    empty = new_run_dir(spark, "test")
    write_word_index(listings.limit(0), empty, "id", listings.text)
    assert search(spark, empty, ["casa"]).count() == 0
