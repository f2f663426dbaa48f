from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import jobs


def test_stages_keep_their_promises(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found, kept = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, sf001).toPandas())
        found[name] = kept
        assert {r.doc_id for r in kept.select("doc_id").collect()} <= {r.doc_id for r in before.select("doc_id").collect()}
        if name != "mixing":
            assert kept.columns == docs.columns
    assert found["language"].count() == docs.count()
    assert found["personal_data"].count() == found["benchmark_leaks"].count()
    assert found["benchmark_leaks"].count() < found["near_duplicates"].count() < docs.count()
    assert found["personal_data"].filter("text like '%@%.example%'").count() == 0
    assert found["mixing"].filter("copies < 1 or rate < 0").count() == 0


def test_run(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_jobs_return_a_row_per_input_row(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").count()
    for job in (jobs.identify_languages, jobs.score_toxicity, jobs.score_texts, jobs.find_personal_data, jobs.near_duplicate_documents, jobs.mix_sources):
        assert job(spark, odd).count() == rows
    pages = spark.read.parquet(f"{odd}/pages.parquet").count()
    assert jobs.judge_urls(spark, odd).count() == jobs.archive_pages(spark, odd).count() == pages
    assert jobs.search_vectors(spark, odd).count() > 0 and jobs.find_benchmark_leaks(spark, odd).count() > 0


COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, spans string, copies string, id long, key string"


def _odd_documents(spark):
    # Made-up texts: two languages of invented words, a text in a script of its own, made-up addresses.
    north = "kalmo tirven kalmo suvrit onkel tirven hask suvrit kalmo onkel vastrim hask"
    south = "aeroi luamea oilau meaaro luamea ioaea oilau aeroi meaaro uaiole luamea ioaea"
    rows = [(k, f"{north} {'hask ' * k}", "north") for k in range(1, 9)] + [(k, f"{south} {'ioaea ' * k}", "south") for k in range(11, 19)]
    rows += [(20, "ѫѭѯѱѳѵ ѧѩѫѭ ѯѱѳѵѷ " * 6, None), (21, None, None), (22, "", "north"), (23, "12 34 !", None), (24, "hask", None)]
    rows += [(None, f"{north} write to asti@mail.example today", "north"), (None, None, None)]
    rows += [(30, f"{south} reach me at oli@mail.example", "south")] * 2 + [(30, f"{south} or not", "south")]
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), "s", "c", 1, "k") for i, t, lang in rows], COLUMNS)


def test_languages_of_odd_documents(spark, sf001):
    docs = _odd_documents(spark)
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len([i for i in ids if i < 0]) == 1 and ids.count(30) == 3
    assert {i for i in ids if i >= 0} == {*range(1, 9), *range(11, 19), 24, 30}
    unnamed = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), sf001)
    assert {r.doc_id for r in unnamed.collect()} == {*ids, 20}


def test_near_duplicates_of_odd_documents(spark, sf001):
    docs = _odd_documents(spark)
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()]
    assert len(kept) == len(set(kept)) and {20, 23, 24} <= set(kept)
    # Of the texts without words, the one whose missing id became negative is the smallest.
    assert not {21, 22} & set(kept) and sum(i < 0 for i in kept) == 2


def test_leaks_in_odd_documents(spark, sf001):
    docs = _odd_documents(spark)
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").filter("text is not null").orderBy(F.length("text").desc()).first().text
    leaky = spark.createDataFrame([(30, item, None, None, None, None, None, None, None), (None, item, None, None, None, None, None, None, None)], COLUMNS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(leaky), sf001)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert kept.filter("doc_id = 30").count() == 0 and kept.filter("doc_id < 0").count() == 2


def test_masks_in_odd_documents(spark, sf001):
    docs = _odd_documents(spark)
    got = corpus_pipeline.mask_personal_data(spark, docs, sf001)
    assert got.columns == docs.columns
    rows = got.collect()
    assert len(rows) == docs.count() and sum("[email]" in (r.text or "") for r in rows) == 3
    assert not any("@" in (r.text or "") for r in rows) and all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert sorted(r.text[-6:] for r in rows if r.doc_id == 30) == ["[email]"[-6:]] * 2 + ["or not"]


def test_mix_of_odd_documents(spark, tmp_path):
    docs = _odd_documents(spark)
    for labels in ([], [(1, 1, 0), (2, 1, 0), (11, 0, 0), (12, 0, 0), (None, 1, 1), (3, None, None)]):
        folder = tmp_path / str(len(labels))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        got = corpus_pipeline.mix_to_weights(spark, docs, str(folder))
        assert got.columns == [c for c in docs.columns if c != "copies"] + ["rate", "copies"]
        rows = got.collect()
        assert all(r.copies > 0 and r.rate >= 0 for r in rows) and sum(r.doc_id == 30 for r in rows) in (0, 3)
        assert labels or len(rows) == docs.count()


def test_empty_table_stays_empty(spark, sf001):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _odd_documents(spark).limit(0), sf001).count() == 0
