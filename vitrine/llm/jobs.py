"""The corpus operators applied to a folder of tables: functions ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language, language_model, mixing, personal_data, sharding, simhash, toxicity, url_templates, vector_search, warc
from vitrine.session import new_run_dir

Rule = url_templates.Rule
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]

# Shares of the words of a training mix, by what the labels say of a document.
MIX_WEIGHTS = {"good": 0.92, "poor": 0.06, "toxic": 0.02}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: fixed by its id, so every run holds out the same documents."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the url of every page, by rule or by path template."""
    return url_templates.judge(_table(spark, data_dir, "pages"), URL_RULES, "page_id", "url")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in steps of 1/64."""
    vectors = vector_search.quantized(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    found = vector_search.top_products(vectors.filter("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads and list what the archives hold."""
    location = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), location, "page_id", "url", "html")
    found = warc.resolve_revisits(warc.read_archives(spark, location, payloads=False))
    return found.select(F.col("source_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.filter(_fold(3) != 1), "doc_id", "text", "lang")
    found = language.identify(docs, profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    texts, labels = toxicity.training_sample(docs.filter(_fold(5) != 0), _table(spark, data_dir, "labels"), "doc_id", "text", "toxic")
    found = toxicity.score(docs, toxicity.fit(texts, labels))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and a digest of the known forms."""
    found = personal_data.find(_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < 4)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(4)]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, personal_data.KINDS, strict=False)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(known), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rate and copies of every document for a mix with ``MIX_WEIGHTS``.

    Domains without a labelled document take no part; without any labels every document stays once.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    texts, domains, shares = mixing.labelled_sample(docs, labels.select("doc_id", domain.alias("domain")), "doc_id", "text", "domain")
    if not texts:
        none = F.lit(None).cast("map<string,double>").alias("membership")
        return docs.select("doc_id", none, F.lit(1.0).alias("rate"), F.lit(1).cast("long").alias("copies"))
    return mixing.mix(docs, mixing.learn(texts, domains, shares), {d: w for d, w in MIX_WEIGHTS.items() if d in shares})


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document enters a mix of good, poor and toxic texts."""
    return mix_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the four fifths that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language_model.score(docs, docs.filter(_fold(5) != 1))
    return found.withColumn("held_out", _fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards of near equal bytes, alike in language and length, and list what these hold."""
    length = F.log1p(F.octet_length("text"))
    alike = {"lang": sharding.text_place(F.col("lang")), "length": length}
    found = sharding.shard(_table(spark, data_dir, "documents"), new_run_dir(spark, "shards"), 24, dimensions=alike)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return found.select(
        "doc_id",
        (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
