"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before kept and works on all of them. What a stage
returns is written to the shared folder and read again, so a lost executor costs no more than the
stage it worked on.

Odd rows mean the same to every stage. A document without an id gets a negative one from the hash of its
text. Rows that share an id are one document: they stay or go together, until the near-duplicate stage
keeps one of them. Null and empty texts hold nothing to find. Columns beyond those of the documents table
are handed on, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, jobs, language, personal_data, simhash
from vitrine.session import new_run_dir, written

# Cosines of texts in unknown scripts stay below 0.07; those of known languages lie above 0.11 from this length on.
LEAST_COSINE = 0.08
LEAST_LETTERS = 64


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _with_ids(docs: DataFrame) -> DataFrame:
    own = -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told.

    These are texts without letters, and texts of ``LEAST_LETTERS`` or more that are as far from every known
    language as chance, such as those in a script of their own. If no document names its language, there is
    nothing to compare with and all texts with letters stay.
    """
    docs = _with_ids(docs)
    profiles = language.learn_profiles(docs, "doc_id", "text", "lang")
    if not profiles.names:
        return language.keep_identified(docs, docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), "any").otherwise(language.UNKNOWN).alias("lang_pred"), F.lit(1.0).alias("score")))
    found = language.identify(docs, profiles)
    short = docs.filter(F.length("text") < LEAST_LETTERS).select("doc_id", F.lit(True).alias("short")).distinct()
    return language.keep_identified(docs, found.join(short, "doc_id", "left").withColumn("score", F.when(F.col("short"), 1.0).otherwise(F.col("score"))), least=LEAST_COSINE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it.

    Texts without words are copies of each other.
    """
    docs = _with_ids(docs)
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=2)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; items of one to three words are common phrases and drop none."""
    docs = _with_ids(docs)
    leaks = decontamination.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return decontamination.without_leaks(docs, leaks.filter(F.col("words") >= decontamination.SEED_WORDS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text.

    Every row is masked by what its own text holds, also where rows share an id.
    """
    docs = _with_ids(docs)
    key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    spans = personal_data.find(docs.select(key, "text"), "key").filter(F.size("spans") > 0).dropDuplicates(["key"])
    # The row travels as one column, so that none of its names can clash.
    rows = docs.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(spans, "key", "left")
    text = personal_data.masked(F.col("doc.text"), F.col("spans"))
    changed = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("spans").isNull(), F.col("doc")).otherwise(changed).alias("doc")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``rate`` and ``copies`` for the training mix and drop documents that do not enter it.

    A document that is more likely good than not stays once at least: with few labels the classifier is
    too vague to meet the targets otherwise than by leaving out most good documents. Rows that share an id
    take the highest rate among them. Columns already named ``rate`` or ``copies`` are replaced.
    """
    docs = _with_ids(docs).drop("rate", "copies")
    mixed = jobs.mix_documents(docs, _table(spark, data_dir, "labels"))
    good = F.coalesce(F.try_element_at("membership", F.lit("good")), F.lit(0.0)) >= 0.5
    copies = F.when(good, F.greatest("copies", F.lit(1))).otherwise(F.col("copies"))
    mixed = mixed.groupBy("doc_id").agg(F.max("rate").alias("rate"), F.max(copies).alias("copies"))
    return docs.join(mixed.filter("copies > 0"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    work = new_run_dir(spark, "corpus")
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"{work}/{name}")
    return docs
