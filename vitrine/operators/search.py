"""Free-text search over listings: a stored word index and BM25 scores.

The index holds one row per word and listing, sorted by word, so a search reads only the row groups
that hold its words. Case and accents don't count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How quickly further occurrences of a word stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def _decomposed(text: Column) -> Column:
    """Letters and their accents as characters of their own; Spark has no function for it."""

    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.pandas_udf(decompose, "string")(text)


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in order, in lower case and without accents; none for null."""
    bare = F.lower(F.regexp_replace(_decomposed(F.coalesce(text, F.lit(""))), r"\p{M}+", ""))
    return F.regexp_extract_all(bare, F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def write_word_index(listings: DataFrame, location: str, id_col: str, text: Column) -> None:
    """Index the words of ``text`` below ``location``: ``words`` (word, id, occurrences, text length) and ``totals``.

    Rows without words are left out.
    """
    words = listings.select(F.col(id_col).alias("id"), plain_words(text).alias("words")).select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = words.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("n"))
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{location}/words")
    stored = listings.sparkSession.read.parquet(f"{location}/words")
    # A listing's occurrences add up to its length.
    stored.agg(F.countDistinct("id").alias("listings"), F.sum("n").alias("words")).coalesce(1).write.parquet(f"{location}/totals")


def search(spark: SparkSession, location: str, texts: list[str], limit: int = 20) -> DataFrame:
    """``search_text, rank, id, score``: the ``limit`` best listings of the index for each text.

    A score sums over the text's distinct words, so rare words count more than common ones. Ties go to the
    smaller id. Texts without a known word have no rows.
    """
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
    asked = asked.select("search_text", F.explode(F.array_distinct(plain_words(F.col("search_text")))).alias("word"))
    wanted = asked.collect()  # the words of the searches
    asked = spark.createDataFrame(wanted, "search_text string, word string")
    found = spark.read.parquet(f"{location}/words").filter(F.col("word").isin(sorted({r.word for r in wanted})))
    listings, words = spark.read.parquet(f"{location}/totals").first()
    n, total = F.col("holders"), F.lit(listings)
    rarity = F.log1p((total - n + 0.5) / (n + 0.5))
    relative = F.col("length") / F.lit((words or 0) / max(1, listings))
    weight = F.col("n") * (SATURATION + 1) / (F.col("n") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    scored = asked.join(holders, "word").join(found, "word").groupBy("search_text", "id").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    best = Window.partitionBy("search_text").orderBy(F.desc("score"), "id")
    ranked = scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
    return ranked.select("search_text", "rank", "id", "score")
