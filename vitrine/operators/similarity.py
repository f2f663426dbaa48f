"""Near-duplicate descriptions (MinHash LSH) and repost groups (connected components).

Both avoid comparing all pairs. Near duplicates: listings with the same shingle set are collapsed
to one text first; each distinct text gets a MinHash signature computed row-locally; texts whose
signatures agree on a whole band become candidates; candidates are kept only when their exact
Jaccard similarity reaches the threshold. Repost groups: listings and the attribute values they
carry form a graph whose connected components are the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.session import new_run_dir, written

SHINGLE_WORDS = 3
# 10 bands of 4 rows: a pair at Jaccard 0.8 becomes a candidate with probability ~0.995.
BANDS = 10
ROWS_PER_BAND = 4
NEAR_DUPLICATE_THRESHOLD = 0.8
# Attribute values join the graph as nodes that sort after every listing id.
AFTER_IDS = chr(0x10FFFF)


def words(text: Column) -> Column:
    """Lower-cased words of a text, split on any whitespace."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def shingle_hashes(word_list: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct, sorted 64-bit hashes of the ``size``-word shingles of a word array column.

    ``word_list`` must be a column (not an expression) so that it is not recomputed per shingle.
    """
    starts = F.sequence(F.lit(0), F.size(word_list) - size)
    shingles = F.when(
        F.size(word_list) >= size,
        F.transform(starts, lambda i: F.array_join(F.slice(word_list, i + 1, size), " ")),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))))


def band_buckets(texts: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``text_id, band, bucket`` for every text: MinHash values grouped into bands, each hashed.

    The ``bands * rows`` MinHash values are plain grouped minima over the exploded shingle hashes
    (the i-th uses the hash of (shingle, i)), so they run in generated code with map-side partial
    aggregation.
    """
    n = bands * rows
    exploded = texts.select("text_id", F.explode("set").alias("h"))
    mins = exploded.groupBy("text_id").agg(*[F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"m{i}") for i in range(n)])
    buckets = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)])
    return mins.select("text_id", F.posexplode(buckets).alias("band", "bucket"))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs ``id_a < id_b`` whose texts have shingle-set Jaccard similarity >= ``threshold``.

    Listings with identical shingle sets are collapsed to one text; candidates are texts sharing
    a band bucket; every candidate's exact Jaccard similarity is computed from the two sets.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "near_duplicates")
    # Filter on the word count (three or more words give a shingle) before shingling, so the
    # shingle expression is never copied into a pushed-down predicate.
    keyed = written(
        docs.filter(F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("_words"))
        .filter(F.size("_words") >= SHINGLE_WORDS)
        .select("id", shingle_hashes(F.col("_words")).alias("set")),
        f"{work}/keyed",
    ).withColumn("text_id", F.xxhash64("set"))
    texts = written(keyed.groupBy("text_id").agg(F.first("set").alias("set")), f"{work}/texts")
    banded = band_buckets(texts)
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.text_id") < F.col("b.text_id")))
        .select(F.col("a.text_id").alias("ta"), F.col("b.text_id").alias("tb"))
        .distinct()
    )
    sa = texts.select(F.col("text_id").alias("ta"), F.col("set").alias("sa"))
    sb = texts.select(F.col("text_id").alias("tb"), F.col("set").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size(F.array_union("sa", "sb"))
    similar = (
        candidates.join(sa, "ta").join(sb, "tb")
        .select("ta", "tb", (inter / union).cast("double").alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )
    ids = keyed.select("text_id", "id")
    cross_text = (
        similar.join(ids.withColumnRenamed("text_id", "ta").withColumnRenamed("id", "x"), "ta")
        .join(ids.withColumnRenamed("text_id", "tb").withColumnRenamed("id", "y"), "tb")
        .select("x", "y", "jaccard")
    )
    same_text = (
        ids.alias("p").join(ids.alias("q"), (F.col("p.text_id") == F.col("q.text_id")) & (F.col("p.id") < F.col("q.id")))
        .select(F.col("p.id").alias("x"), F.col("q.id").alias("y"), F.lit(1.0).alias("jaccard"))
    )
    pairs = cross_text.unionByName(same_text)
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    ).filter(F.col("id_a") != F.col("id_b")).dropDuplicates(["id_a", "id_b"])


def repost_groups(listings: DataFrame, id_col: str = "cod_anuncio") -> DataFrame:
    """Listings linked (transitively) by an equal description or an equal normalized street.

    One row per listing in a group of two or more: the group's smallest id and its size.
    """
    street = F.regexp_replace(F.lower(F.col("street")), r"(?U)\s+", " ")
    desc_edges = listings.filter(F.col("descricao").isNotNull()).select(
        F.col(id_col).alias("id"), F.concat(F.lit(AFTER_IDS + "d:"), F.sha2(F.col("descricao"), 256)).alias("attr")
    )
    street_edges = listings.filter(F.col("street").isNotNull()).select(
        F.col(id_col).alias("id"), F.concat(F.lit(AFTER_IDS + "s:"), street).alias("attr")
    )
    found = connected_components(desc_edges.unionByName(street_edges))
    labels = found.filter(~F.startswith("node", F.lit(AFTER_IDS))).select(F.col("node").alias("id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").filter(F.col("group_size") >= 2).select(
        F.col("id").alias(id_col), F.col("label").alias("group_id"), "group_size"
    )
