"""Deduplication by key, distinct rows and the keyed upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.schemas import RECORD_FIELDS


def record_order(fields: list[str] = RECORD_FIELDS) -> list[Column]:
    """Descending order of the record fields in code-point order, nulls counted smallest."""
    return [F.col(f).desc_nulls_last() for f in fields]


def newest_file_first(fields: list[str] = RECORD_FIELDS) -> list[Column]:
    """Latest file modification time, then greatest file name, then greatest record tuple."""
    return [F.col("modified_at").desc_nulls_last(), F.col("file_name").desc_nulls_last(), *record_order(fields)]


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order``. Null keys form one group.

    ``row_number() == 1`` is planned as a per-partition top-1 before the shuffle, so a key holding
    a large share of rows is cut down map-side and no task receives the whole group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (nulls equal, arrays compared element by element)."""
    return df.distinct()


# How often a row stands in a table that keeps equal rows once.
COPIES_COL = "n_copies"
# So many copies of a row are made in one go; more of them are dealt to several tasks.
COPIES_AT_ONCE = 100_000


def counted(df: DataFrame) -> DataFrame:
    """``df`` with ``n_copies`` = 1, for tables that :func:`upsert_counted` merges into."""
    return df.withColumn(COPIES_COL, F.lit(1).cast("long"))


def all_copies(df: DataFrame) -> DataFrame:
    """Every row as often as its ``n_copies`` says; tables without that column as they are."""
    if COPIES_COL not in df.columns:
        return df
    before = F.explode(F.sequence(F.lit(0), F.col(COPIES_COL) - 1, F.lit(COPIES_AT_ONCE)))
    parts = df.filter(F.col(COPIES_COL) > 1).withColumn("_before", before).repartition(F.struct(*df.columns, "_before"))
    now = F.least(F.col(COPIES_COL) - F.col("_before"), F.lit(COPIES_AT_ONCE)).cast("int")
    repeated = parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), now))).drop("_copy", "_before")
    return df.filter(F.col(COPIES_COL) == 1).unionByName(repeated).drop(COPIES_COL)


def upsert_counted(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """:func:`upsert` for a target that keeps equal rows once, with ``n_copies``; ``source`` has no such column.

    All rows of a matching key become equal, so they are kept as one: a listing with a tenth of the rows
    costs one row in every later merge. Only counts per matching key are shuffled.
    """
    keys = source.select(key)
    rest = target.join(keys, key, "left_anti")
    copies = target.select(key, COPIES_COL).join(keys, key, "left_semi").groupBy(key).agg(F.sum(COPIES_COL).alias(COPIES_COL))
    rows = source.join(copies, key, "left").withColumn(COPIES_COL, F.coalesce(COPIES_COL, F.lit(1)).cast("long"))
    return rest.select(target.columns).unionByName(rows.select(target.columns))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` (at most one row per non-null key) into ``target`` by ``key``.

    * every target row whose key equals a source key becomes that source row, whole (so target
      duplicates stay, as identical copies; source nulls overwrite values);
    * source rows whose key is in no target row are inserted once;
    * the rest of the target is kept; a null key never matches, so null-key rows on either side
      are kept or inserted as they are.

    The target streams through a left join; when the delivery is small, adaptive execution
    broadcasts it and the target is not shuffled. Inserts are found against the target's distinct
    keys only.
    """
    cols = target.columns
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = target.join(src, target[key] == src[f"_s_{key}"], "left")
    replaced = joined.select(
        *[F.when(F.col("_matched"), F.col(f"_s_{c}")).otherwise(target[c]).alias(c) for c in cols]
    )
    target_keys = target.select(key).filter(F.col(key).isNotNull()).distinct()
    inserted = source.select(*cols).join(target_keys, key, "left_anti").select(*cols)
    return replaced.unionByName(inserted)
