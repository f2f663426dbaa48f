"""Neighbours and running counts along per-key sequences, without one task per hot key.

A window partitioned by key alone sends all of a key's rows to one task; the sponsored listing is
seen in every crawl, so its sequence would grow with the whole data set. Here each key's sequence
is cut into consecutive chunks (e.g. by hour of the first ordering column). Windows run per
(key, chunk); only one summary row per chunk goes through a per-key window, to carry the value
across chunk borders. The chunk summaries are grouped on the same (key, chunk) layout as the
windows, so joining them back moves no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunks must follow the sequence order; a null chunk (null time) sorts last.
LAST_CHUNK = "9999-12-31 00:00:00"


def hour_chunks(time_col: str) -> Column:
    """Chunk of a row: the hour of ``time_col`` (null times form the last chunk)."""
    return F.coalesce(F.date_trunc("hour", F.col(time_col)), F.lit(LAST_CHUNK).cast("timestamp"))


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    chunk: Column,
    values: list[str],
    reverse: bool = False,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><v>`` (the previous row's value in ``order``; the next row's when
    ``reverse``) for each of ``values``, and ``<prefix>exists``. Ordering columns sort ascending,
    nulls last."""
    ordering = [F.col(c).desc_nulls_first() if reverse else F.col(c).asc_nulls_last() for c in order]
    chunk_order = F.col("_chunk").desc() if reverse else F.col("_chunk").asc()
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*ordering)
    d = d.withColumn("_pos", F.row_number().over(w))
    for v in values:
        d = d.withColumn(f"_in_{v}", F.lag(v).over(w))
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_pos"))
    summary = d.groupBy(key, "_chunk").agg(last.alias("_last"))
    wc = Window.partitionBy(key).orderBy(chunk_order)
    summary = summary.select(
        key, "_chunk", F.lag("_last").over(wc).alias("_carry"), F.lag(F.lit(True)).over(wc).isNotNull().alias("_has_carry")
    )
    d = d.join(summary, [key, "_chunk"])
    first = F.col("_pos") == 1
    out = d
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(first, F.col("_carry")[v]).otherwise(F.col(f"_in_{v}")))
    out = out.withColumn(f"{prefix}exists", ~first | F.col("_has_carry"))
    return out.drop("_chunk", "_pos", "_carry", "_has_carry", *[f"_in_{v}" for v in values])


def with_running_sum(df: DataFrame, key: str, order: list[str], chunk: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` along each key's sequence (current row included)."""
    ordering = [F.col(c).asc_nulls_last() for c in order]
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.sum(value).over(w))
    summary = d.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_chunk", F.coalesce(F.sum("_chunk_sum").over(wc), F.lit(0)).alias("_before"))
    return d.join(summary, [key, "_chunk"]).withColumn(out, F.col("_within") + F.col("_before")).drop("_chunk", "_within", "_before")
