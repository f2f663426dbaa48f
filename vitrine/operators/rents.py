"""Rents over time: each listing's records from landed files and stored pages, and the rent index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.json import string_list
from vitrine.functions.values import SITE_ZONE, local_wall_time, neighbourhood, parse_money
from vitrine.operators.presence import ordered_crawls


def crawl_records(crawls: DataFrame, sightings: DataFrame, page_records: DataFrame) -> DataFrame:
    """``cod_anuncio, crawl_id, search_id, at, rent, bairro``: what each crawl recorded of each listing.

    A crawl whose pages hold a listing several times counts with the last occurrence. Rents of zero and
    unreadable ones are null.
    """
    last = F.max_by(F.struct(F.col("precos")["Aluguel"].alias("aluguel"), "endereco"), F.struct("page_no", "pos"))
    paged = page_records.groupBy("crawl_id", "cod_anuncio").agg(last.alias("r")).select("crawl_id", "cod_anuncio", "r.*")
    landed = sightings.select("crawl_id", "cod_anuncio", "aluguel", string_list(F.col("endereco")).alias("endereco"))
    rent = parse_money(F.col("aluguel"))
    records = landed.unionByName(paged).filter("cod_anuncio IS NOT NULL").join(ordered_crawls(crawls), "crawl_id")
    return records.select("cod_anuncio", "crawl_id", "search_id", "at", F.when(rent > 0, rent).alias("rent"), neighbourhood(F.col("endereco")).alias("bairro"))


def latest_bairro(records: DataFrame) -> DataFrame:
    """``cod_anuncio, bairro``: the neighbourhood in the latest record that gives one, else null."""
    return records.groupBy("cod_anuncio").agg(F.max_by("bairro", F.when(F.col("bairro").isNotNull(), F.col("at"))).alias("bairro"))


def rent_index(records: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Monthly rent index per neighbourhood, 100 in its first month with a rent.

    Only listings with a rent in two consecutive months move it, each compared with itself, so it does
    not follow which listings happen to be up. Records with an empty id are left out.
    """
    month = F.trunc(F.to_date(local_wall_time(F.col("at.started_at"), zone)), "month")
    known = F.max(F.when(F.col("bairro").isNotNull(), F.struct("at", "bairro"))).alias("_known")
    rent = F.max_by("rent", F.when(F.col("rent").isNotNull(), F.col("at"))).cast("double").alias("rent")
    monthly = records.filter("cod_anuncio <> ''").groupBy("cod_anuncio", month.alias("month")).agg(rent, known)
    monthly = monthly.withColumn("bairro", F.max("_known").over(Window.partitionBy("cod_anuncio"))["bairro"]).filter("rent IS NOT NULL")
    by_month = Window.partitionBy("cod_anuncio").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    compared = monthly.withColumn("_ratio", F.when(follows, F.ln(F.col("rent") / F.lag("rent").over(by_month))))
    changes = compared.groupBy("bairro", "month").agg(F.count("_ratio").alias("n_pairs"), F.exp(F.avg("_ratio")).alias("change"))

    # Months without any rent belong to the calendar too.
    span = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = changes.groupBy("bairro").agg(span.alias("_months")).select(F.col("bairro").alias("_b"), F.explode("_months").alias("_m"))
    full = calendar.join(changes, F.col("_b").eqNullSafe(F.col("bairro")) & (F.col("_m") == F.col("month")), "left")
    index = 100 * F.product(F.coalesce("change", F.lit(1.0))).over(Window.partitionBy("_b").orderBy("_m"))
    return full.select(F.col("_b").alias("bairro"), F.col("_m").alias("month"), F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "change", index.alias("rent_index"))
