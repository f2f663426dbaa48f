"""What crawls saw of each listing: freshness of crawls, vanished listings, time on the market.

Crawls are ordered by start time, then id; ``at`` is that pair. Rows per listing are reduced to one
per listing and saved search before anything is compared, so a listing that every crawl sees costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.pages import links_with_ids

MISSES = 2  # one crawl without the listing may have been cut short
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def ordered_crawls(crawls: DataFrame) -> DataFrame:
    """``crawl_id, search_id, at``."""
    return crawls.select("crawl_id", "search_id", F.struct("started_at", "crawl_id").alias("at"))


def listings_seen(crawls: DataFrame, sightings: DataFrame, kept_links: DataFrame) -> DataFrame:
    """``cod_anuncio, crawl_id, search_id, at``: every listing that a crawl landed or linked to."""
    ids = sightings.select("crawl_id", "cod_anuncio").unionByName(links_with_ids(kept_links).select("crawl_id", "cod_anuncio").distinct())
    return ids.filter(F.col("cod_anuncio").isNotNull()).join(ordered_crawls(crawls), "crawl_id")


def crawl_freshness(crawls: DataFrame, kept_links: DataFrame) -> DataFrame:
    """Per crawl with kept pages: hours since the search's previous one, and how many of the listings
    it saw were new to the search."""
    kept = ordered_crawls(crawls.filter("pages_kept"))
    ids = links_with_ids(kept_links).select("crawl_id", "cod_anuncio").distinct()
    seen = ids.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_listings"))
    first = ids.join(kept, "crawl_id").groupBy("search_id", "cod_anuncio").agg(F.min("at").alias("at"))
    new = first.groupBy(F.col("at.crawl_id").alias("crawl_id")).agg(F.count(F.lit(1)).alias("n_new"))
    before = F.lag("at").over(Window.partitionBy("search_id").orderBy("at"))
    gap = F.unix_micros("at.started_at") - F.unix_micros(before["started_at"])
    timed = kept.withColumn("hours_since_previous", gap / F.lit(float(HOUR_MICROS)))
    counted = timed.join(seen, "crawl_id", "left").join(new, "crawl_id", "left").na.fill(0, ["n_listings", "n_new"])
    share = F.try_divide(F.col("n_new").cast("double"), F.col("n_listings"))
    return counted.select("search_id", "crawl_id", "at.started_at", "hours_since_previous", "n_listings", "n_new", share.alias("new_share"))


def presence(seen: DataFrame) -> DataFrame:
    """``cod_anuncio, first_seen_at, last_seen_at, vanished_at`` of every listing seen.

    A listing has vanished when a search that ever showed it ran ``MISSES`` times after the last crawl of
    any search that saw it; crawls that saw nothing at all don't count. ``vanished_at`` is the start of
    the crawl that settled it, null while the listing is still up.
    """
    shown = seen.groupBy("cod_anuncio", "search_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = shown.groupBy("cod_anuncio").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pairs = shown.select("cod_anuncio", "search_id").join(ends, "cod_anuncio")

    # For each crawl that was the last to see some listing: the search's crawls that follow it. Both are
    # laid on one line of time, latest first, so that the rows before a moment are the crawls after it.
    runs = seen.select("search_id", "at").distinct()
    settling = F.lag("at", MISSES - 1).over(Window.partitionBy("search_id").orderBy(F.col("at").desc()))
    runs = runs.select("search_id", "at", F.lit(0).alias("asks"), settling["started_at"].alias("settled"))
    moments = pairs.select("search_id", F.col("last").alias("at")).distinct().select("*", F.lit(1).alias("asks"), F.lit(None).cast("timestamp").alias("settled"))
    later = Window.partitionBy("search_id").orderBy(F.col("at").desc(), F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # The next crawl is the latest row so far; null there means that too few crawls follow.
    following = F.last(F.when(F.col("asks") == 0, F.struct("settled")), ignorenulls=True).over(later)
    answers = runs.unionByName(moments).withColumn("vanished_at", following["settled"]).filter("asks = 1")
    answers = answers.filter("vanished_at IS NOT NULL").select("search_id", F.col("at").alias("last"), "vanished_at")

    gone = pairs.join(answers, ["search_id", "last"]).groupBy("cod_anuncio").agg(F.min("vanished_at").alias("vanished_at"))
    return ends.join(gone, "cod_anuncio", "left").select(
        "cod_anuncio", F.col("first.started_at").alias("first_seen_at"), F.col("last.started_at").alias("last_seen_at"), "vanished_at"
    )


def presence_report(bronze: DataFrame, found: DataFrame) -> DataFrame:
    """Per listing id in ``bronze``: whether the site still lists it, and its number of rows."""
    rows = bronze.filter(F.col("cod_anuncio").isNotNull()).groupBy("cod_anuncio").agg(F.count(F.lit(1)).alias("n_rows"))
    status = F.when(F.col("vanished_at").isNotNull(), "vanished").when(F.col("last_seen_at").isNotNull(), "listed").otherwise("unseen")
    return rows.join(found, "cod_anuncio", "left").select("cod_anuncio", status.alias("status"), "last_seen_at", "vanished_at", "n_rows")


def time_on_market(found: DataFrame, bairros: DataFrame) -> DataFrame:
    """Per neighbourhood, the share of listings still up after each number of days (Kaplan-Meier).

    Listings that are still up count as long as they have been watched and are never taken for gone.
    ``bairros`` gives ``cod_anuncio, bairro``; listings without one form a group of their own.
    """
    days = F.floor((F.unix_micros("last_seen_at") - F.unix_micros("first_seen_at")) / F.lit(DAY_MICROS)).cast("int")
    listings = found.filter("cod_anuncio <> ''").join(bairros, "cod_anuncio", "left")
    ended = listings.groupBy("bairro", days.alias("days")).agg(F.count(F.lit(1)).alias("_ended"), F.count("vanished_at").alias("n_vanished"))
    longest_first = Window.partitionBy("bairro").orderBy(F.col("days").desc())
    at_risk = ended.withColumn("n_at_risk", F.sum("_ended").over(longest_first))
    stay = (F.col("n_at_risk") - F.col("n_vanished")) / F.col("n_at_risk")
    share = F.product(stay).over(Window.partitionBy("bairro").orderBy("days"))
    return at_risk.select("bairro", "days", "n_at_risk", "n_vanished", share.alias("share_listed"))
