"""Jobs over all crawls, those that landed files and those whose pages are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import listings as L
from vitrine.operators import presence as P
from vitrine.operators import quality as Q
from vitrine.operators import rents as R
from vitrine.operators import repair
from vitrine.operators.history import listing_sightings
from vitrine.operators.merge import all_copies, dedup_by_key, newest_file_first
from vitrine.plans.records import landed_records
from vitrine.schemas import BRONZE_COLUMNS
from vitrine.session import new_run_dir, new_table_name, written
from vitrine.sources.tables import append_new, buckets_for, create_bucketed_table, current_rows, input_bytes, merge_into_bucketed, read_table


def crawl_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between a search's kept crawls, and the share of listings each saw for the first time."""
    crawls = read_table(spark, data_dir, "crawls")
    links = written(L.kept_links(crawls, read_table(spark, data_dir, "index_pages")), f"{new_run_dir(spark, 'crawl_freshness')}/links")
    return P.crawl_freshness(crawls, links)


def detail_refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept links whose detail page failed, with the crawl to fetch them again in."""
    crawls = read_table(spark, data_dir, "crawls")
    links = L.kept_links(crawls, read_table(spark, data_dir, "index_pages"))
    return Q.detail_refetch_queue(crawls, links, read_table(spark, data_dir, "detail_pages"))


def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that bronze lost, never updated or holds without any landed file."""
    expected = dedup_by_key(landed_records(spark, data_dir), ["cod_anuncio"], newest_file_first())
    return Q.bronze_reconciliation(read_table(spark, data_dir, "bronze_listings"), expected)


def retire_vanished(spark: SparkSession, table: str, table_root: str, archive: str, found: DataFrame) -> DataFrame:
    """Move the rows of vanished listings from the bucketed ``table`` to the bucketed ``archive``.

    ``found`` is what :func:`vitrine.operators.presence.presence` gives. Returns the report on every
    listing that the table held before. Rows are archived before they leave the table, and rows already in
    the archive are not added again, so a job that stopped in between can simply be repeated.
    """
    report = written(P.presence_report(all_copies(current_rows(spark, table)), found), f"{new_run_dir(spark, 'retired')}/report")
    vanished = report.filter("status = 'vanished'").select("cod_anuncio")
    leaving = current_rows(spark, table).join(vanished, "cod_anuncio", "left_semi")
    append_new(spark, archive, leaving, "cod_anuncio", ["cod_anuncio", "ingestion_time"])
    merge_into_bucketed(
        spark, table, table_root, leaving, "cod_anuncio", lambda target, gone: target.join(gone.select("cod_anuncio").distinct(), "cod_anuncio", "left_anti")
    )
    return report


def retire_vanished_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the bronze listings that the site no longer shows and report on all of them."""
    work = new_run_dir(spark, "retire_vanished_listings")
    bronze = read_table(spark, data_dir, "bronze_listings").select(*BRONZE_COLUMNS)
    table, archive, buckets = new_table_name("bronze_listings"), new_table_name("retired_listings"), buckets_for(input_bytes(bronze))
    create_bucketed_table(bronze, table, f"{work}/table", "cod_anuncio", buckets)
    create_bucketed_table(bronze.limit(0), archive, f"{work}/archive", "cod_anuncio", buckets)
    crawls = read_table(spark, data_dir, "crawls")
    links = L.kept_links(crawls, read_table(spark, data_dir, "index_pages"))
    seen = written(P.listings_seen(crawls, listing_sightings(landed_records(spark, data_dir), crawls), links), f"{work}/seen")
    return retire_vanished(spark, table, f"{work}/table", archive, P.presence(seen))


def restore_lost(spark: SparkSession, table: str, table_root: str, records: DataFrame) -> DataFrame:
    """Repair the bucketed bronze ``table`` from parsed landed lines; its rows with a key, and what was restored.

    Only the buckets of listings that lost a field are rewritten. A repeated run finds nothing more to restore.
    """
    rows = current_rows(spark, table)
    work = new_run_dir(spark, "restored")
    values = written(repair.last_values(rows, records), f"{work}/values")
    report = written(repair.with_restored(rows.filter("cod_anuncio is not null"), values), f"{work}/report")
    found = report.filter(F.size("restored") > 0).select("cod_anuncio").distinct()
    merge_into_bucketed(
        spark, table, table_root, values.join(found, "cod_anuncio", "left_semi"), "cod_anuncio", lambda target, last: repair.with_restored(target, last).drop("restored")
    )
    return report


def restore_lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give bronze listings back the values that later failed extractions overwrote."""
    work, table = new_run_dir(spark, "restore_lost_fields"), new_table_name("bronze_listings")
    bronze = read_table(spark, data_dir, "bronze_listings").select(*BRONZE_COLUMNS)
    create_bucketed_table(bronze, table, f"{work}/table", "cod_anuncio", buckets_for(input_bytes(bronze)))
    return restore_lost(spark, table, f"{work}/table", landed_records(spark, data_dir))


def _crawl_records(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    crawls = read_table(spark, data_dir, "crawls")
    pages = L.pages_to_records(crawls, read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "detail_pages"))
    records = R.crawl_records(crawls, listing_sightings(landed_records(spark, data_dir), crawls), pages)
    return written(records, f"{new_run_dir(spark, job)}/records")


def rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent index per neighbourhood that compares each listing with itself."""
    return R.rent_index(_crawl_records(spark, data_dir, "rent_index"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings still up after each number of days, per neighbourhood."""
    records = _crawl_records(spark, data_dir, "time_on_market")
    return P.time_on_market(P.presence(records), R.latest_bairro(records))
