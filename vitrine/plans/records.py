"""Jobs over landed lines (the ``landing_lines`` table: one row per line of a landed file)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json import price_strings, typed_lists
from vitrine.operators import history as H
from vitrine.operators import quality as Q
from vitrine.operators.merge import all_copies, counted, dedup_by_key, newest_file_first, upsert_counted
from vitrine.operators.transform import apply_sql, bronze_listing_sql, stamp, with_local_time
from vitrine.schemas import BRONZE_COLUMNS, RECORD_FIELDS
from vitrine.session import new_run_dir, new_table_name, written
from vitrine.sources.landing import keep_schema, lines_top_level_fields, parse_landed_lines
from vitrine.sources.tables import buckets_for, create_bucketed_table, current_rows, input_bytes, merge_into_bucketed, read_table

SCAN_COLUMNS = ["file_name", *RECORD_FIELDS, "link", "corrupt_record"]


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines parsed with the declared text schema: file, line, record fields, corrupt text."""
    return parse_landed_lines(read_table(spark, data_dir, "landing_lines"))


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing id and the rent, building fee and property tax strings of every landed line."""
    recs = landed_records(spark, data_dir)
    return recs.select("file_name", "line_no", "cod_anuncio", *price_strings(F.col("precos")))


def json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address and feature lists of every landed line as string arrays."""
    recs = landed_records(spark, data_dir)
    cond, imovel, endereco = typed_lists()
    return recs.select("file_name", "line_no", endereco, imovel, cond)


def ingestion_stamp(spark: SparkSession, data_dir: str, instant: dt.datetime | None = None) -> DataFrame:
    """Every landed line stamped with one load instant and its local wall time."""
    lines = read_table(spark, data_dir, "landing_lines").select("file_name", "line_no")
    return with_local_time(stamp(lines, instant))


def sql_transform(spark: SparkSession, data_dir: str, sql_text: str | None = None) -> DataFrame:
    """The user's SQL (default: the bronze transform) applied to every landed record."""
    recs = landed_records(spark, data_dir).select(*SCAN_COLUMNS)
    return apply_sql(recs, sql_text or bronze_listing_sql())


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed record per listing id: newest file, then greatest file name, then record."""
    recs = landed_records(spark, data_dir)
    kept = dedup_by_key(recs, ["cod_anuncio"], newest_file_first())
    return kept.select("cod_anuncio", "file_name", *RECORD_FIELDS[1:])


def upsert_delivery(spark: SparkSession, data_dir: str, instant: dt.datetime | None = None) -> DataFrame:
    """Merge the deduplicated landed records, flattened and stamped, into a copy of the bronze
    table by listing id; only the key buckets the delivery touches are rewritten."""
    work = new_run_dir(spark, "upsert")
    table = new_table_name("bronze_listings")
    root = f"{work}/table"
    target = read_table(spark, data_dir, "bronze_listings").select(*BRONZE_COLUMNS)
    create_bucketed_table(counted(target), table, root, "cod_anuncio", buckets_for(input_bytes(target)))
    recs = landed_records(spark, data_dir)
    deduped = dedup_by_key(recs, ["cod_anuncio"], newest_file_first()).select(*RECORD_FIELDS)
    source = stamp(apply_sql(deduped, bronze_listing_sql()), instant).select(*BRONZE_COLUMNS)
    merge_into_bucketed(spark, table, root, source, "cod_anuncio", lambda target, src: upsert_counted(target, src, "cod_anuncio"))
    return all_copies(current_rows(spark, table)).select(*BRONZE_COLUMNS)


def json_schema_infer(spark: SparkSession, data_dir: str, schema_location: str | None = None) -> DataFrame:
    """Top-level keys of the landed records, all widened to string, kept at a schema location.

    The first run derives and saves the schema; later runs with the same location reuse it.
    Returns the kept schema as ``field_name, data_type`` rows.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    location = schema_location or f"{new_run_dir(spark, 'json_schema_infer')}/schema"
    schema = keep_schema(spark, lines_top_level_fields(lines, "line"), location)
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field_name string, data_type string")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, malformed lines, keys and a lagging modification time."""
    return Q.landing_file_audit(landed_records(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside landed lines that cannot become a keyed bronze row; load only the good ones.

    Bad lines are written, with their reason, to a quarantine table; good lines go through the
    bronze transform into a bronze table beside it. Returns the quarantine table.
    """
    work = new_run_dir(spark, "landing_quarantine")
    good, bad = Q.split_quarantine(read_table(spark, data_dir, "landing_lines"))
    bad.write.parquet(f"{work}/quarantine")
    records = parse_landed_lines(good).select(*RECORD_FIELDS)
    rows = stamp(apply_sql(records, bronze_listing_sql())).select(*BRONZE_COLUMNS)
    create_bucketed_table(rows, new_table_name("bronze_listings"), f"{work}/bronze", "cod_anuncio", buckets_for(input_bytes(good)))
    return spark.read.parquet(f"{work}/quarantine")


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.listing_sightings(landed_records(spark, data_dir), read_table(spark, data_dir, "crawls"))


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing per legacy crawl that landed it."""
    return _sightings(spark, data_dir).select("cod_anuncio", "crawl_id", "search_id", "seen_at", "aluguel", "n_lines")


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, crawls and days listed, per listing."""
    return H.listing_lifetime(_sightings(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listing's rent text between consecutive sightings."""
    return H.price_changes(_sightings(spark, data_dir))


def new_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings first seen on each local day."""
    return H.new_listings_daily(H.listing_lifetime(_sightings(spark, data_dir)))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per saved search and local month."""
    return H.approx_distinct_listings(_sightings(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of listing records: written for the earlier half of the time, then extended by the later one."""
    work = new_run_dir(spark, "listing_versions")
    seen = written(_sightings(spark, data_dir), f"{work}/sightings")
    seconds = F.col("seen_at").cast("double")
    middle = seen.agg((F.min(seconds) + F.max(seconds)) / 2).first()[0]
    earlier = seconds <= (middle or 0)
    first = written(H.listing_versions(seen.filter(earlier)), f"{work}/first")
    return written(H.extend_history(first, seen.filter(~earlier)), f"{work}/history").drop("crawl_id")


# DuckDB statements over a view named ``landing_lines`` (and ``crawls``). A line is a record when
# it is one JSON object; prices come from the object at key precos.
_RECORDS_CTE = """
WITH parsed AS (
    SELECT file_name, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_record
    FROM landing_lines
),
records AS (
    SELECT file_name, line_no, line, is_record,
           CASE WHEN is_record THEN json_extract_string(line, '$.cod_anuncio') END AS cod_anuncio,
           CASE WHEN is_record AND json_type(line, '$.precos') = 'OBJECT'
                THEN json_extract_string(line, '$.precos.Aluguel') END AS aluguel,
           CASE WHEN is_record AND json_type(line, '$.precos') = 'OBJECT'
                THEN json_extract_string(line, '$.precos."Condomínio"') END AS condominio,
           CASE WHEN is_record AND json_type(line, '$.precos') = 'OBJECT'
                THEN json_extract_string(line, '$.precos.IPTU') END AS iptu,
           CASE WHEN is_record THEN coalesce(json_type(line, '$.cod_anuncio'), 'NULL') END AS key_type
    FROM parsed
)
"""

JSON_FIELDS_SQL = _RECORDS_CTE + """
SELECT file_name, line_no, cod_anuncio, aluguel, condominio, iptu FROM records
"""

LANDING_QUARANTINE_SQL = _RECORDS_CTE + """
SELECT file_name, line_no, CASE WHEN NOT is_record THEN 'malformed' ELSE 'no_key' END AS reason
FROM records
WHERE NOT is_record OR key_type <> 'VARCHAR'
"""

LISTING_SIGHTINGS_SQL = _RECORDS_CTE + """
, ranked AS (
    SELECT r.cod_anuncio, c.crawl_id, c.search_id, c.finished_at AS seen_at, r.aluguel,
           row_number() OVER (PARTITION BY r.cod_anuncio, c.crawl_id ORDER BY r.line_no DESC) AS pick,
           count(*) OVER (PARTITION BY r.cod_anuncio, c.crawl_id) AS n_lines
    FROM records AS r JOIN crawls AS c ON c.landing_file = r.file_name
    WHERE r.is_record AND r.cod_anuncio IS NOT NULL
)
SELECT cod_anuncio, crawl_id, search_id, seen_at, aluguel, n_lines FROM ranked WHERE pick = 1
"""

LISTING_LIFETIME_SQL = """
WITH s AS (""" + LISTING_SIGHTINGS_SQL + """)
SELECT cod_anuncio, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_crawls,
       CAST(floor(date_diff('microsecond', min(seen_at), max(seen_at)) / 86400000000.0) AS INTEGER) AS days_listed
FROM s GROUP BY cod_anuncio
"""

PRICE_CHANGES_SQL = """
WITH s AS (""" + LISTING_SIGHTINGS_SQL + """),
q AS (
    SELECT *, lag(aluguel) OVER w AS old_aluguel, row_number() OVER w AS n
    FROM s
    WINDOW w AS (PARTITION BY cod_anuncio ORDER BY seen_at ASC NULLS LAST, crawl_id)
)
SELECT cod_anuncio, crawl_id, seen_at AS changed_at, old_aluguel, aluguel AS new_aluguel
FROM q WHERE n > 1 AND old_aluguel IS DISTINCT FROM aluguel
"""

NEW_LISTINGS_DAILY_SQL = """
WITH l AS (""" + LISTING_LIFETIME_SQL + """)
SELECT CAST(timezone('America/Sao_Paulo', first_seen) AS DATE) AS day, count(*) AS n_new
FROM l GROUP BY 1
"""
