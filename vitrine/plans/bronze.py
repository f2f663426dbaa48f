"""Jobs over the bronze table: read-back, reports, the silver layer and gold views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import gold as G
from vitrine.operators import model as M
from vitrine.operators import quality as Q
from vitrine.operators import search as W
from vitrine.operators import silver as S
from vitrine.operators import similarity as SIM
from vitrine.operators.merge import distinct_rows
from vitrine.schemas import BRONZE_COLUMNS, RECORD_FIELDS
from vitrine.session import new_run_dir, new_table_name
from vitrine.sources.tables import overwrite_table, read_table

# Filters of the dashboard's example view.
EXAMPLE_FILTER = {"bairro": "Centro", "kind": "Apartamento", "min_rent": 1000, "max_rent": 3000}

EXAMPLE_SEARCHES = ["casa reformada", "sol da manha, cozinha planejada", "apartamento 3 quartos perto de ESCOLAS"]


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_listings").select(*BRONZE_COLUMNS)


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table read back as distinct rows."""
    return distinct_rows(_bronze(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids with several bronze rows and how many distinct rows they have."""
    return Q.duplicate_key_report(_bronze(spark, data_dir))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the bronze rows, then replace it (data and schema) with the record fields."""
    work = new_run_dir(spark, "table_overwrite")
    name = new_table_name("bronze_copy")
    bronze = _bronze(spark, data_dir)
    overwrite_table(bronze, name, f"{work}/table")
    return overwrite_table(bronze.select(*RECORD_FIELDS), name, f"{work}/table")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal amounts of every bronze row."""
    return S.parse_money(_bronze(spark, data_dir))


def posted_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted instant of every bronze row."""
    return S.posted_timestamp(_bronze(spark, data_dir))


def property_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, rooms, bathrooms and parking of every bronze row."""
    return S.property_attributes(_bronze(spark, data_dir))


def _persist(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    location = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(location)
    return spark.read.parquet(location)


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table: one current typed row per listing, written and read back."""
    return _persist(S.silver_listings(_bronze(spark, data_dir)), spark, "silver_listings")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silver_listings(_bronze(spark, data_dir))


def rent_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of rent statistics per neighbourhood, written and read back."""
    return _persist(G.rent_by_area(_silver(spark, data_dir)), spark, "rent_by_area")


def approx_median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rent per neighbourhood."""
    return G.approx_median_rent(_silver(spark, data_dir))


def rent_per_m2_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rent per square metre per neighbourhood."""
    return G.rent_per_m2_by_area(_silver(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per kind and rent band of 500."""
    return G.price_band_counts(_silver(spark, data_dir))


def listing_filter(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Listings matching the dashboard filters (default: the example view)."""
    return G.listing_filter(_silver(spark, data_dir), **(filters or EXAMPLE_FILTER))


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings mentioning each property or building feature."""
    return G.feature_counts(S.chosen_bronze_rows(_bronze(spark, data_dir)))


def rent_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per neighbourhood and posting month."""
    return G.rent_trend_monthly(_silver(spark, data_dir))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose rent is far from their neighbourhood's median."""
    silver = _silver(spark, data_dir)
    return G.rent_outliers(silver, G.rent_by_area(silver))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current listings whose descriptions are near copies (Jaccard >= 0.8)."""
    return SIM.near_duplicate_pairs(_silver(spark, data_dir), "cod_anuncio", "descricao")


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids that are probably one property, grouped by shared description or street."""
    silver = _persist(S.silver_listings(_bronze(spark, data_dir)), spark, "repost_groups")
    return SIM.repost_groups(silver)


def rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every listing's rent with a model that has not seen it; save a model of all listings."""
    frame = _persist(M.model_frame(S.silver_listings(_bronze(spark, data_dir))), spark, "rent_model_listings")
    M.train_rent_model(frame, f"{new_run_dir(spark, 'rent_model')}/model")
    return M.cross_fitted_rents(frame)


def description_search(spark: SparkSession, data_dir: str, texts: list[str] | None = None) -> DataFrame:
    """The 20 best listings for each search text, from a word index of all current listings' titles and descriptions."""
    index = f"{new_run_dir(spark, 'description_search')}/index"
    W.write_word_index(_silver(spark, data_dir), index, "cod_anuncio", F.concat_ws(" ", "titulo", "descricao"))
    return W.search(spark, index, texts or EXAMPLE_SEARCHES).withColumnRenamed("id", "cod_anuncio")


# DuckDB statements over a view named ``bronze_listings``.
CURRENT_LISTINGS_SQL = "SELECT DISTINCT * FROM bronze_listings"

DUPLICATE_KEY_REPORT_SQL = """
WITH keyed AS (SELECT * FROM bronze_listings WHERE cod_anuncio IS NOT NULL),
     counts AS (SELECT cod_anuncio, count(*) AS n_rows FROM keyed GROUP BY cod_anuncio HAVING count(*) > 1),
     kinds AS (SELECT cod_anuncio, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM keyed) GROUP BY cod_anuncio)
SELECT c.cod_anuncio, c.n_rows, k.n_distinct_rows FROM counts AS c JOIN kinds AS k USING (cod_anuncio)
"""

PARSE_MONEY_SQL = """
WITH t AS (
    SELECT cod_anuncio, ingestion_time,
           regexp_replace(aluguel, '^\\s+|\\s+$', '', 'g') AS a,
           regexp_replace(condominio, '^\\s+|\\s+$', '', 'g') AS c,
           regexp_replace(iptu, '^\\s+|\\s+$', '', 'g') AS i
    FROM bronze_listings
)
SELECT cod_anuncio, ingestion_time,
       CASE WHEN regexp_full_match(a, 'R\\$\\s*[0-9]{1,3}(\\.[0-9]{3})*(,[0-9]{1,2})?')
            THEN CAST(replace(replace(regexp_replace(a, 'R\\$\\s*', ''), '.', ''), ',', '.') AS DECIMAL(12,2)) END AS rent,
       CASE WHEN regexp_full_match(c, 'R\\$\\s*[0-9]{1,3}(\\.[0-9]{3})*(,[0-9]{1,2})?')
            THEN CAST(replace(replace(regexp_replace(c, 'R\\$\\s*', ''), '.', ''), ',', '.') AS DECIMAL(12,2)) END AS condo_fee,
       CASE WHEN regexp_full_match(i, 'R\\$\\s*[0-9]{1,3}(\\.[0-9]{3})*(,[0-9]{1,2})?')
            THEN CAST(replace(replace(regexp_replace(i, 'R\\$\\s*', ''), '.', ''), ',', '.') AS DECIMAL(12,2)) END AS property_tax
FROM t
"""
