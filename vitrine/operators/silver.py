"""Clean layer: one current, typed row per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators.merge import dedup_by_key, record_order


def money_columns(bronze: DataFrame) -> list:
    return [
        V.parse_money(F.col("aluguel")).alias("rent"),
        V.parse_money(F.col("condominio")).alias("condo_fee"),
        V.parse_money(F.col("iptu")).alias("property_tax"),
    ]


def parse_money(bronze: DataFrame) -> DataFrame:
    """Decimal rent, building fee and property tax of every bronze row (duplicates kept)."""
    return bronze.select("cod_anuncio", "ingestion_time", *money_columns(bronze))


def posted_timestamp(bronze: DataFrame, zone: str = V.SITE_ZONE) -> DataFrame:
    """Posted instant of every bronze row, its year taken from the local ingestion time."""
    return bronze.select(
        "cod_anuncio",
        "data_anuncio",
        "ingestion_time",
        V.posted_instant(F.col("data_anuncio"), F.col("ingestion_time"), zone).alias("posted_at"),
    )


def property_attributes(bronze: DataFrame) -> DataFrame:
    """Floor area, bedrooms, bathrooms and parking spaces of every bronze row."""
    return bronze.select("cod_anuncio", "ingestion_time", *V.property_attributes(F.col("array_carac_imovel")))


def chosen_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Per non-empty listing id, its latest bronze row (ties: greatest record tuple)."""
    keyed = bronze.filter(F.col("cod_anuncio").isNotNull() & (F.col("cod_anuncio") != ""))
    return dedup_by_key(keyed, ["cod_anuncio"], [F.col("ingestion_time").desc_nulls_last(), *record_order()])


def silver_listings(bronze: DataFrame, zone: str = V.SITE_ZONE) -> DataFrame:
    """Current typed listings: sentinels removed, amounts and dates typed, attributes split out."""
    rows = chosen_bronze_rows(bronze)
    titulo = V.na_to_null(F.col("titulo"))
    return rows.select(
        "cod_anuncio",
        titulo.alias("titulo"),
        V.na_to_null(F.col("descricao")).alias("descricao"),
        V.listing_kind(titulo).alias("kind"),
        *money_columns(rows),
        V.street(F.col("array_endereco")).alias("street"),
        V.neighbourhood(F.col("array_endereco")).alias("bairro"),
        *V.property_attributes(F.col("array_carac_imovel")),
        V.posted_instant(F.col("data_anuncio"), F.col("ingestion_time"), zone).alias("posted_at"),
        "ingestion_time",
    )
