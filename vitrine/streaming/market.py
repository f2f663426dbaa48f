"""The nightly refresh: new files into bronze, then silver and the dashboard's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.gold import market_figures
from vitrine.operators.silver import silver_listings
from vitrine.sources.tables import overwrite_table
from vitrine.streaming.bronze import APPLIED_BATCH_PROPERTY, BronzeIngest, bronze_rows, set_table_property, stream_upsert, table_property

PUBLISHED_PROPERTY = "vitrine.market.published"


def refresh_market(spark: SparkSession, cfg: BronzeIngest, silver: str, gold: str, root: str) -> DataFrame:
    """Merge new landed files into ``cfg.table`` and rebuild the tables ``silver`` and ``gold`` below ``root``.

    The gold table records the last delivery it shows. It is left alone when bronze has taken no other
    since, and rebuilt when an earlier refresh stopped half-way.
    """
    stream_upsert(spark, cfg)
    applied = table_property(spark, cfg.table, APPLIED_BATCH_PROPERTY) or "none"
    if spark.catalog.tableExists(gold) and table_property(spark, gold, PUBLISHED_PROPERTY) == applied:
        return spark.table(gold)
    listings = overwrite_table(silver_listings(bronze_rows(spark, cfg)), silver, f"{root}/silver")
    overwrite_table(market_figures(listings), gold, f"{root}/gold")
    set_table_property(spark, gold, PUBLISHED_PROPERTY, applied)
    return spark.table(gold)
