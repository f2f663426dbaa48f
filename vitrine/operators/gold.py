"""Gold layer: neighbourhood rent statistics, price bands, feature counts, filters and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.values import MONEY_TYPE, SITE_ZONE, local_wall_time, trim_space

# Groups this small get an exact median even from the approximate view.
EXACT_MEDIAN_BELOW = 100
# Relative accuracy of percentile_approx is about 1/accuracy.
APPROX_ACCURACY = 10000


def rent_by_area(silver: DataFrame) -> DataFrame:
    """Per neighbourhood (null as a group): counts and min, max, mean and median rent."""
    return silver.groupBy("bairro").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("rent").alias("n_with_rent"),
        F.min("rent").cast(MONEY_TYPE).alias("min_rent"),
        F.max("rent").cast(MONEY_TYPE).alias("max_rent"),
        F.avg("rent").cast("double").alias("avg_rent"),
        F.median("rent").cast("double").alias("median_rent"),
    )


def approx_median_rent(silver: DataFrame) -> DataFrame:
    """Per neighbourhood: rent count and a fast approximate median (exact for small groups)."""
    with_rent = silver.filter(F.col("rent").isNotNull())
    agg = with_rent.groupBy("bairro").agg(
        F.count("rent").alias("n_with_rent"),
        F.percentile_approx(F.col("rent").cast("double"), 0.5, APPROX_ACCURACY).alias("_approx"),
        F.median("rent").cast("double").alias("_exact"),
    )
    return agg.select(
        "bairro",
        "n_with_rent",
        F.when(F.col("n_with_rent") < EXACT_MEDIAN_BELOW, F.col("_exact"))
        .otherwise(F.col("_approx"))
        .cast("double")
        .alias("approx_median_rent"),
    )


def rent_per_m2_by_area(silver: DataFrame) -> DataFrame:
    """Per neighbourhood: mean of rent / floor area over rows with rent and a positive area."""
    rows = silver.filter(F.col("rent").isNotNull() & (F.col("area_m2") > 0))
    return rows.groupBy("bairro").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(F.col("rent").cast("double") / F.col("area_m2")).alias("avg_rent_per_m2"),
    )


def market_figures(silver: DataFrame) -> DataFrame:
    """Listings, median rent and mean rent per square metre: overall, per neighbourhood, per kind and per
    pair of both, told apart by ``level``."""
    rent = F.col("rent").cast("double")
    level = F.element_at(F.array(*map(F.lit, ("bairro_kind", "bairro", "kind", "all"))), F.grouping_id().cast("int") + 1)
    figures = silver.cube("bairro", "kind").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("n_listings"),
        F.count("rent").alias("n_with_rent"),
        F.median("rent").cast("double").alias("median_rent"),
        F.avg(F.when(F.col("area_m2") > 0, rent / F.col("area_m2"))).alias("avg_rent_per_m2"),
    )
    return figures.select("level", "bairro", "kind", "n_listings", "n_with_rent", "median_rent", "avg_rent_per_m2")


def price_band_counts(silver: DataFrame, width: int = 500) -> DataFrame:
    """Listings per (kind, rent band of ``width``); null rent gives a null band."""
    band = (F.floor(F.col("rent") / F.lit(width)) * F.lit(width)).cast(MONEY_TYPE)
    return silver.groupBy("kind", band.alias("band_start")).agg(F.count(F.lit(1)).alias("n_listings"))


def _matches_text(col: str, wanted: str | None):
    if wanted is None:
        return F.lit(True)
    return F.lower(trim_space(F.col(col))) == F.lower(trim_space(F.lit(wanted)))


def listing_filter(
    silver: DataFrame,
    bairro: str | None = None,
    kind: str | None = None,
    min_rent: float | None = None,
    max_rent: float | None = None,
) -> DataFrame:
    """Listings matching the dashboard filters (each optional; text ignores case and padding)."""
    cond = _matches_text("bairro", bairro) & _matches_text("kind", kind)
    if min_rent is not None:
        cond = cond & (F.col("rent") >= F.lit(min_rent).cast(MONEY_TYPE))
    if max_rent is not None:
        cond = cond & (F.col("rent") <= F.lit(max_rent).cast(MONEY_TYPE))
    return silver.filter(F.coalesce(cond, F.lit(False))).select(
        "cod_anuncio", "titulo", "kind", "bairro", "rent", "condo_fee", "property_tax", "area_m2", "rooms"
    )


def feature_counts(chosen_rows: DataFrame) -> DataFrame:
    """Listings mentioning each trimmed, non-empty feature token, per section."""

    def section(name: str, col: str) -> DataFrame:
        tokens = F.array_distinct(F.filter(F.transform(F.col(col), trim_space), lambda t: t != ""))
        return chosen_rows.select(F.lit(name).alias("section"), F.explode(tokens).alias("feature"))

    both = section("imovel", "array_carac_imovel").unionByName(section("condominio", "array_carac_cond"))
    return both.groupBy("section", "feature").agg(F.count(F.lit(1)).alias("n_listings"))


def rent_trend_monthly(silver: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Per neighbourhood and local posting month: listings and median rent."""
    rows = silver.filter(F.col("rent").isNotNull() & F.col("posted_at").isNotNull())
    month = F.trunc(F.to_date(local_wall_time(F.col("posted_at"), zone)), "month")
    return rows.groupBy("bairro", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.median("rent").cast("double").alias("median_rent")
    )


def rent_outliers(silver: DataFrame, by_area: DataFrame, factor: float = 3.0) -> DataFrame:
    """Listings whose rent is over ``factor`` times, or under 1/``factor`` of, their area's median."""
    medians = by_area.select(F.col("bairro").alias("_b"), F.col("median_rent").alias("bairro_median"))
    rows = silver.filter(F.col("rent").isNotNull())
    joined = rows.join(medians, rows["bairro"].eqNullSafe(medians["_b"]), "inner")
    rent = F.col("rent").cast("double")
    median = F.col("bairro_median")
    far = (rent > median * factor) | (rent * factor < median)
    ratio = F.try_divide(rent, median)
    return joined.filter(far).select("cod_anuncio", "bairro", "rent", "bairro_median", ratio.alias("ratio"))
