"""Rent estimates: no copied answers, every listing scored, errors within bounds."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import model as M
from vitrine.plans import bronze


def test_fees_that_repeat_the_rent_are_left_out(spark):
    schema = "cod_anuncio string, rent int, condo_fee int, property_tax int, area_m2 int, rooms int, baths int, parking int, bairro string, kind string"
    rows = [("a", 1000, 1000, 100, 50, 1, 1, None, "Centro", "Casa"), ("b", 0, 10, None, None, None, None, None, None, None), ("c", None, 1, 1, 1, 1, 1, 1, "x", "y")]
    got = {r.cod_anuncio: (r.condo_fee_missing, r.property_tax_missing, r.label is None) for r in M.model_frame(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": (1.0, 0.0, False), "b": (1.0, 1.0, True)}


def test_estimates_beat_the_neighbourhood_median(spark, data_root):
    folder = f"{data_root}/sf0.1"
    listings = bronze.silver_listings(spark, folder).filter("rent IS NOT NULL").select("cod_anuncio", "bairro")
    scored = bronze.rent_model(spark, folder).join(listings, "cod_anuncio").select("bairro", F.col("rent").cast("double"), "predicted_rent").toPandas()
    assert len(scored) == listings.count()
    assert (scored.predicted_rent > 0).all()
    scored = scored[scored.rent > 0]
    assert (scored.predicted_rent / scored.rent - 1).abs().median() <= 0.35
    median = scored.groupby("bairro", dropna=False).rent.transform("median")
    assert np.log(scored.predicted_rent / scored.rent).abs().mean() < np.log(median / scored.rent).abs().mean()
