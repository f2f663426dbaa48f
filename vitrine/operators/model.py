"""Rent estimation from listing attributes, each listing by a model that has not seen it.

A regularised linear model of the logarithm of the rent: amounts and sizes enter as logarithms with an
indicator of gaps, neighbourhood and kind one-hot with a slot for unseen values. Listings are dealt into
folds by their id; a fold is scored by the model of the other folds. Training is distributed and takes a
few passes over the listings.

The price box of a page carries the last amount forward, so a fee without an amount of its own shows the
rent. Fees at or above the rent are therefore left out: a model would copy them instead of estimating.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = ["area_m2", "rooms", "baths", "parking"]
FEES = ["condo_fee", "property_tax"]
CATEGORICAL = ["bairro", "kind"]
FOLDS = 5


def model_frame(silver: DataFrame) -> DataFrame:
    """Listings with a rent: ``cod_anuncio, rent, fold``, their features and ``label``, the log of the
    rent, which is null for a rent of zero."""
    own = {c: F.col(c) for c in SIZES} | {c: F.when(F.col(c) < F.col("rent"), F.col(c)) for c in FEES}
    numeric = [F.coalesce(F.log1p(v.cast("double")), F.lit(0.0)).alias(c) for c, v in own.items()]
    gaps = [v.isNull().cast("double").alias(f"{c}_missing") for c, v in own.items()]
    kinds = [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    label = F.when(F.col("rent") > 0, F.ln(F.col("rent").cast("double"))).alias("label")
    fold = F.pmod(F.xxhash64("cod_anuncio"), F.lit(FOLDS)).alias("fold")
    return silver.filter("rent IS NOT NULL").select("cod_anuncio", "rent", fold, *numeric, *gaps, *kinds, label)


def rent_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep", dropLast=False)
    inputs = [*SIZES, *FEES, *[f"{c}_missing" for c in SIZES + FEES], *[f"{c}_vec" for c in CATEGORICAL]]
    return Pipeline(stages=[indexer, encoder, VectorAssembler(inputCols=inputs, outputCol="features"), LinearRegression(regParam=0.05, solver="l-bfgs")])


def train_rent_model(frame: DataFrame, model_path: str | None = None) -> PipelineModel | None:
    """Fit the listings of a :func:`model_frame` with a rent above zero; None if there are none."""
    train = frame.filter("label IS NOT NULL")
    if train.isEmpty():
        return None
    model = rent_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    return model


def score_rents(model: PipelineModel | None, frame: DataFrame) -> DataFrame:
    """``cod_anuncio, rent, predicted_rent``; the estimate is null without a model."""
    if model is None:
        return frame.select("cod_anuncio", "rent", F.lit(None).cast("double").alias("predicted_rent"))
    return model.transform(frame).select("cod_anuncio", "rent", F.exp("prediction").alias("predicted_rent"))


def cross_fitted_rents(frame: DataFrame) -> DataFrame:
    """Every listing of a :func:`model_frame` scored by the model of the other folds."""
    parts = [score_rents(train_rent_model(frame.filter(F.col("fold") != k)), frame.filter(F.col("fold") == k)) for k in range(FOLDS)]
    return reduce(DataFrame.unionByName, parts)
