"""Tip prediction: fit on one year of yellow trips, save, load, score the next.

Features are passenger count, distance, fare and tolls as numbers and the
pickup zone, drop-off zone and payment type as categories (one-hot, with a
slot for categories never seen in training, so scoring never fails).  The
model is an MLlib pipeline, so fitting and scoring are distributed jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import job
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
OUTPUT = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
          "tip_amount", "predicted_tip"]


def usable_trips(yellow: DataFrame) -> DataFrame:
    """Rows with every feature present and finite, non-negative amounts and distance under 1000."""
    cond = F.lit(True)
    for c in ("passenger_count", "PULocationID", "DOLocationID", "payment_type"):
        cond = cond & F.col(c).isNotNull()
    for c in ("trip_distance", "fare_amount", "tolls_amount", "tip_amount"):
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v < float("inf"))
    return yellow.where(cond & (F.col("trip_distance") < 1000))


def year_rows(df: DataFrame, year: int) -> DataFrame:
    ts = F.col("tpep_pickup_datetime")
    return df.where((ts >= F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz"))
                    & (ts < F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")))


def tip_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_str", outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    # Tips scale with the fare only for some payment types (cash tips are not recorded),
    # so the fare and distance also enter per payment type.
    by_payment = [Interaction(inputCols=["payment_type_vec", f"{c}_d"], outputCol=f"{c}_by_payment")
                  for c in ("fare_amount", "trip_distance")]
    assembler = VectorAssembler(inputCols=[f"{c}_d" for c in NUMERIC] + [f"{c}_vec" for c in CATEGORICAL]
                                + [f"{c}_by_payment" for c in ("fare_amount", "trip_distance")],
                                outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="tip_amount", predictionCol="predicted_tip",
                             regParam=reg_param, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, *by_payment, assembler, model])


def with_feature_columns(df: DataFrame) -> DataFrame:
    cols = {f"{c}_str": F.col(c).cast("string") for c in CATEGORICAL}
    cols.update({f"{c}_d": F.col(c).cast("double") for c in NUMERIC})
    return df.withColumns(cols)


def fit_and_save(train: DataFrame, model_path: str) -> None:
    tip_pipeline().fit(with_feature_columns(train)).write().overwrite().save(model_path)


def score(model_path: str, rows: DataFrame) -> DataFrame:
    model = PipelineModel.load(model_path)
    return model.transform(with_feature_columns(rows)).select(*OUTPUT)


def rmse_against_mean(scored: DataFrame, train: DataFrame) -> tuple[float, float]:
    """(model RMSE, RMSE of always predicting the training mean) on scored rows."""
    mean = train.agg(F.avg("tip_amount")).first()[0]
    out = scored.agg(F.sqrt(F.avg((F.col("predicted_tip") - F.col("tip_amount")) ** 2)).alias("m"),
                     F.sqrt(F.avg((F.lit(mean) - F.col("tip_amount")) ** 2)).alias("b")).first()
    return out["m"], out["b"]


@job
def tip_model_job(spark: SparkSession, root: str, train_year: int = 2019, score_year: int = 2020) -> DataFrame:
    """Fit the tip model on one year, save it, load it and score the next year's trips."""
    usable = usable_trips(read_table(spark, root, "yellow_trips"))
    model_path = new_folder(spark, "tip_model")
    fit_and_save(year_rows(usable, train_year), model_path)
    return score(model_path, year_rows(usable, score_year))
