"""Forecast the plays of videos from their length, language, audience and ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (0, 3, 6, 9, 12, 15, 20, 25, 30, 40, 50, 60, 80, 100, 130, 180)


def _features(videos: DataFrame, ratings: list[str]) -> DataFrame:
    """Levels as text, so that each gets a weight of its own; a missing value has none."""
    length = F.array_max(F.filter(F.array(*map(F.lit, LENGTHS)), lambda b: b <= F.col("duration")))
    return videos.select("*", length.cast("string").alias("_length"), F.col("lang").alias("_lang"),
                         F.log1p(F.greatest("user_followers", F.lit(0)).cast("double")).alias("_followers"),
                         *[F.when(F.col(r).between(1, 5), F.col(r).cast("string")).alias(f"_{r}") for r in ratings])


def log_plays(column: str = "video_plays") -> Column:
    """``ln(1 + plays)``."""
    return F.log1p(F.col(column).cast("double"))


def fit_reach(videos: DataFrame, ratings: list[str], path: str) -> None:
    """Fit log plays by least squares on all ``videos`` and save the model below ``path``.

    ``videos`` holds the columns ``video_plays``, ``duration``, ``lang``, ``user_followers`` and ``ratings``; rows
    without plays are left out. The fit needs one pass, which sums up a matrix of fixed size.
    """
    rows = _features(videos.where("video_plays >= 0"), ratings).withColumn("_y", log_plays())
    hasher = FeatureHasher(inputCols=["_length", "_lang", "_followers", *(f"_{r}" for r in ratings)], outputCol="_x", numFeatures=1024)
    line = LinearRegression(featuresCol="_x", labelCol="_y", predictionCol="_log", regParam=0.001, solver="normal")
    Pipeline(stages=[hasher, line]).fit(rows).write().save(path)


def forecast_reach(videos: DataFrame, ratings: list[str], path: str) -> DataFrame:
    """``videos`` with ``predicted``, the plays that the saved model expects; engagement so far plays no part."""
    found = PipelineModel.load(path).transform(_features(videos, ratings))
    return found.select(*videos.columns, F.expm1(F.greatest(F.lit(0.0), F.least(F.lit(40.0), "_log"))).alias("predicted"))


def forecast_errors(forecast: DataFrame, constant: float) -> DataFrame:
    """``videos, error, constant_error``: mean squared error of log plays, beside that of one constant for all."""
    y = log_plays("plays")
    return forecast.where("plays >= 0").agg(
        F.count("*").alias("videos"), F.avg((log_plays("predicted") - y) ** 2).alias("error"), F.avg((F.lit(constant) - y) ** 2).alias("constant_error"))
