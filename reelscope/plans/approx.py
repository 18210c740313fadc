"""Approximate summaries, content profiles and the bootstrap interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import approx as AP
from reelscope.operators import engagement as E
from reelscope.operators import profiles as P
from reelscope.operators.current import keyed_snapshot
from reelscope.plans.common import Tables
from reelscope.session import shared_dir


def approx_distinct_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: rows and approximately how many distinct creators."""
    return AP.approx_distinct_creators(Tables(spark, tables_dir).video_metadata)


def approx_plays_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video length: approximate median and 90th percentile of plays."""
    return AP.approx_plays_quantiles(Tables(spark, tables_dir).snapshot())


def approx_rating_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman's rho of the focus ratings with plays, from approximate ranks."""
    shared_dir(spark)
    points = E.rating_engagement_points(Tables(spark, tables_dir).fact()).checkpoint()
    found = AP.approx_spearman_pairs(points, [("unexpectedness", "plays"), ("intensity", "plays")])
    rows = [(x, y, n, rho) for x, y, n, rho in found]
    return spark.createDataFrame(rows, "rating string, measure string, n bigint, rho double")


def approx_top_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators holding more than half a percent of all scraped rows."""
    return AP.approx_top_creators(Tables(spark, tables_dir).video_metadata)


def content_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """k-means content profiles of scored videos with their engagement."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    return P.content_profile_clusters(t.current(), keyed_snapshot(t.video_metadata), k=k)


def spearman_bootstrap_interval(spark: SparkSession, tables_dir: str, replicates: int = 200) -> DataFrame:
    """Bootstrap interval of the unexpectedness-versus-plays rank correlation."""
    shared_dir(spark)
    points = E.rating_engagement_points(Tables(spark, tables_dir).fact()).checkpoint()
    return P.spearman_bootstrap_interval(points, replicates=replicates)
