"""Engagement jobs over the fact table and the current metadata snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.operators import engagement as E
from reelscope.operators.current import keyed_snapshot
from reelscope.operators.star import dim_lang
from reelscope.plans.common import UNSTAMPED, Tables
from reelscope.session import shared_dir


def engagement_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement per video length and measure over the fact rows."""
    return E.engagement_by_duration(Tables(spark, tables_dir).fact())


def peak_engagement_duration(spark: SparkSession, tables_dir: str, min_n: int = 1) -> DataFrame:
    """The best video length per measure."""
    return E.peak_engagement_duration(E.engagement_by_duration(Tables(spark, tables_dir).fact()), min_n)


def engagement_by_rating_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement per unexpectedness rating level and measure."""
    return E.engagement_by_rating_level(Tables(spark, tables_dir).fact())


def rating_engagement_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video scatter points of ratings against engagement."""
    return E.rating_engagement_points(Tables(spark, tables_dir).fact())


def rating_engagement_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman's rho of each focus rating against each measure.

    The rank computation reads the per-video points several times, so they are checkpointed once.
    """
    shared_dir(spark)
    points = E.rating_engagement_points(Tables(spark, tables_dir).fact()).checkpoint()
    return E.rating_engagement_spearman(points)


def rating_engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each measure on each focus rating."""
    return E.rating_engagement_trend(E.rating_engagement_points(Tables(spark, tables_dir).fact()))


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current video: engagement rates relative to plays."""
    return E.engagement_rates(keyed_snapshot(Tables(spark, tables_dir).video_metadata))


def top_videos_per_rating(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played current videos per unexpectedness level."""
    t = Tables(spark, tables_dir)
    return E.top_videos_per_rating(keyed_snapshot(t.video_metadata), t.current(), k)


def engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean plays by language and rating with language subtotals and a grand total."""
    t = Tables(spark, tables_dir)
    langs = dim_lang(t.video_metadata, UNSTAMPED)
    return E.engagement_rollup(t.fact(), langs)


def posting_hour_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and lower-median plays by local upload hour."""
    return E.posting_hour_engagement(Tables(spark, tables_dir).snapshot())


def language_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: current videos, scored videos, mean plays and mean ratings."""
    t = Tables(spark, tables_dir)
    return E.language_engagement_summary(keyed_snapshot(t.video_metadata), t.current())


def creator_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creator: videos, plays, latest followers and mean unexpectedness."""
    t = Tables(spark, tables_dir)
    return E.creator_engagement_summary(keyed_snapshot(t.video_metadata), t.current())


def hashtag_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per caption hashtag: videos and mean plays."""
    return E.hashtag_engagement(Tables(spark, tables_dir).snapshot())


def rating_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r between every pair of the 1-5 rating fields over current results."""
    t = Tables(spark, tables_dir)
    rows = t.rubric_fields.where(F.col("kind") == "rating").orderBy("position").select("field").limit(1000).collect()
    fields = [r["field"] for r in rows if r["field"] in rubric.NUMERIC_FIELDS]
    return E.rating_correlation_matrix(t.current(), fields)


def engagement_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS coefficients of log plays on five ratings and log duration."""
    return E.engagement_regression(Tables(spark, tables_dir).fact())
