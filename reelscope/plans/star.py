"""Star-schema jobs. Each takes the run instant ``run_ts``; ``None`` reads the clock once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import star as S
from reelscope.plans.common import Tables
from reelscope.session import as_instant


def with_audit_columns(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """The rubric table stamped with one load instant and its project-zone date."""
    rubric = Tables(spark, tables_dir).rubric_fields.select("position", "field")
    return S.with_audit_columns(rubric, as_instant(run_ts))


def dim_lang(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Language dimension over all metadata."""
    return S.dim_lang(Tables(spark, tables_dir).video_metadata, as_instant(run_ts))


def dim_user(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """User dimension over all metadata."""
    return S.dim_user(Tables(spark, tables_dir).video_metadata, as_instant(run_ts))


def dim_video(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Video dimension: metadata matched to the whole results history."""
    t = Tables(spark, tables_dir)
    return S.dim_video(t.video_metadata, t.results(), as_instant(run_ts))


def fact_video_analytics(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Fact table over the whole results history and all metadata."""
    t = Tables(spark, tables_dir)
    ts = as_instant(run_ts)
    return S.fact_video_analytics(t.video_metadata, t.results(), S.dim_lang(t.video_metadata, ts), ts)
