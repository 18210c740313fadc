"""Audit jobs over the listing, scoring records, results and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import audits as A
from reelscope.operators.responses import accepted_results, distinct_records
from reelscope.plans.common import Tables
from reelscope.sinks.tables import write_table
from reelscope.session import fresh_path
from reelscope.sources.media import latest_batch_media
from reelscope.functions.ids import video_id_from_path


def batch_inventory(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Per batch folder: objects, videos, bytes, and answered, failed and unscored videos."""
    t = Tables(spark, tables_dir)
    return A.batch_inventory(t.media_manifest, t.model_responses, prefix)


def scoring_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring records by batch and error kind, with the attempts they used."""
    return A.scoring_error_summary(distinct_records(Tables(spark, tables_dir).model_responses))


def rubric_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rubric field: how often accepted answers fill it and how often it is off its scale."""
    t = Tables(spark, tables_dir)
    return A.rubric_field_coverage(t.results(), t.rubric_fields)


def off_scale_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted values outside their rubric bounds, one row per record and field."""
    t = Tables(spark, tables_dir)
    return A.off_scale_ratings(accepted_results(t.classified(), keep=("response_id",)), t.rubric_fields)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of every numeric rubric field over accepted answers."""
    return A.rating_distribution(Tables(spark, tables_dir).results())


def rescore_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model agrees with itself on videos that were scored more than once."""
    return A.rescore_consistency(Tables(spark, tables_dir).results())


def follower_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a creator's follower count between consecutive scrapes."""
    return A.follower_changes(Tables(spark, tables_dir).video_metadata)


def scoring_lag_by_batch(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Per batch: wait between landing in storage and the first scoring record."""
    t = Tables(spark, tables_dir)
    return A.scoring_lag_by_batch(t.media_manifest, t.model_responses, prefix)


def scored_without_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted video ids that no metadata row matches."""
    t = Tables(spark, tables_dir)
    return A.scored_without_metadata(accepted_results(t.classified(), keep=("path",)), t.video_metadata)


def metadata_without_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata videos without any stored video object."""
    t = Tables(spark, tables_dir)
    return A.metadata_without_media(t.video_metadata, t.media_manifest)


def duplicate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids with more than one accepted result."""
    t = Tables(spark, tables_dir)
    return A.duplicate_results(accepted_results(t.classified(), keep=("path", "scored_at")))


def metadata_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None, passed: str | None = None) -> DataFrame:
    """Check every metadata row; failing rows and their rules go to a quarantine table, which is
    returned. Clean rows are written to ``passed`` unchanged (see :func:`reelscope.operators.audits.metadata_validation`)."""
    good, bad = A.metadata_validation(Tables(spark, tables_dir).video_metadata)
    write_table(good, passed or fresh_path(spark, "metadata_clean"), "overwrite")
    target = quarantine or fresh_path(spark, "metadata_quarantine")
    write_table(bad, target, "overwrite")
    return spark.read.parquet(target)


def resume_unscored_media(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Newest-batch videos that still lack a saved answer, so a restart scores only those."""
    t = Tables(spark, tables_dir)
    videos = latest_batch_media(t.media_manifest, prefix)
    answered = t.model_responses.where(F.col("raw_response").isNotNull()).select("path")
    todo = videos.join(answered, "path", "left_anti")
    return todo.select("batch", "path", video_id_from_path("path").alias("video_id"))


def rejects_by_reason(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Rejected scoring records per batch and reason: what the quarantine holds."""
    return A.rejects_by_reason(Tables(spark, tables_dir).classified(), prefix)


def scoring_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring records, model calls and failures per hour of scoring time."""
    return A.scoring_throughput(Tables(spark, tables_dir).classified())
