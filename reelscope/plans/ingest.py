"""Jobs over the object listing and the saved model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import responses as R
from reelscope.plans.common import Tables
from reelscope.plans.sinks import ingest_into
from reelscope.sources import media as M
from reelscope.session import fresh_path
from reelscope.sources.metadata import scan_metadata as _scan_metadata


def list_batches(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Batch folders under ``prefix``, newest (greatest as text) first."""
    return M.list_batches(Tables(spark, tables_dir).media_manifest, prefix)


def scan_media(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Every video object under ``prefix`` with its size and upload time."""
    return M.scan_media(Tables(spark, tables_dir).media_manifest, prefix)


def latest_batch_media(spark: SparkSession, tables_dir: str, prefix: str = "clips/") -> DataFrame:
    """Videos of the newest batch under ``prefix``; empty when that batch has none."""
    return M.latest_batch_media(Tables(spark, tables_dir).media_manifest, prefix)


def scan_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata with its 64-bit ``video_id``; a bad id fails the job."""
    return _scan_metadata(Tables(spark, tables_dir).video_metadata)


def with_video_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object with the video id its file name gives (NULL for bad names)."""
    return M.with_video_id(Tables(spark, tables_dir).media_manifest)


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved answer: whether it is one well-formed JSON object, and its keys."""
    return R.parse_responses(Tables(spark, tables_dir).model_responses)


def coerce_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid answer and numeric rubric field: the leniently converted integer."""
    return R.coerce_ratings(Tables(spark, tables_dir).model_responses)


def normalize_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid answer: the 12 typed rubric columns."""
    return R.normalize_analysis(Tables(spark, tables_dir).model_responses)


def split_results(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct scoring record with its status: accepted or the first failing reason.

    Rejected records, with their reason, are written to the ``quarantine`` table (a fresh folder
    under the shared checkpoint location when omitted).
    """
    classified = Tables(spark, tables_dir).classified().checkpoint()
    _, rejected = R.split_results(classified)
    rejected.write.mode("append").parquet(quarantine or fresh_path(spark, "quarantine"))
    return classified.select("response_id", "path", "video_id", "status", "error")


def ingest_saved_responses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the accepted rows of all saved answers to ``<target>/ai_results`` (created with the
    13-column schema if absent; a NULL id refuses the batch) and keep rejects with their reason in
    ``<target>/rejects``. Returns the appended results, read back."""
    target = target or fresh_path(spark, "ingest")
    classified = Tables(spark, tables_dir).classified().checkpoint()
    return ingest_into(classified, target)
