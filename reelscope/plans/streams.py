"""Streaming jobs run over a table folder until all present rows are processed.

Each job reads its input table as a file stream, runs with ``availableNow`` (process what is there,
then stop), and returns the result table. ``target`` holds the output and the checkpoint; running
again with the same ``target`` processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.common import Tables
from reelscope.session import fresh_path
from reelscope.streaming import jobs as J
from reelscope.streaming.sources import table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_media_discovery(spark: SparkSession, tables_dir: str, target: str | None = None, prefix: str = "clips/") -> DataFrame:
    """Each video object of the listing stream once, with its batch and id."""
    target = target or fresh_path(spark, "media_discovery")
    _run(J.start_media_discovery(table_stream(spark, tables_dir, "media_manifest"), target, prefix))
    return J.read_media_discovery(spark, target)


def stream_response_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Accepted results of the answer stream, once per record; rejects go to a side table."""
    target = target or fresh_path(spark, "response_ingest")
    _run(J.start_response_ingest(table_stream(spark, tables_dir, "model_responses"), target))
    return J.read_response_ingest(spark, target)


def stream_scoring_health(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Records, errors, bad answers and accepted answers per 15-minute window of scoring time."""
    target = target or fresh_path(spark, "scoring_health")
    _run(J.start_scoring_health(table_stream(spark, tables_dir, "model_responses"), target))
    return J.read_scoring_health(spark, target)


def stream_latest_metadata(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The current metadata snapshot maintained from the scrape stream."""
    target = target or fresh_path(spark, "latest_metadata")
    _run(J.start_latest_metadata(table_stream(spark, tables_dir, "video_metadata"), target))
    return J.read_latest_metadata(spark, target)


def stream_label_agreement(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Agreement of each setting with human labels, maintained from the prediction stream."""
    t = Tables(spark, tables_dir)
    target = target or fresh_path(spark, "label_agreement")
    _run(J.start_label_agreement(table_stream(spark, tables_dir, "run_log"), t.human_labels, t.scoring_configs, target))
    return J.read_label_agreement(spark, target)


def stream_daily_uploads(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily uploads and plays per language from the scrape stream, latest scrape per video."""
    target = target or fresh_path(spark, "daily_uploads")
    _run(J.start_daily_uploads(table_stream(spark, tables_dir, "video_metadata"), target))
    return J.read_daily_uploads(spark, target)
