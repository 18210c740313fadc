"""Jobs that write tables. Each writes under ``target`` (a fresh folder in the shared checkpoint
location when omitted) and returns what it wrote, read back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.responses import accepted_results, classify_records, split_results
from reelscope.plans.common import Tables
from reelscope.session import as_instant, fresh_path
from reelscope.sinks import star as ST
from reelscope.sinks import tables as W


def ingest_into(classified: DataFrame, target: str) -> DataFrame:
    """Append a run's accepted results to ``<target>/ai_results`` and its rejects, with their
    reason, to ``<target>/rejects``. Returns the results table read back."""
    _, rejected = split_results(classified)
    rejected.write.mode("append").parquet(f"{target}/rejects")
    return W.append_results(accepted_results(classified), f"{target}/ai_results")


def append_results(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    scored_from: datetime | str | None = None,
    scored_before: datetime | str | None = None,
) -> DataFrame:
    """Append the accepted results of records scored in ``[scored_from, scored_before)`` to the
    results table at ``target`` (created if absent); returns the table read back."""
    t = Tables(spark, tables_dir)
    target = target or fresh_path(spark, "ai_results")
    # Select records before classifying: copies of a record are identical, so this is the same as
    # filtering afterwards, and the time filter reaches the scan instead of following the parse.
    records = t.model_responses
    if scored_from is not None:
        records = records.where(F.col("scored_at") >= F.lit(as_instant(scored_from)))
    if scored_before is not None:
        records = records.where(F.col("scored_at") < F.lit(as_instant(scored_before)))
    return W.append_results(accepted_results(classify_records(records)), target)


def append_stamped(
    spark: SparkSession, tables_dir: str, table: str = "human_labels", target: str | None = None,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Append every row of input ``table`` to ``target`` stamped with one ``created_at``."""
    rows = getattr(Tables(spark, tables_dir), table)
    return W.append_stamped(rows, target or fresh_path(spark, f"{table}_stamped"), as_instant(run_ts))


def publish_star(spark: SparkSession, tables_dir: str, target: str | None = None, run_ts: datetime | str | None = None) -> DataFrame:
    """Rebuild the four star tables from the whole results history; returns the fact table."""
    t = Tables(spark, tables_dir)
    return ST.publish_star(t.video_metadata, t.results(), target or fresh_path(spark, "star"), as_instant(run_ts))


def upsert_ai_results(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the accepted answers into a results table keyed by ``video_id``: newest answer wins."""
    t = Tables(spark, tables_dir)
    table = W.VersionedTable(spark, target or fresh_path(spark, "current_results"), "video_id", ["scored_at", "response_id"])
    table.merge(accepted_results(t.classified(), keep=("scored_at", "response_id")))
    return table.read().drop("response_id")


def latest_metadata_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all metadata into a snapshot table keyed by ``id``: the latest scrape wins."""
    t = Tables(spark, tables_dir)
    table = W.VersionedTable(spark, target or fresh_path(spark, "metadata_snapshot"), "id", ["scraped_at"])
    table.merge(t.video_metadata)
    return table.read()
