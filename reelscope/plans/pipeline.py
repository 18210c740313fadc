"""The end-to-end scoring run: newest batch, answers, results history, star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.current import latest_per_key
from reelscope.operators import star as S
from reelscope.operators.responses import accepted_results, classify_records
from reelscope.plans.common import Tables
from reelscope.plans.sinks import ingest_into
from reelscope.session import as_instant, fresh_path, shared_dir
from reelscope.sinks.star import publish_star
from reelscope.sources.media import latest_batch_media, newest_batch


def newest_videos(manifest: DataFrame, prefix: str) -> DataFrame:
    """The newest batch's videos; fails when there is no batch folder or no video in it."""
    batch = newest_batch(manifest, prefix)
    if batch is None:
        raise RuntimeError(f"no batch folder under {prefix!r}")
    videos = latest_batch_media(manifest, prefix, batch)
    if videos.isEmpty():
        raise RuntimeError(f"no video in the newest batch {prefix}{batch}/")
    return videos


def publish_run(spark: SparkSession, classified: DataFrame, metadata: DataFrame, target: str, run_ts: datetime) -> DataFrame:
    """Append a run's accepted rows to the history and rebuild the star schema from the whole
    history. With no accepted row nothing is written and an empty fact table is returned."""
    shared_dir(spark)
    classified = classified.checkpoint()
    accepted = classified.where(F.col("status") == "accepted")
    if accepted.isEmpty():
        empty = accepted_results(classified).limit(0)
        return S.fact_video_analytics(metadata.limit(0), empty, S.dim_lang(metadata.limit(0), run_ts), run_ts)
    history = ingest_into(classified, target)
    return publish_star(metadata, history, f"{target}/star", run_ts)


def replay_scoring_run(
    spark: SparkSession, tables_dir: str, prefix: str = "clips/", run_ts: datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """The scoring run with saved answers standing in for live model calls.

    Each newest-batch video takes its latest saved record (greatest ``scored_at``, then
    ``response_id``); videos without a record are not scored. Accepted rows are appended to
    ``<target>/ai_results``, rejects to ``<target>/rejects``, and the star schema under
    ``<target>/star`` is rebuilt from the whole history. Returns the fact table.
    """
    t = Tables(spark, tables_dir)
    ts = as_instant(run_ts)
    target = target or fresh_path(spark, "scoring_run")
    videos = newest_videos(t.media_manifest, prefix)
    records = t.model_responses.join(videos.select("path"), "path", "left_semi")
    answers = latest_per_key(records, "path", ["scored_at", "response_id"])
    return publish_run(spark, classify_records(answers), t.video_metadata, target, ts)
