"""Plan shape: Python runs only where it must, filters reach the scan, fact-sized windows are
partitioned."""

from __future__ import annotations

import pytest

from reelscope.plans import audits, engagement, ingest, labels, star
from reelscope.sources.media import latest_batch_media

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN_ONLY = {
    "ingest_saved_responses": ingest.ingest_saved_responses,
    "fact_video_analytics": star.fact_video_analytics,
    "engagement_by_duration": engagement.engagement_by_duration,
    "top_videos_per_rating": engagement.top_videos_per_rating,
    "creator_engagement_summary": engagement.creator_engagement_summary,
    "posting_hour_engagement": engagement.posting_hour_engagement,
    "follower_changes": audits.follower_changes,
    "label_agreement": labels.label_agreement,
    "inter_rater_agreement": labels.inter_rater_agreement,
    "model_human_spearman": labels.model_human_spearman,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILT_IN_ONLY))
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(BUILT_IN_ONLY[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["top_videos_per_rating", "follower_changes", "posting_hour_engagement",
                                  "creator_engagement_summary"])
def test_no_single_partition_exchange(spark, sf001, name):
    # A window without PARTITION BY would gather all rows into one task.
    text = plan_text(BUILT_IN_ONLY[name](spark, sf001))
    assert "SinglePartition" not in text, name


def test_batch_prefix_reaches_the_scan(spark, sf001):
    manifest = spark.read.parquet(f"{sf001}/media_manifest.parquet")
    text = plan_text(latest_batch_media(manifest, "clips/"))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,clips/2024-9-30/)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(engagement.engagement_by_duration(spark, sf001))
    metadata_scans = [seg for seg in text.split("ReadSchema: ")[1:] if "scraped_at" in seg[:400] or "video_plays" in seg[:400]]
    assert all("user_signature" not in seg.split("\n")[0] for seg in metadata_scans)


def test_answers_are_parsed_once_per_record(spark, sf001):
    from pyspark.sql import functions as F

    from reelscope.functions.answers import answer_object
    from reelscope.operators.responses import accepted_results, classify_records

    responses = spark.read.parquet(f"{sf001}/model_responses.parquet")
    validity_only = plan_text(responses.select(answer_object(F.col("raw_response")).isNotNull())).count("parseJson")
    accepted = plan_text(accepted_results(classify_records(responses))).count("parseJson")
    assert 0 < accepted <= validity_only
