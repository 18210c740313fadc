"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from reelscope.plans import audits, engagement, ingest, insights, labels, pipeline, sinks, star, streams
from reelscope.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

T = datetime(2024, 10, 2, 21, 30, tzinfo=timezone.utc)

JOBS = {
    "metadata_at_scoring": insights.metadata_at_scoring,
    "creator_history": insights.creator_history,
    "model_error_groups": insights.model_error_groups,
    "list_batches": ingest.list_batches,
    "scan_media": ingest.scan_media,
    "latest_batch_media": ingest.latest_batch_media,
    "scan_metadata": ingest.scan_metadata,
    "with_video_id": ingest.with_video_id,
    "parse_responses": ingest.parse_responses,
    "coerce_ratings": ingest.coerce_ratings,
    "normalize_analysis": ingest.normalize_analysis,
    "split_results": ingest.split_results,
    "ingest_saved_responses": ingest.ingest_saved_responses,
    "with_audit_columns": lambda s, d: star.with_audit_columns(s, d, run_ts=T),
    "dim_lang": lambda s, d: star.dim_lang(s, d, run_ts=T),
    "dim_user": lambda s, d: star.dim_user(s, d, run_ts=T),
    "dim_video": lambda s, d: star.dim_video(s, d, run_ts=T),
    "fact_video_analytics": lambda s, d: star.fact_video_analytics(s, d, run_ts=T),
    "publish_star": lambda s, d: sinks.publish_star(s, d, run_ts=T),
    "replay_scoring_run": lambda s, d: pipeline.replay_scoring_run(s, d, run_ts=T),
    "append_results": sinks.append_results,
    "append_stamped": lambda s, d: sinks.append_stamped(s, d, run_ts=T),
    "upsert_ai_results": sinks.upsert_ai_results,
    "latest_metadata_snapshot": sinks.latest_metadata_snapshot,
    "resume_unscored_media": audits.resume_unscored_media,
    "engagement_by_duration": engagement.engagement_by_duration,
    "peak_engagement_duration": engagement.peak_engagement_duration,
    "engagement_by_rating_level": engagement.engagement_by_rating_level,
    "rating_engagement_points": engagement.rating_engagement_points,
    "rating_engagement_spearman": engagement.rating_engagement_spearman,
    "rating_engagement_trend": engagement.rating_engagement_trend,
    "engagement_rates": engagement.engagement_rates,
    "top_videos_per_rating": engagement.top_videos_per_rating,
    "engagement_rollup": engagement.engagement_rollup,
    "posting_hour_engagement": engagement.posting_hour_engagement,
    "language_engagement_summary": engagement.language_engagement_summary,
    "creator_engagement_summary": engagement.creator_engagement_summary,
    "hashtag_engagement": engagement.hashtag_engagement,
    "rating_correlation_matrix": engagement.rating_correlation_matrix,
    "batch_inventory": audits.batch_inventory,
    "scoring_error_summary": audits.scoring_error_summary,
    "rubric_field_coverage": audits.rubric_field_coverage,
    "off_scale_ratings": audits.off_scale_ratings,
    "rating_distribution": audits.rating_distribution,
    "follower_changes": audits.follower_changes,
    "scoring_lag_by_batch": audits.scoring_lag_by_batch,
    "scored_without_metadata": audits.scored_without_metadata,
    "metadata_without_media": audits.metadata_without_media,
    "duplicate_results": audits.duplicate_results,
    "metadata_validation": audits.metadata_validation,
    "label_discrepancies": labels.label_discrepancies,
    "label_agreement": labels.label_agreement,
    "best_settings": labels.best_settings,
    "label_coverage": labels.label_coverage,
    "inter_rater_agreement": labels.inter_rater_agreement,
    "label_confusion_matrix": labels.label_confusion_matrix,
    "model_human_spearman": labels.model_human_spearman,
    "stream_media_discovery": streams.stream_media_discovery,
    "stream_response_ingest": streams.stream_response_ingest,
    "stream_scoring_health": streams.stream_scoring_health,
    "stream_latest_metadata": streams.stream_latest_metadata,
    "stream_label_agreement": streams.stream_label_agreement,
    "stream_daily_uploads": streams.stream_daily_uploads,
    "rejects_by_reason": audits.rejects_by_reason,
    "scoring_throughput": audits.scoring_throughput,
    "twist_timing_engagement": insights.twist_timing_engagement,
    "expectation_gap_engagement": insights.expectation_gap_engagement,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), REFERENCE_SQL[name], odd)
