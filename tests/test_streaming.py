"""Streams stopped part-way and restarted end with the same rows as one batch pass."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelscope.operators.current import latest_metadata_snapshot
from reelscope.operators.labels import label_agreement
from reelscope.operators.responses import ingest_saved_responses
from reelscope.plans import streams
from reelscope.streaming import jobs as J
from reelscope.streaming.sources import parquet_stream
from tests.compare import _sort_key


def split_into_files(spark, folder, name, parts):
    """Write a table as ``parts`` files of consecutive rows, standing for arrivals over time."""
    out = tempfile.mkdtemp(prefix=f"{name}-arrivals-")
    rows = spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
    step = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows.iloc[i * step:(i + 1) * step]
        if len(chunk):
            chunk.to_parquet(os.path.join(out, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us")
    return out


def run_in_two_goes(spark, source_dir, start, target, *extra):
    # First go: only the first half of the files exist; second go: the rest arrive, same checkpoint.
    files = sorted(os.listdir(source_dir))
    staging = tempfile.mkdtemp(prefix="staging-")
    for f in files:
        os.rename(os.path.join(source_dir, f), os.path.join(staging, f))
    half = len(files) // 2
    for f in files[:half]:
        os.rename(os.path.join(staging, f), os.path.join(source_dir, f))
    start(parquet_stream(spark, source_dir, max_files_per_trigger=1), *extra, target).awaitTermination()
    for f in files[half:]:
        os.rename(os.path.join(staging, f), os.path.join(source_dir, f))
    start(parquet_stream(spark, source_dir, max_files_per_trigger=1), *extra, target).awaitTermination()


def test_response_ingest_restart_loses_and_repeats_nothing(spark, sf001):
    src = split_into_files(spark, sf001, "model_responses", 6)
    target = tempfile.mkdtemp(prefix="ingest-")
    run_in_two_goes(spark, src, J.start_response_ingest, target)
    got = J.read_response_ingest(spark, target)
    want = ingest_saved_responses(spark.read.parquet(f"{sf001}/model_responses.parquet"))
    assert sorted(map(tuple, got.collect()), key=_sort_key) == sorted(map(tuple, want.collect()), key=_sort_key)


def test_latest_metadata_restart_matches_batch_snapshot(spark, sf001):
    src = split_into_files(spark, sf001, "video_metadata", 4)
    target = tempfile.mkdtemp(prefix="snapshot-")
    run_in_two_goes(spark, src, J.start_latest_metadata, target)
    got = J.read_latest_metadata(spark, target)
    want = latest_metadata_snapshot(spark.read.parquet(f"{sf001}/video_metadata.parquet"))
    assert sorted(map(tuple, got.collect()), key=_sort_key) == sorted(map(tuple, want.collect()), key=_sort_key)


def test_daily_uploads_restart_matches_one_pass(spark, sf001):
    from tests.compare import assert_same
    from reelscope.plans.reference_sql import STREAM_DAILY_UPLOADS

    src = split_into_files(spark, sf001, "video_metadata", 4)
    target = tempfile.mkdtemp(prefix="daily-")
    run_in_two_goes(spark, src, J.start_daily_uploads, target)
    assert_same(J.read_daily_uploads(spark, target), STREAM_DAILY_UPLOADS, sf001)


def test_label_agreement_restart_matches_batch(spark, sf001):
    src = split_into_files(spark, sf001, "run_log", 4)
    target = tempfile.mkdtemp(prefix="agreement-")
    labels = spark.read.parquet(f"{sf001}/human_labels.parquet")
    configs = spark.read.parquet(f"{sf001}/scoring_configs.parquet")

    def start(stream, target_):
        return J.start_label_agreement(stream, labels, configs, target_)

    run_in_two_goes(spark, src, start, target)
    got = {(r["config_id"], r["metric"]): r for r in J.read_label_agreement(spark, target).collect()}
    want = label_agreement(labels, spark.read.parquet(f"{sf001}/run_log.parquet"), configs).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w["config_id"], w["metric"])]
        assert (g["n_labels"], g["n"]) == (w["n_labels"], w["n"])
        for c in ("coverage", "mae", "bias", "exact_rate"):
            assert (g[c] is None and w[c] is None) or abs(g[c] - w[c]) < 1e-9


def test_media_discovery_emits_each_path_once(spark, sf001):
    src = split_into_files(spark, sf001, "media_manifest", 5)
    target = tempfile.mkdtemp(prefix="discovery-")
    run_in_two_goes(spark, src, J.start_media_discovery, target)
    got = J.read_media_discovery(spark, target)
    assert got.count() == got.select("path").distinct().count()
    want = spark.read.parquet(f"{sf001}/media_manifest.parquet")
    from pyspark.sql import functions as F

    expected = want.where(F.col("path").startswith("clips/") & F.lower("path").endswith(".mp4")).count()
    assert got.count() == expected


def test_scoring_health_restart_matches_one_pass(spark, sf001):
    from tests.compare import assert_same
    from reelscope.plans.reference_sql import STREAM_SCORING_HEALTH

    src = split_into_files(spark, sf001, "model_responses", 4)
    target = tempfile.mkdtemp(prefix="health-")
    run_in_two_goes(spark, src, J.start_scoring_health, target)
    assert_same(J.read_scoring_health(spark, target), STREAM_SCORING_HEALTH, sf001)


FOLDER_STREAMS = {
    "stream_scoring_health": ["model_responses"],
    "stream_latest_metadata": ["video_metadata"],
    "stream_response_ingest": ["model_responses"],
    "stream_media_discovery": ["media_manifest"],
    "stream_label_agreement": ["run_log", "human_labels", "scoring_configs"],
    "stream_daily_uploads": ["video_metadata"],
}


@pytest.mark.parametrize("query", FOLDER_STREAMS)
def test_table_in_a_folder_of_part_files_streams_like_one_file(spark, sf001, query):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in FOLDER_STREAMS[query]:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got, want = (getattr(streams, query)(spark, tables).collect() for tables in (folder, sf001))
    assert len(want) > 0
    assert sorted(map(tuple, got), key=_sort_key) == sorted(map(tuple, want), key=_sort_key)
