"""Iterative and model-based jobs against brute-force versions, and the live scoring run."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.operators.labels import rater_consensus
from reelscope.plans import approx, scoring


def test_consensus_matches_pandas_iteration(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/human_labels.parquet")
    consensus, raters = rater_consensus(labels, max_iter=20, tol=1e-9)
    h = labels.toPandas().drop_duplicates()
    h["metric"] = h["metric"].str.strip().str.lower()
    h = h.dropna(subset=["label"]).sort_values("labeled_at")
    latest = h.groupby(["video_id", "metric", "rater_id"], as_index=False).last()[["video_id", "metric", "rater_id", "label"]]
    latest["label"] = latest["label"].astype(float)
    w = pd.Series(1.0, index=latest["rater_id"].unique())
    prev = None
    for _ in range(20):
        latest["w"] = latest["rater_id"].map(w)
        cons = latest.assign(wl=latest["w"] * latest["label"]).groupby(["video_id", "metric"]).agg(s=("wl", "sum"), t=("w", "sum"))
        cons = cons["s"] / cons["t"]
        if prev is not None and (cons - prev).abs().max() < 1e-9:
            break
        prev = cons
        dev = latest.join(cons.rename("c"), on=["video_id", "metric"])
        mse = ((dev["label"] - dev["c"]) ** 2).groupby(dev["rater_id"]).mean()
        w = 1.0 / (1.0 + mse)
    got = {(r["video_id"], r["metric"]): r["consensus"] for r in consensus.collect()}
    assert len(got) == len(cons)
    for key, value in cons.items():
        assert abs(got[key] - value) < 1e-6


def test_profiles_cover_every_fully_rated_video(spark, sf001):
    out = approx.content_profile_clusters(spark, sf001, k=4).collect()
    from reelscope.plans.common import Tables

    current = Tables(spark, sf001).current()
    full = current.dropna(subset=list(rubric.RATING_FIELDS)).count()
    assert sum(r["videos"] for r in out) == full and len(out) == 4
    for r in out:
        assert all(r[f] is not None for f in rubric.RATING_FIELDS)


def _fixed_answer_factory():
    def score(request):
        # A made-up answer for the test: every rating 4, a fixed description.
        return json.dumps({f: ("made-up" if f == rubric.TEXT_FIELD else "4") for f in request["fields"]})

    return score


def test_scoring_run_scores_the_newest_batch_and_can_resume(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-")
    ts = datetime(2024, 10, 2, 21, 30, tzinfo=timezone.utc)
    fact = scoring.scoring_run(spark, sf001, _fixed_answer_factory, run_ts=ts, target=target)
    assert fact.count() > 0
    assert fact.where(F.col("ai_positivity") != 4).count() == 0
    saved = spark.read.parquet(f"{target}/responses")
    n_first = saved.count()
    newest = scoring.latest_batch_media(spark.read.parquet(f"{sf001}/media_manifest.parquet"), "clips/").count()
    assert n_first == newest
    # A resumed run scores nothing again: every newest-batch video already has a saved answer.
    scoring.scoring_run(spark, sf001, _fixed_answer_factory, run_ts=ts, target=target, skip_scored=True)
    assert spark.read.parquet(f"{target}/responses").count() == n_first


def test_sweep_logs_one_prediction_per_setting_video_and_metric(spark, sf001):
    target = tempfile.mkdtemp(prefix="sweep-") + "/log"
    log = scoring.sweep_settings(spark, sf001, _fixed_answer_factory, target=target)
    configs = spark.read.parquet(f"{sf001}/scoring_configs.parquet").count()
    manifest = spark.read.parquet(f"{sf001}/media_manifest.parquet")
    media = scoring.rated_media(manifest, spark.read.parquet(f"{sf001}/human_labels.parquet")).count()
    assert log.count() == configs * media * 2
    assert log.groupBy("config_id", "video_id", "metric").count().where(F.col("count") > 1).count() == 0
    assert set(r[0] for r in log.select("predicted").distinct().collect()) == {4}
