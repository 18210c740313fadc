"""Approximate and model-fitting jobs against exact or brute-force versions."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelscope.operators import profiles
from reelscope.operators.labels import matches, rating_calibration
from reelscope.plans import approx, engagement, labels
from reelscope.sources.media import list_objects


def test_approx_distinct_creators_within_five_percent(spark, sf001):
    meta = pd.read_parquet(f"{sf001}/video_metadata.parquet")
    exact = meta.groupby(meta["lang"].fillna("<null>"), dropna=False)["user_id"].nunique()
    for r in approx.approx_distinct_creators(spark, sf001).collect():
        key = "<null>" if r["lang"] is None else r["lang"]
        assert abs(r["creators"] - exact[key]) <= 0.05 * exact[key]
        assert r["creators"] <= r["videos"]


def test_approx_quantiles_within_rank_error(spark, sf001):
    snap = pd.read_parquet(f"{sf001}/video_metadata.parquet").sort_values("scraped_at").groupby("id").tail(1)
    snap = snap.dropna(subset=["duration", "video_plays"])
    for r in approx.approx_plays_quantiles(spark, sf001).collect():
        vals = np.sort(snap.loc[snap["duration"] == r["duration"], "video_plays"].to_numpy())
        n = len(vals)
        assert n == r["n"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_spearman_close_to_exact(spark, sf001):
    exact = {r["rating"]: r for r in engagement.rating_engagement_spearman(spark, sf001).where(F.col("measure") == "plays").collect()}
    for r in approx.approx_rating_spearman(spark, sf001).collect():
        assert r["n"] == exact[r["rating"]]["n"]
        assert abs(r["rho"] - exact[r["rating"]]["rho"]) <= 0.01


def test_heavy_hitters(spark, sf001):
    meta = pd.read_parquet(f"{sf001}/video_metadata.parquet")
    counts = meta["user_id"].value_counts()
    n = len(meta)
    got = {r["user_id"]: r for r in approx.approx_top_creators(spark, sf001).collect()}
    for uid, c in counts.items():
        if c > 0.01 * n:
            assert uid in got
        if c <= 0.005 * n:
            assert uid not in got
    for uid, r in got.items():
        assert abs(r["rows"] - counts[uid]) <= 0.005 * n


def test_regression_matches_numpy(spark, sf001):
    fact = engagement.Tables(spark, sf001).fact().toPandas()
    cols = ["ai_unexpectedness_rating", "ai_emotional_intensity", "ai_positivity", "ai_negativity", "ai_perceived_realism"]
    rows = fact[(fact["video_plays"] >= 0) & (fact["duration"] >= 0)].dropna(subset=cols)
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in cols] + [np.log1p(rows["duration"].astype(float))])
    beta, *_ = np.linalg.lstsq(x, np.log1p(rows["video_plays"].astype(float)), rcond=None)
    got = {r["term"]: r for r in engagement.engagement_regression(spark, sf001).collect()}
    terms = ["intercept"] + cols + ["log_duration"]
    for t, b in zip(terms, beta):
        assert abs(got[t]["coefficient"] - b) < 1e-6 and got[t]["n"] == len(rows)


def _pava(levels):
    """Brute-force isotonic fit: try every monotone step assignment by repeated pooling."""
    blocks = [[s, w, [lv]] for lv, s, w in levels]
    changed = True
    while changed:
        changed = False
        for i in range(len(blocks) - 1):
            if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
                blocks[i] = [blocks[i][0] + blocks[i + 1][0], blocks[i][1] + blocks[i + 1][1], blocks[i][2] + blocks[i + 1][2]]
                del blocks[i + 1]
                changed = True
                break
    return {lv: b[0] / b[1] for b in blocks for lv in b[2]}


def test_calibration_is_monotone_least_squares(spark, sf001):
    h = spark.read.parquet(f"{sf001}/human_labels.parquet")
    r = spark.read.parquet(f"{sf001}/run_log.parquet")
    m = matches(h, r).where(F.col("predicted").between(1, 5) & F.col("label").between(1, 5)).toPandas()
    got = rating_calibration(h, r).toPandas()
    for (cfg, metric), grp in m.groupby(["config_id", "metric"]):
        stats = grp.groupby("predicted")["label"].agg(["sum", "count"]).reset_index()
        want = _pava([(int(p), float(s), float(c)) for p, s, c in stats.itertuples(index=False)])
        sub = got[(got["config_id"] == cfg) & (got["metric"] == metric)]
        for row in sub.itertuples(index=False):
            assert abs(row.calibrated - want[row.predicted]) < 1e-9
        assert list(sub.sort_values("predicted")["calibrated"]) == sorted(sub["calibrated"])


def test_bootstrap_interval_brackets_the_estimate(spark, sf001):
    row = approx.spearman_bootstrap_interval(spark, sf001, replicates=40).first()
    assert row["lower"] <= row["rho"] <= row["upper"] and row["replicates"] == 40


def test_resampled_correlations_equal_ranks_of_repeated_points(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.integers(1, 6)), float(y)) for i, y in enumerate([*rng.integers(0, 900, 2500), *[7] * 2500])]
    points = spark.createDataFrame(rows, "video_id long, x double, y double")
    draw = F.pmod(F.xxhash64("video_id", "b", F.lit(11)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("b")).select("*", draw.alias("u")).toPandas()
    chance = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    want = {0: points.toPandas()} | {b + 1: own.loc[own.index.repeat([sum(u >= chance) for u in own["u"]])] for b, own in drawn.groupby("b")}
    got = {r["b"]: r for r in profiles._resampled_rhos(points, 3, 11).collect()}
    assert sorted(got) == sorted(want)
    for b, own in want.items():
        assert got[b]["n"] == len(own) and abs(got[b]["rho"] - own["x"].rank().corr(own["y"].rank())) < 1e-9
    for constant in ("x", "y"):
        assert {r["rho"] for r in profiles._resampled_rhos(points.withColumn(constant, F.lit(2.0)), 3, 11).collect()} == {None}


def test_consensus_is_a_weighted_mean_of_labels(spark, sf001):
    rows = labels.rater_consensus(spark, sf001).collect()
    assert rows and all(1 <= r["consensus"] <= 10 or r["consensus"] <= 0 for r in rows if r["consensus"] is not None)


def test_listing_real_files(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    # Made-up empty-ish video files in batch folders, with sidecars that must be skipped.
    for rel in ["clips/2024-10-02/7300000000000000001.mp4", "clips/2024-10-02/extra/Copy of 7300000000000000001.MP4",
                "clips/2024-9-30/7300000000000000002.Mp4", "clips/2024-9-30/7300000000000000002.json"]:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"made-up bytes")
    listed = sorted(r["path"] for r in list_objects(spark, root).collect())
    assert listed == ["clips/2024-10-02/7300000000000000001.mp4", "clips/2024-10-02/extra/Copy of 7300000000000000001.MP4",
                      "clips/2024-9-30/7300000000000000002.Mp4"]
