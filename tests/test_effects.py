"""Effects of knowledge text and ratings against plain Python, and the validation run against its parts."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from math import log1p, sqrt
from statistics import mean, stdev

import numpy as np
import pytest

from reelscope import rubric
from reelscope.operators.current import keyed_snapshot
from reelscope.plans import audits, effects, labels
from reelscope.plans.common import Tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def tables_dir(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@FOLDERS
def test_knowledge_text(spark, folder):
    t = Tables(spark, tables_dir(folder))
    informed = {r["config_id"]: bool((r["context_text"] or "").strip()) for r in t.scoring_configs.collect()}
    predictions = defaultdict(list)
    for r in set(t.run_log.collect()):
        if r["predicted"] is not None and r["config_id"] in informed:
            predictions[r["video_id"], r["metric"]].append((informed[r["config_id"]], r["predicted"]))
    errors = defaultdict(list)
    for r in set(t.human_labels.collect()):
        metric = re.sub(r"^\s+|\s+$", "", r["metric"]).lower()
        if r["label"] is not None:
            sides = [[abs(p - r["label"]) for has, p in predictions[r["video_id"], metric] if has == side] for side in (True, False)]
            if all(sides):
                errors[metric].append((mean(sides[0]), mean(sides[1])))
    got = {r["metric"]: r for r in effects.knowledge_text_effect(spark, tables_dir(folder)).collect()}
    assert sorted(got) == sorted(m for _, m in rubric.FOCUS_RATINGS)
    for metric, row in got.items():
        pairs = errors[metric]
        assert row["n"] == len(pairs)
        assert row["error_with"] == (pytest.approx(mean(a for a, _ in pairs)) if pairs else None)
        assert row["error_without"] == (pytest.approx(mean(b for _, b in pairs)) if pairs else None)
        assert row["std_error"] == (pytest.approx(stdev(a - b for a, b in pairs) / sqrt(len(pairs))) if len(pairs) > 1 else None)


@FOLDERS
def test_slopes_within_creators(spark, folder):
    t = Tables(spark, tables_dir(folder))
    current = {r["video_id"]: r for r in t.current().collect()}
    videos = [r for r in keyed_snapshot(t.video_metadata).collect() if r["video_id"] in current and (r["video_plays"] or 0) >= 0 and r["video_plays"] is not None]
    got = {r["field"]: r for r in effects.rating_effect_within_creator(spark, tables_dir(folder)).collect()}
    assert len(got) == 10
    for field, row in got.items():
        points = defaultdict(list)
        for r in videos:
            if (x := current[r["video_id"]][field]) is not None:
                points[r["user_id"]].append((float(x), log1p(r["video_plays"])))
        groups = [np.array(p) for p in points.values() if len(p) > 1]
        assert (row["creators"], row["n"]) == (len(groups), sum(map(len, groups)))
        for name, centred in (("within_slope", [g - g.mean(0) for g in groups]),
                              ("pooled_slope", [np.concatenate(groups) - np.concatenate(groups).mean(0)] if groups else [])):
            x, y = np.concatenate(centred).T if centred else (np.zeros(0), np.zeros(0))
            assert row[name] == (pytest.approx((x @ y) / (x @ x), rel=1e-7, abs=1e-12) if x @ x > 0 else None)


def test_validation_run(spark, sf001, tmp_path):
    rows = effects.validation_run(spark, sf001, target=str(tmp_path / "run")).collect()
    best = labels.best_settings(spark, sf001).where("rank = 1").first()
    assert sorted(r["path"] for r in rows) == sorted(r["path"] for r in audits.resume_unscored_media(spark, sf001).collect())
    assert {(r["config_id"], r["prompt_version"], r["temperature"], r["mime_type"]) for r in rows} == {
        (best["config_id"], best["prompt_version"], best["temperature"], "video/mp4")}
    assert all(r["uri"].endswith("/" + r["path"]) and "://" in r["uri"] for r in rows)
    for name in ("label_agreement", "label_discrepancies", "best_settings"):
        assert spark.read.parquet(str(tmp_path / "run" / name)).count() == getattr(labels, name)(spark, sf001).count()
    assert effects.validation_run(spark, sf001, min_coverage=1.1).count() == 0
