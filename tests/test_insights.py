"""Forecasts, fitted curves, significance tests and stopped runs, against brute force and planted cases."""

from __future__ import annotations

import itertools
import json
import os
import random
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.ids import lenient_long, video_id_from_path
from reelscope.operators import curves, reach, themes, validation
from reelscope.plans import insights, scoring
from reelscope.session import read_table
from reelscope.streaming import jobs
from reelscope.streaming.sources import parquet_stream
from tests.test_streaming import split_into_files


def test_one_peak_fit_equals_the_best_of_all_partitions():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 7)
        values = np.array([rng.choice([0.0, 1.0, 2.0, 5.0]) for _ in range(n)])
        weights = np.array([float(rng.randint(1, 4)) for _ in range(n)])
        found = []
        for cuts in itertools.product([False, True], repeat=n - 1):
            blocks = np.cumsum([0, *cuts])
            level = np.array([np.average(values[blocks == b], weights=weights[blocks == b]) for b in range(blocks[-1] + 1)])
            top = int(level.argmax())
            if (np.diff(level[: top + 1]) >= 0).all() and (np.diff(level[top:]) <= 0).all():
                curve = level[blocks]
                found.append((round(float((weights * (values - curve) ** 2).sum()), 9), int(np.argmax(curve >= curve.max() - 1e-9)), curve.tolist()))
        assert curves.one_peak_fit(values, weights) == pytest.approx(min(found)[2])


def test_a_lucky_video_of_a_rare_length_is_not_the_peak(spark):
    rows = [(d, p) for d, p in ((10, 100), (20, 900), (30, 300)) for _ in range(500)] + [(90, 10**7), (None, 5), (20, None), (20, -1)]
    table = spark.createDataFrame(rows, "duration bigint, video_plays bigint")
    found = {r["duration"]: r for r in curves.duration_curve(table, ("plays",)).collect()}
    assert [d for d, r in found.items() if r["peak"]] == [20]
    assert (found[20]["n"], found[90]["mean_log"]) == (500, pytest.approx(np.log1p(10**7)))


def test_sign_flips_equal_full_enumeration():
    rng = np.random.default_rng(3)
    for n in (1, 9, 18):
        values = rng.choice([0.0, 0.5, 1.0, 1.5, -0.5], n)
        signs = np.array(list(itertools.product([-1, 1], repeat=n)))
        expected = np.mean(np.abs(signs @ values) >= abs(values.sum()) - 1e-9)
        sizes, counts = np.unique(np.abs(values), return_counts=True)
        assert validation.sign_flip_p_value(sizes, counts, abs(values.sum()), 5) == pytest.approx(expected, abs=0.005)


def ratings(spark, predicted):
    """Human ratings of 3 for every video, and the given predictions as (setting, video, value)."""
    videos = sorted({v for _, v, _ in predicted})
    human = spark.createDataFrame([(v, rubric.NUMERIC_FIELDS[0], 3, 1) for v in videos], "video_id bigint, metric string, label bigint, rater_id bigint")
    made = spark.createDataFrame([(c, v, rubric.NUMERIC_FIELDS[0], p) for c, v, p in predicted], "config_id bigint, video_id bigint, metric string, predicted bigint")
    return human.withColumn("labeled_at", F.lit("2024-01-01").cast("timestamp")), made.withColumn("logged_at", F.lit("2024-01-01").cast("timestamp"))


def test_significance_tells_better_from_luckier(spark):
    rng = random.Random(4)
    predicted = [(1, v, 3 + (v % 10 == 0)) for v in range(200)]
    predicted += [(2, v, 3 + (v % 10 == 1)) for v in range(200)] + [(3, v, rng.choice([3, 4, 5])) for v in range(200)]
    human, log = ratings(spark, predicted)
    configs = spark.createDataFrame([(c,) for c in (1, 2, 3, 4)], "config_id bigint")
    best = spark.createDataFrame([(1, 1)], "rank bigint, config_id bigint")
    found = {r["config_id"]: r for r in validation.setting_significance(human, log, configs, best).collect()}
    assert sorted(found) == [2, 3, 4]
    assert found[2]["p_value"] > 0.9 and found[3]["p_adjusted"] < 0.001
    assert (found[4]["n"], found[4]["p_value"], found[4]["p_adjusted"]) == (0, None, None)
    assert validation.setting_significance(human, log, configs, best.limit(0)).count() == 0


def test_error_groups_show_a_planted_one_and_no_noise(spark):
    rng = random.Random(5)
    videos = [(v, rng.choice(["en", "de", None]), rng.choice([5, 15, 45]), rng.choice([10, 5000])) for v in range(900)]
    table = spark.createDataFrame(videos, "video_id bigint, lang string, duration bigint, user_followers bigint")

    def groups(error):
        human, log = ratings(spark, [(1, v[0], 3 + error(v)) for v in videos])
        return validation.model_error_groups(human, log, table).orderBy(F.desc("z")).collect()

    planted = groups(lambda v: rng.choice([0, 1]) + 2 * (v[1] == "de" and v[2] == 15))
    assert (planted[0]["attributes"], planted[0]["lang"], planted[0]["length_from"]) == ("lang+length_from", "de", 10)
    assert planted[0]["unusual"]
    assert not any(r["unusual"] for r in groups(lambda v: rng.choice([0, 1])))


def test_halving_finds_the_winner_with_half_the_calls(spark):
    rng = random.Random(6)
    settings = range(1, 9)
    answers = {(c, v): 3 if rng.random() < c / 8 else 5 for c in settings for v in range(160)}
    human, log = ratings(spark, [(c, v, p) for (c, v), p in answers.items()])
    calls = []

    def ask(config_ids, videos):
        ids = [r["video_id"] for r in videos.collect()]
        calls.extend((c, v) for c in config_ids for v in ids)
        return log.where(F.col("config_id").isin(config_ids)).join(videos, "video_id", "left_semi")

    rows = validation.halving_sweep(human, spark.createDataFrame([(c,) for c in settings], "config_id bigint"), ask).collect()
    assert len(calls) == len(set(calls)) == sum(r["asked"] for r in rows) <= len(answers) / 2
    order, left = sorted(range(160), key=lambda v: str(v)[::-1]), list(settings)
    for number in range(1, 5):
        videos = order[: -(-160 // 2 ** (4 - number))]
        error = {c: sum(abs(answers[c, v] - 3) for v in videos) / len(videos) for c in left}
        left.sort(key=lambda c: (error[c], c))
        own = sorted((r for r in rows if r["round"] == number), key=lambda r: r["rank"])
        assert [(r["config_id"], r["videos"], r["mae"]) for r in own] == [(c, len(videos), pytest.approx(error[c])) for c in left]
        left = left[: -(-len(left) // 2)]
    assert own[0]["config_id"] == 8


def test_reach_forecast_beats_the_constant_and_ignores_later_plays(spark, sf001, tmp_path):
    target = str(tmp_path / "reach")
    forecast = insights.reach_forecast(spark, sf001, target=target)
    assert forecast.where("predicted is null or predicted < 0 or isnan(predicted)").count() == 0
    errors = spark.read.parquet(f"{target}/errors").first()
    assert errors["error"] <= 0.9 * errors["constant_error"]
    ratings = [r["field"] for r in read_table(spark, sf001, "rubric_fields").where("kind = 'rating'").collect()]
    video = {r: 3 for r in ratings} | {"video_id": 1, "duration": 20, "lang": None, "user_followers": None}
    table = spark.createDataFrame([video | {"video_plays": p} for p in (0, 10**9)], ", ".join(
        f"{c} {'string' if c == 'lang' else 'bigint'}" for c in [*video, "video_plays"]))
    a, b = reach.forecast_reach(table, sorted(ratings, key=ratings.index), f"{target}/model").select("predicted").collect()
    assert a == b


class Stopped(Exception):
    """Ends a run on purpose."""


def test_a_stopped_run_keeps_its_answers(spark, tmp_path):
    calls, saved = str(tmp_path / "calls"), str(tmp_path / "saved")
    os.mkdir(calls)

    def factory():
        def score(request):
            open(os.path.join(calls, f"{request['path']}-{uuid.uuid4().hex}"), "w").close()
            return "{}"
        return score

    def stop(done):
        if done >= 50:
            raise Stopped

    requests = spark.createDataFrame([(f"v{i}",) for i in range(100)], "path string")
    with pytest.raises(Stopped):
        scoring.score_in_portions(requests, factory, saved, run=1, portion=10, after_portion=stop)
    first = scoring.saved_answers(spark, saved).count()
    assert 50 <= first < 100 and len(os.listdir(calls)) == first
    scoring.score_in_portions(requests, factory, saved, run=2, portion=10)
    assert sorted(x.split("-")[0] for x in os.listdir(calls)) == sorted(f"v{i}" for i in range(100))
    assert {r["run"]: r["count"] for r in scoring.saved_answers(spark, saved).groupBy("run").count().collect()} == {1: first, 2: 100 - first}


def test_a_sweep_tells_the_scorer_its_model_and_prompt(spark, sf001):
    def factory():
        # Made-up answers for the test that depend on the prompt version alone.
        return lambda request: json.dumps({f: str(1 + int(request["prompt_version"].strip("p")) % 5) for f in request["fields"]} | {"m": request["model_name"]})

    log = scoring.sweep_settings(spark, sf001, factory)
    versions = read_table(spark, sf001, "scoring_configs").select("config_id", F.trim("prompt_version").alias("version"))
    rows = log.join(versions, "config_id").select("version", "predicted").distinct().collect()
    assert len(rows) > 1 and all(r["predicted"] == 1 + int(r["version"].strip("p")) % 5 for r in rows)


def test_ids_that_end_in_a_line_break_are_refused(spark):
    row = spark.createDataFrame([("123\n", "a/123\n.mp4", "123")], "id string, path string, good string")
    assert tuple(row.select(lenient_long("id"), video_id_from_path("path"), lenient_long("good")).first()) == (None, None, 123)


def test_daily_uploads_count_once_when_stopped_between_two_writes(spark, sf001, monkeypatch):
    source = split_into_files(spark, sf001, "video_metadata", 2)
    targets = [tempfile.mkdtemp(prefix="daily-") for _ in range(2)]
    jobs.start_daily_uploads(parquet_stream(spark, source, max_files_per_trigger=1), targets[0]).awaitTermination()
    merge = jobs.VersionedTable.merge

    def stop(*_):
        raise Stopped("between totals and snapshot")

    monkeypatch.setattr(jobs.VersionedTable, "merge", stop)
    with pytest.raises(Exception, match="between totals and snapshot"):
        jobs.start_daily_uploads(parquet_stream(spark, source, max_files_per_trigger=1), targets[1]).awaitTermination()
    monkeypatch.setattr(jobs.VersionedTable, "merge", merge)
    jobs.start_daily_uploads(parquet_stream(spark, source, max_files_per_trigger=1), targets[1]).awaitTermination()
    clean, stopped = (sorted(map(str, jobs.read_daily_uploads(spark, t).collect())) for t in targets)
    assert clean == stopped


def test_planted_themes_are_found_again(spark):
    # Descriptions are made up for the test.
    rng = random.Random(4)
    topics = (["cat", "jumps", "window", "glass", "paw"], ["cake", "cuts", "shoe", "knife", "frosting"],
              ["dancer", "mask", "grandmother", "stage", "reveals"], ["car", "drives", "river", "boat", "floats"])
    rows = [(i, " ".join(["the video shows", *rng.sample(topics[i % 4], 3), rng.choice(["quickly", "slowly"])]), 3) for i in range(400)]
    rows += [(400, None, 1), (401, "N/A", 1), (402, " ", 1), (403, "unheard", 2)]
    current = spark.createDataFrame(rows, f"video_id long, {rubric.TEXT_FIELD} string, ai_unexpectedness_rating long")
    found, terms = themes.video_themes(current, k=4)
    theme = {r["video_id"]: r["theme"] for r in found.collect()}
    assert len(theme) == 401 and theme[403] == 0
    assert len({(i % 4, theme[i]) for i in range(400)}) == 4 == len({theme[i] for i in range(400)})
    told = {r["theme"]: set(r["terms"][:5]) for r in terms.collect()}
    assert all(told[theme[i]] == set(topics[i]) for i in range(4))
    snapshot = spark.createDataFrame([(i, 100 * (i % 4), 1, 1, 1) for i in range(300)], "video_id long, video_plays long, video_likes long, video_shares long, video_comments long")
    compared = {r["theme"]: r for r in themes.twist_themes(snapshot, current, k=4).collect()}
    assert [compared[theme[i]]["mean_plays"] for i in range(4)] == [0, 100, 200, 300] and compared[0]["terms"] == []
    assert themes.twist_themes(snapshot, current.limit(0)).count() == 0


def test_themes_read_the_answers_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Descriptions are made up for the test.
    columns = f"video_id long, {rubric.TEXT_FIELD} string, ai_unexpectedness_rating long"
    rows = [(i, ["the cat jumps", "a cake falls", "cars float away"][i % 3], 3) for i in range(60)]
    current = spark.createDataFrame(rows, columns).mapInArrow(seen, columns)
    snapshot = spark.createDataFrame([(1, 5, 1, 1, 1)], "video_id long, video_plays long, video_likes long, video_shares long, video_comments long")
    assert sum(r["videos"] for r in themes.twist_themes(snapshot, current, k=3).collect()) == 60
    assert read.value == 60
