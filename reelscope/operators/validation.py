"""Tests of the model against human ratings: which setting is really better, and on which videos it errs."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.labels import matches

_HUMAN_ROW = ["video_id", "metric", "rater_id", "labeled_at", "label"]
_ENUMERATED = 16
_DRAWS = 200_000

log = logging.getLogger(__name__)


def sign_flip_p_value(sizes: np.ndarray, counts: np.ndarray, distance: float, seed: int) -> float:
    """The share of all ways to choose signs for numbers whose sum is at least ``distance`` from 0.

    ``counts`` says how often each of ``sizes`` occurs. Up to 16 numbers all ways are tried. Of more, 200,000
    are drawn, which leaves a standard error of 0.0011 at most; equal numbers take one binomial draw together.
    """
    reach = distance - 1e-9 * (1 + distance)
    if counts.sum() <= _ENUMERATED:
        sums = np.zeros(1)
        for size in np.repeat(sizes, counts):
            sums = np.concatenate([sums + size, sums - size])
    else:
        rng, sums = np.random.default_rng(seed), np.zeros(_DRAWS)
        for size, count in zip(sizes.tolist(), counts.tolist()):
            sums += size * (2 * rng.binomial(count, 0.5, _DRAWS) - count)
    return float(np.mean(np.abs(sums) >= reach))


def setting_significance(human_labels: DataFrame, run_log: DataFrame, configs: DataFrame, best: DataFrame) -> DataFrame:
    """``config_id, n, mean_difference, p_value, p_adjusted``: each setting against the best one.

    ``best`` holds the ranked settings. Both settings of a comparison are judged by the same human rows. A
    video's difference is its mean absolute error under the setting less that under the best one; the p-value
    is that of a paired sign-flip test over videos, adjusted for the number of settings by Holm's method.
    """
    winner = best.where("rank = 1").select("config_id").first()
    others = configs.select("config_id").where(F.col("config_id") != (winner["config_id"] if winner else None))
    errors = matches(human_labels, run_log).groupBy("config_id", *_HUMAN_ROW).agg(
        F.sum(F.abs(F.col("predicted") - F.col("label"))).alias("error"), F.count("*").alias("n"))
    own = errors.where(F.col("config_id") == (winner["config_id"] if winner else None)).select(
        *_HUMAN_ROW, F.col("error").alias("best_error"), F.col("n").alias("best_n"))
    videos = errors.join(others, "config_id").join(own, _HUMAN_ROW).groupBy("config_id", "video_id").agg(
        (F.sum("error") / F.sum("n") - F.sum("best_error") / F.sum("best_n")).alias("difference"))
    # Errors are means of a few whole numbers, so there are few different values.
    values = videos.groupBy("config_id", F.round("difference", 12).alias("difference")).agg(F.count("*").alias("videos"))

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("difference")
        total, n = float((rows["difference"] * rows["videos"]).sum()), int(rows["videos"].sum())
        sizes = rows.assign(size=rows["difference"].abs()).groupby("size")["videos"].sum()
        config_id = int(rows["config_id"].iloc[0])
        p = sign_flip_p_value(sizes.index.to_numpy(), sizes.to_numpy(), abs(total), abs(config_id))
        return pd.DataFrame({"config_id": [config_id], "n": [n], "mean_difference": [total / n], "p_value": [p]})

    tested = values.groupBy("config_id").applyInPandas(test, "config_id bigint, n bigint, mean_difference double, p_value double")
    # One row per setting: a small table, so windows over all of it are cheap.
    by_p = Window.orderBy("p_value", "config_id")
    step = F.col("p_value") * (F.count("*").over(Window.partitionBy()) - F.row_number().over(by_p) + 1)
    tested = tested.withColumn("step", step).withColumn("p_adjusted", F.least(F.lit(1.0), F.max("step").over(by_p))).drop("step")
    return others.join(tested, "config_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def _floor_of(value: str, bounds: tuple[int, ...]):
    """The greatest of ``bounds`` that is not above a column, else NULL."""
    return F.array_max(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(value))).cast("bigint")


def model_error_groups(human_labels: DataFrame, run_log: DataFrame, keyed_snapshot: DataFrame, min_videos: int = 20,
                       min_z: float = 4.0) -> DataFrame:
    """Groups of videos by language, length and audience, with the model's error in and outside of each.

    A video's error is its mean absolute difference from human ratings, over all settings and metrics. ``z``
    compares a group's mean error with that of all other videos; ``unusual`` marks values of ``min_z`` and more.
    Totals of all combinations come from one pass, and each group's rest is the grand total less the group.
    """
    errors = matches(human_labels, run_log).groupBy("video_id").agg(F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("e"))
    videos = keyed_snapshot.select("video_id", "lang", _floor_of("duration", (0, 10, 20, 30, 60)).alias("length_from"),
                                   _floor_of("user_followers", (0, 1000, 10_000, 100_000)).alias("followers_from"))
    rows = videos.where("length_from is not null and followers_from is not null").join(errors, "video_id")
    names = ["lang", "length_from", "followers_from"]
    sums = rows.cube(*names).agg(*[F.grouping(n).alias(f"all_{n}") for n in names], F.count("*").alias("videos"),
                                 F.sum("e").alias("total"), F.sum(F.col("e") * F.col("e")).alias("squares"))
    whole = F.expr("all_lang + all_length_from + all_followers_from = 3")
    every = {c: F.max(F.when(whole, F.col(c))).over(Window.partitionBy()) for c in ("videos", "total", "squares")}
    # At most a few hundred groups for each language.
    groups = sums.withColumns({f"rest_{c}": every[c] - F.col(c) for c in every}).where(~whole & (F.col("videos") >= min_videos))

    def spread(n: str, total: str, squares: str) -> Column:
        """Sample variance over count; rounding errors count as 0."""
        variance = F.try_divide(F.col(squares) - F.try_divide(F.col(total) * F.col(total), F.col(n)), F.col(n) - 1)
        return F.when(variance > 1e-12, variance / F.col(n)).otherwise(0.0)

    groups = groups.withColumns({
        "error": F.col("total") / F.col("videos"),
        "rest_error": F.try_divide(F.col("rest_total"), F.col("rest_videos")),
        "root": F.when((F.col("rest_videos") >= 2) & (F.col("videos") >= 2), F.sqrt(
            spread("videos", "total", "squares") + spread("rest_videos", "rest_total", "rest_squares"))),
    })
    z = F.try_divide(F.col("error") - F.col("rest_error"), F.col("root"))
    attributes = F.concat_ws("+", *[F.when(F.col(f"all_{n}") == 0, F.lit(n)) for n in names])
    return groups.select(attributes.alias("attributes"), *names, "videos", "error", "rest_error", z.alias("z"),
                         F.coalesce(z >= min_z, F.lit(False)).alias("unusual"))


def halving_sweep(human_labels: DataFrame, configs: DataFrame, ask: Callable[[list[int], DataFrame], DataFrame],
                  rounds: int = 4) -> DataFrame:
    """``round, config_id, videos, asked, n, mae, rank``: find the best setting with few model calls.

    All settings are tried on a small part of the rated videos; in each further round the better half goes on
    with twice as many. ``ask(config_ids, videos)`` gets predictions (``config_id, video_id, metric, predicted,
    logged_at``) for new videos only; they are written before use, so that no call is made twice. The first
    setting of the last round wins. The winner and the share of calls saved are logged.
    """
    spark = human_labels.sparkSession
    rated = human_labels.where("label is not null").select("video_id").distinct().withColumn(
        "turned", F.reverse(F.col("video_id").cast("string"))).checkpoint()
    total = rated.count()
    left = [r["config_id"] for r in configs.select("config_id").orderBy("config_id").collect()]
    everything, done, used, seen, rows = len(left) * total, None, 0, "", []
    for number in range(1, rounds + 1):
        videos = -(-total // 2 ** (rounds - number))
        last = rated.orderBy("turned").limit(videos).agg(F.max("turned")).first()[0] or ""
        new = rated.where((F.col("turned") > seen) & (F.col("turned") <= last)).select("video_id")
        answers = ask(left, new).select("config_id", "video_id", "metric", "predicted", "logged_at").checkpoint()
        done = answers if done is None else done.union(answers)
        found = matches(human_labels, done.where(F.col("config_id").isin(left))).groupBy("config_id").agg(
            F.count("*").alias("n"), F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("mae")).collect()
        scores = {r["config_id"]: (r["n"], r["mae"]) for r in found}
        left.sort(key=lambda c: (c not in scores, scores.get(c, (0, 0))[1], c))
        rows += [(number, c, videos, videos - used, *scores.get(c, (0, None)), i) for i, c in enumerate(left, 1)]
        used, seen = videos, last
        winner, left = left[:1], left[: -(-len(left) // 2)]
    log.info("best setting: %s; share of model calls saved: %.2f", winner, 1 - sum(r[3] for r in rows) / max(everything, 1))
    return spark.createDataFrame(rows, "round bigint, config_id bigint, videos bigint, asked bigint, n bigint, mae double, rank bigint")
