"""The video length with the highest engagement, from a curve that rises to one peak and then falls."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rising(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[list[float]]]:
    """Errors of the best never-falling fit to each prefix, and the levels of the fit to all: length, weight, sum."""
    levels: list[list[float]] = []
    errors = [0.0]
    for value, weight in zip(values.tolist(), weights.tolist()):
        level = [1, weight, weight * value, weight * value * value, 0.0]
        while levels and levels[-1][2] * level[1] >= level[2] * levels[-1][1]:
            level = [a + b for a, b in zip(levels.pop()[:4], level[:4])] + [0.0]
        before = levels[-1][4] if levels else 0.0
        level[4] = before + max(0.0, level[3] - level[2] ** 2 / level[1])
        levels.append(level)
        errors.append(level[4])
    return np.array(errors), levels


def _levels(levels: list[list[float]]) -> np.ndarray:
    return np.repeat([x[2] / x[1] for x in levels], [int(x[0]) for x in levels]) if levels else np.zeros(0)


def one_peak_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The curve that never falls up to some point and never rises after it, closest to ``values``.

    Closest means the least weighted sum of squares; among equals, the curve whose peak begins first.
    """
    middle = float(np.average(values, weights=weights))
    values = values - middle
    total = _rising(values, weights)[0] + _rising(values[::-1], weights[::-1])[0][::-1]
    best = None
    for cut in np.flatnonzero(total <= total.min() + 1e-12 * (1 + np.sum(weights * values**2))):
        left = _levels(_rising(values[:cut], weights[:cut])[1])
        right = _levels(_rising(values[cut:][::-1], weights[cut:][::-1])[1])[::-1]
        curve = np.concatenate([left, right])
        start = int(np.argmax(curve >= curve.max() - 1e-12))
        if best is None or start < best[0]:
            best = start, curve
        if start < cut - 1:
            break
    return best[1] + middle


def duration_curve(snapshot: DataFrame, measures: tuple[str, ...] = ("plays", "likes", "shares", "comments")) -> DataFrame:
    """``measure, duration, n, mean_log, fitted, peak``: mean log engagement per video length, and the fitted curve.

    Each length counts by its number of videos, so one lucky video of a rare length can't make the peak. Spark
    reduces the videos to one row per measure and length in seconds; only these rows are fitted together.
    """
    values = snapshot.where("duration is not null").select("duration", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"video_{m}").alias("value")) for m in measures])).alias("x")).select("duration", "x.*")
    means = values.where("value >= 0").groupBy("measure", "duration").agg(
        F.count("*").alias("n"), F.avg(F.log1p(F.col("value").cast("double"))).alias("mean_log"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("duration")
        rows["fitted"] = one_peak_fit(rows["mean_log"].to_numpy(), rows["n"].to_numpy(float))
        rows["peak"] = rows["fitted"] >= rows["fitted"].max() - 1e-12
        return rows

    return means.groupBy("measure").applyInPandas(
        fit, "measure string, duration bigint, n bigint, mean_log double, fitted double, peak boolean")
