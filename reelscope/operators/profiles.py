"""Content profiles (k-means over the ten ratings) and a bootstrap interval for rank correlation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.session import shared_dir


def content_profile_clusters(current: DataFrame, snapshot: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster scored videos by their ten ratings and compare engagement across the clusters.

    Uses distributed k-means (k-means|| initialisation) on videos with all ten ratings present. One
    row per profile: ``profile, videos, mean_plays, median_plays`` and the mean of each rating (the
    profile's centre).
    """
    ratings = list(rubric.RATING_FIELDS)
    rows = current.select("video_id", *ratings).dropna(subset=ratings).join(
        snapshot.select("video_id", "video_plays"), "video_id", "left"
    )
    shared_dir(current.sparkSession)
    features = VectorAssembler(inputCols=ratings, outputCol="_features").transform(
        rows.select("video_id", "video_plays", *[F.col(r).cast("double").alias(r) for r in ratings])
    ).checkpoint()
    # k-means passes over its input once per iteration; the checkpoint keeps those passes off the
    # upstream joins and answer parsing.
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="profile").fit(features)
    labelled = model.transform(features)
    return labelled.groupBy("profile").agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg("video_plays").alias("mean_plays"),
        F.percentile_approx("video_plays", 0.5, 10000).alias("median_plays"),
        *[F.avg(r).alias(r) for r in ratings],
    ).select(F.col("profile").cast("bigint"), "videos", "mean_plays", F.col("median_plays").cast("bigint"), *ratings)


#: The chance of at most 0, 1, ... 11 in a Poisson(1) draw.
_POISSON_ONE = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(12)])


class _RankSums:
    """Sums over points that arrive in ascending ``(y, x)`` order, with a column per resample.

    Kept are, per value of ``x``, the weight of its points and the sum of their mid-ranks by ``y``; and per
    resample ``ties``, the sum of ``t**3 - t`` over the weights ``t`` of equal ``y``. Points of the ``y`` that came
    last wait, added up by ``x``, as more of them may follow.
    """

    def __init__(self, resamples: int):
        self.y, self.x, self.weight = np.zeros(0), np.zeros(0), np.zeros((0, resamples))
        self.below, self.ties = np.zeros(resamples), np.zeros(resamples)
        self.by_x: dict[float, np.ndarray] = {}

    def add(self, y: np.ndarray, x: np.ndarray, weight: np.ndarray) -> None:
        first = np.flatnonzero(np.append(True, (y[1:] != y[:-1]) | (x[1:] != x[:-1])))
        self.y, self.x = np.append(self.y, y[first]), np.append(self.x, x[first])
        self.weight = np.vstack([self.weight, np.add.reduceat(weight, first)])
        self.close(int(np.searchsorted(self.y, y[-1])))

    def close(self, end: int) -> None:
        """Rank the first ``end`` of the waiting sums; no more points of their ``y`` will come."""
        if not end:
            return
        y, x, weight = self.y[:end], self.x[:end], self.weight[:end]
        self.y, self.x, self.weight = self.y[end:], self.x[end:], self.weight[end:]
        first = np.flatnonzero(np.append(True, y[1:] != y[:-1]))
        tied = np.add.reduceat(weight, first)
        upto = self.below + np.cumsum(tied, 0)
        self.below = upto[-1]
        self.ties += (tied * tied * tied - tied).sum(0)
        ranks = np.repeat(upto - (tied - 1) / 2, np.diff(np.append(first, end)), 0)
        order = np.argsort(x, kind="stable")
        x, both = x[order], np.stack([weight, weight * ranks], 1)[order]
        first = np.flatnonzero(np.append(True, x[1:] != x[:-1]))
        for value, own in zip(x[first].tolist(), np.add.reduceat(both, first)):
            self.by_x[value] = self.by_x[value] + own if value in self.by_x else own

    def rows(self, part: int) -> pa.RecordBatch:
        """Hand over the sums, a row per ``x`` and resample."""
        resamples, n = len(self.ties), len(self.by_x)
        sums = np.array(list(self.by_x.values())).reshape(n, 2, resamples)
        ties = np.zeros((n, resamples))
        ties[:1], self.ties = self.ties, np.zeros(resamples)
        columns = {"part": np.full(n * resamples, part), "b": np.tile(np.arange(resamples), n),
                   "x": np.repeat(np.array(list(self.by_x), float), resamples),
                   "w": sums[:, 0].ravel(), "s": sums[:, 1].ravel(), "ties": ties.ravel()}
        self.by_x = {}
        return pa.RecordBatch.from_pydict(columns)


def _resampled_rhos(pairs: DataFrame, replicates: int, seed: int) -> DataFrame:
    """``b, n, rho``: Spearman's rho of ``x`` and ``y`` over all points (``b`` = 0) and in each resample (from 1).

    The points are sorted by ``y`` once for all resamples. Each range of ``y`` gives sums per value of ``x``, so
    ``x`` should be the side with few distinct values.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), _RankSums(replicates + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                draws = rows.column("draws").flatten().to_numpy().reshape(rows.num_rows, replicates)
                weight = np.ones((rows.num_rows, replicates + 1))
                weight[:, 1:] = np.searchsorted(_POISSON_ONE, (draws & ((1 << 52) - 1)) / float(1 << 52), "right")
                found.add(rows.column("y").to_numpy(), rows.column("x").to_numpy(), weight)
                if len(found.by_x) > 1000:
                    yield found.rows(part)
        found.close(len(found.y))
        if found.by_x:
            yield found.rows(part)

    draws = F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), lambda b: F.xxhash64("video_id", b, F.lit(seed)))
    ordered = pairs.repartitionByRange("y").sortWithinPartitions("y", "x").select("x", "y", draws.alias("draws"))
    found = ordered.mapInArrow(sums, "part long, b long, x double, w double, s double, ties double").checkpoint()

    def before(order: str) -> Column:
        earlier = Window.partitionBy("b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("w").over(earlier), F.lit(0.0))

    # A row per resample and range of y: how many points lie below the range.
    below = found.groupBy("b", "part").agg(F.sum("w").alias("w")).select("b", "part", before("part").alias("below"))
    by_x = found.join(below, ["b", "part"]).groupBy("b", "x").agg(
        F.sum("w").alias("w"), F.sum(F.col("s") + F.col("below") * F.col("w")).alias("s"), F.sum("ties").alias("ties"))
    w, n = F.col("w"), F.col("n")
    sides = by_x.withColumn("rank", before("x") + (w + 1) / 2).groupBy("b").agg(
        F.sum("w").alias("n"), F.sum(F.col("rank") * F.col("s")).alias("xy"), F.sum(w * w * w - w).alias("x_ties"), F.sum("ties").alias("y_ties"))
    # Sums of squared ranks follow from the ties alone.
    every = n * n * n - n
    xx, yy = (every - F.col("x_ties")) / 12, (every - F.col("y_ties")) / 12
    rho = F.when((n >= 2) & (xx > 0) & (yy > 0), (F.col("xy") - n * (n + 1) * (n + 1) / 4) / F.sqrt(xx * yy))
    return sides.select("b", n.cast("long").alias("n"), rho.alias("rho"))


def spearman_bootstrap_interval(
    points: DataFrame, x: str = "unexpectedness", y: str = "plays", replicates: int = 200,
    confidence: float = 0.95, seed: int = 11,
) -> DataFrame:
    """Percentile bootstrap interval for Spearman's rho of ``x`` and ``y``.

    Poisson bootstrap: in replicate ``b`` each point gets a Poisson(1) weight drawn from a hash of
    (point, b, seed), so resamples are reproducible under task retries and need no shuffle to build.
    Weighted ranks treat a weight as that many tied copies. Returns one row: ``rating, measure, n,
    rho, lower, upper, replicates, confidence``.
    """
    shared_dir(points.sparkSession)
    pairs = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        "video_id", F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    alpha = (1.0 - confidence) / 2.0
    whole, resampled = F.col("b") == 0, F.when(F.col("b") > 0, F.col("rho"))
    found = _resampled_rhos(pairs, replicates, seed).agg(
        F.max(F.when(whole, F.col("n"))).alias("n"), F.max(F.when(whole, F.col("rho"))).alias("rho"),
        F.percentile(resampled, alpha).alias("lower"), F.percentile(resampled, 1.0 - alpha).alias("upper"))
    return found.where("n is not null").select(
        F.lit(x).alias("rating"), F.lit(y).alias("measure"), "n", "rho", "lower", "upper",
        F.lit(replicates).cast("bigint").alias("replicates"), F.lit(confidence).alias("confidence"))
