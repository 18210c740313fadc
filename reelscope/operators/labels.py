"""Model settings against human ratings.

Human labels and sweep predictions are both de-duplicated (exact repeats once) and human metric
names are trimmed and lower-cased. A match pairs one human row with one prediction of the same video
and metric when both values are present; a relabel is a separate human row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.stats import spearman
from reelscope.session import shared_dir


def clean_labels(human_labels: DataFrame) -> DataFrame:
    """Human labels, exact repeats once, metric trimmed and lower-cased."""
    return human_labels.distinct().withColumn("metric", F.lower(F.regexp_replace("metric", r"^\s+|\s+$", "")))


def clean_predictions(run_log: DataFrame) -> DataFrame:
    """Sweep predictions, exact repeats once."""
    return run_log.distinct()


def matches(human_labels: DataFrame, run_log: DataFrame) -> DataFrame:
    """Every (human row, prediction) pair of the same video and metric with both values present."""
    h = clean_labels(human_labels).where(F.col("label").isNotNull()).select(
        "video_id", "metric", "label", "rater_id", "labeled_at"
    )
    p = clean_predictions(run_log).where(F.col("predicted").isNotNull()).select(
        "config_id", "video_id", "metric", "predicted"
    )
    return p.join(h, ["video_id", "metric"])


def label_discrepancies(human_labels: DataFrame, run_log: DataFrame, min_gap: int = 1) -> DataFrame:
    """Matches whose prediction differs from the human label by at least ``min_gap``."""
    m = matches(human_labels, run_log).withColumn("error", F.col("predicted") - F.col("label"))
    return m.where(F.abs("error") >= min_gap).select(
        "config_id", "video_id", "metric", "rater_id", "labeled_at", "predicted", "label", "error"
    )


def label_agreement(human_labels: DataFrame, run_log: DataFrame, configs: DataFrame, metrics=None) -> DataFrame:
    """Per setting and rated metric: labelled pairs, matches, coverage, MAE, bias and exact rate."""
    metrics = metrics or [c for _, c in rubric.FOCUS_RATINGS]
    human_pairs = (
        clean_labels(human_labels).where(F.col("label").isNotNull()).select("video_id", "metric").distinct()
    )
    n_labels = human_pairs.groupBy("metric").agg(F.count(F.lit(1)).alias("n_labels"))
    m = matches(human_labels, run_log).withColumn("_err", (F.col("predicted") - F.col("label")).cast("double"))
    stats = m.groupBy("config_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("video_id").alias("_covered"),
        F.avg(F.abs("_err")).alias("mae"),
        F.avg("_err").alias("bias"),
        F.avg(F.when(F.col("_err") == 0, 1.0).otherwise(0.0)).alias("exact_rate"),
    )
    grid = configs.select("config_id", F.explode(F.array(*[F.lit(x) for x in metrics])).alias("metric"))
    out = grid.join(n_labels, "metric", "left").join(stats, ["config_id", "metric"], "left")
    n_lab = F.coalesce("n_labels", F.lit(0))
    return out.select(
        "config_id", "metric", n_lab.cast("bigint").alias("n_labels"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(n_lab > 0, F.coalesce("_covered", F.lit(0)) / n_lab).alias("coverage"),
        "mae", "bias", "exact_rate",
    )


def best_settings(agreement: DataFrame, configs: DataFrame, min_coverage: float = 0.9) -> DataFrame:
    """Settings ranked by MAE over both metrics (weighted by matches), leaving out settings with no
    matches or with a metric coverage below ``min_coverage``."""
    per = agreement.groupBy("config_id").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("mae") * F.col("n")) / F.sum(F.when(F.col("mae").isNotNull(), F.col("n")))).alias("mae"),
        F.min("coverage").alias("coverage"),
    ).where((F.col("n") > 0) & (F.col("coverage") >= min_coverage))
    ranked = per.join(configs.select("config_id", "temperature", "top_p", "prompt_version"), "config_id")
    # One row per setting: a small table, so the single ordered window is cheap.
    rank = F.row_number().over(Window.orderBy("mae", "config_id")).cast("bigint")
    return ranked.select(
        rank.alias("rank"), "config_id", F.col("n").cast("bigint"), "mae", "coverage", "temperature", "top_p",
        F.regexp_replace("prompt_version", r"^\s+|\s+$", "").alias("prompt_version"),
    )


def label_coverage(human_labels: DataFrame, current: DataFrame) -> DataFrame:
    """Human-rated (video, metric) pairs lacking a usable current result, with the reason."""
    pairs = clean_labels(human_labels).where(F.col("label").isNotNull()).select("video_id", "metric").distinct()
    value = F.lit(None).cast("string")
    for f in rubric.FIELDS:
        value = F.when(F.col("metric") == f, F.col(f).cast("string")).otherwise(value)
    cur = current.select("video_id", F.lit(True).alias("_has"), *rubric.FIELDS)
    rows = pairs.join(cur, "video_id", "left")
    reason = F.when(F.col("_has").isNull(), "unscored").when(value.isNull(), "null_value")
    return rows.select("video_id", "metric", reason.alias("reason")).where(F.col("reason").isNotNull())


def inter_rater_agreement(human_labels: DataFrame) -> DataFrame:
    """Per metric: rater pairs on the same video, videos with a pair, exact rate and mean absolute
    difference. Pair statistics come from per-video label counts, so pairs are never listed."""
    h = clean_labels(human_labels).where(F.col("label").isNotNull())
    latest = h.groupBy("video_id", "metric", "rater_id").agg(F.max_by("label", "labeled_at").alias("label"))
    vals = latest.groupBy("video_id", "metric", "label").agg(F.count(F.lit(1)).alias("c"))
    lower = Window.partitionBy("video_id", "metric").orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    vals = vals.withColumn("_c_below", F.coalesce(F.sum("c").over(lower), F.lit(0))).withColumn(
        "_s_below", F.coalesce(F.sum(F.col("c") * F.col("label")).over(lower), F.lit(0))
    )
    # Pairs with a smaller label contribute c * (label * count_below - sum_below) absolute difference.
    per_video = vals.groupBy("video_id", "metric").agg(
        F.sum("c").alias("k"),
        F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("same"),
        F.sum(F.col("c") * (F.col("label") * F.col("_c_below") - F.col("_s_below"))).alias("absdiff"),
    ).withColumn("pairs", F.col("k") * (F.col("k") - 1) / 2).where(F.col("pairs") > 0)
    return per_video.groupBy("metric").agg(
        F.sum("pairs").cast("bigint").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_videos"),
        (F.sum("same") / F.sum("pairs")).cast("double").alias("exact_rate"),
        (F.sum("absdiff") / F.sum("pairs")).cast("double").alias("mad"),
    )


def label_confusion_matrix(human_labels: DataFrame, run_log: DataFrame) -> DataFrame:
    """Match counts per setting, metric, human label and predicted value."""
    return matches(human_labels, run_log).groupBy("config_id", "metric", "label", "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )


def model_human_spearman(human_labels: DataFrame, run_log: DataFrame) -> DataFrame:
    """Spearman's rho between predictions and human labels over matches, per setting and metric."""
    m = matches(human_labels, run_log).select("config_id", "metric", "predicted", "label")
    return spearman(m, ["config_id", "metric"], "predicted", "label")


def rating_calibration(human_labels: DataFrame, run_log: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Isotonic map from predicted level to the human scale, per setting and metric.

    Matches are first reduced to one row per (setting, metric, predicted level) inside Spark; the
    pool-adjacent-violators pass then runs per group over at most ``high - low + 1`` levels.
    """
    m = matches(human_labels, run_log).where(
        F.col("predicted").between(low, high) & F.col("label").between(low, high)
    )
    levels = m.groupBy("config_id", "metric", "predicted").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("double").alias("label_sum")
    )

    def isotonic(pdf: pd.DataFrame) -> pd.DataFrame:
        # Pool adjacent violators over the sorted levels; each block is [label sum, matches, levels].
        pdf = pdf.sort_values("predicted").reset_index(drop=True)
        blocks: list[list[float]] = []
        for s, w in zip(pdf["label_sum"].astype(float), pdf["n"].astype(float)):
            blocks.append([s, w, 1])
            while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
                s2, w2, k2 = blocks.pop()
                blocks[-1][0] += s2
                blocks[-1][1] += w2
                blocks[-1][2] += k2
        fitted = np.concatenate([[b[0] / b[1]] * int(b[2]) for b in blocks])
        return pd.DataFrame({
            "config_id": pdf["config_id"], "metric": pdf["metric"], "predicted": pdf["predicted"],
            "n": pdf["n"], "raw_mean": pdf["label_sum"] / pdf["n"], "calibrated": fitted,
        })

    return levels.groupBy("config_id", "metric").applyInPandas(
        isotonic,
        "config_id bigint, metric string, predicted bigint, n bigint, raw_mean double, calibrated double",
    )


def rater_consensus(human_labels: DataFrame, max_iter: int = 20, tol: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """Jointly estimate each rated (video, metric) consensus and each rater's reliability.

    Consensus is the reliability-weighted mean of the raters' latest labels; a rater's reliability is
    the inverse of their mean squared deviation from consensus (plus one, so a perfect rater stays
    finite). Starting from equal weights, both are updated until the largest consensus change falls
    below ``tol``. Each round is a pair of joins and aggregations; lineage is cut every round.
    Returns (consensus: ``video_id, metric, consensus, raters, iterations``,
    raters: ``rater_id, reliability, n_labels, mse``).
    """
    shared_dir(human_labels.sparkSession)
    h = clean_labels(human_labels).where(F.col("label").isNotNull())
    latest = h.groupBy("video_id", "metric", "rater_id").agg(
        F.max_by("label", "labeled_at").cast("double").alias("label")
    ).checkpoint()
    weights = latest.select("rater_id").distinct().withColumn("w", F.lit(1.0))
    consensus = None
    rounds = 0
    for rounds in range(1, max_iter + 1):
        new = latest.join(weights, "rater_id").groupBy("video_id", "metric").agg(
            (F.sum(F.col("w") * F.col("label")) / F.sum("w")).alias("consensus"),
            F.count(F.lit(1)).alias("raters"),
        ).checkpoint()
        stable = False
        if consensus is not None:
            old = consensus.select("video_id", "metric", F.col("consensus").alias("_old"))
            delta = new.join(old, ["video_id", "metric"]).agg(
                F.max(F.abs(F.col("consensus") - F.col("_old")))
            ).first()[0]
            stable = delta is None or delta < tol
        consensus = new
        if stable:
            break
        dev = latest.join(consensus, ["video_id", "metric"]).groupBy("rater_id").agg(
            F.avg((F.col("label") - F.col("consensus")) ** 2).alias("mse"), F.count(F.lit(1)).alias("n_labels")
        )
        weights = dev.select(
            "rater_id", (F.lit(1.0) / (F.lit(1.0) + F.col("mse"))).alias("w"), "mse", "n_labels"
        ).checkpoint()
    raters = weights.select("rater_id", F.col("w").alias("reliability"), "n_labels", "mse")
    return consensus.withColumn("iterations", F.lit(rounds).cast("bigint")), raters
