"""Jobs comparing model settings with human ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import labels as L
from reelscope.plans.common import Tables
from reelscope.session import shared_dir


def label_discrepancies(spark: SparkSession, tables_dir: str, min_gap: int = 1) -> DataFrame:
    """Predictions at least ``min_gap`` away from a human label of the same video and metric."""
    t = Tables(spark, tables_dir)
    return L.label_discrepancies(t.human_labels, t.run_log, min_gap)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, MAE, bias and exact rate of each setting per rated metric."""
    t = Tables(spark, tables_dir)
    return L.label_agreement(t.human_labels, t.run_log, t.scoring_configs)


def best_settings(spark: SparkSession, tables_dir: str, min_coverage: float = 0.9) -> DataFrame:
    """Settings ranked by accuracy against human ratings."""
    t = Tables(spark, tables_dir)
    return L.best_settings(L.label_agreement(t.human_labels, t.run_log, t.scoring_configs), t.scoring_configs, min_coverage)


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human-rated videos and metrics without a usable current result."""
    t = Tables(spark, tables_dir)
    return L.label_coverage(t.human_labels, t.current())


def inter_rater_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between human raters of the same video and metric."""
    return L.inter_rater_agreement(Tables(spark, tables_dir).human_labels)


def label_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of predicted value against human label, per setting and metric."""
    t = Tables(spark, tables_dir)
    return L.label_confusion_matrix(t.human_labels, t.run_log)


def model_human_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of predictions with human labels, per setting and metric."""
    t = Tables(spark, tables_dir)
    return L.model_human_spearman(t.human_labels, t.run_log)


def rating_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isotonic calibration of each setting's predicted levels to the human scale."""
    t = Tables(spark, tables_dir)
    return L.rating_calibration(t.human_labels, t.run_log)


def rater_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus rating per rated video and metric, with raters weighted by estimated reliability."""
    shared_dir(spark)
    consensus, _ = L.rater_consensus(Tables(spark, tables_dir).human_labels)
    return consensus


def rater_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per human rater: the reliability weight the consensus estimate settles on, with the rater's
    labels and mean squared deviation from consensus; low weights flag raters to review."""
    shared_dir(spark)
    _, raters = L.rater_consensus(Tables(spark, tables_dir).human_labels)
    return raters
