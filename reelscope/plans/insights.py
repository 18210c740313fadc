"""Jobs on reach, video length, creators over time, and how far the model can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import curves, history, labels, reach, themes, validation
from reelscope.operators.current import keyed_snapshot
from reelscope.operators.engagement import upload_instant
from reelscope.plans.common import Tables
from reelscope.session import as_instant, fresh_path
from reelscope.sinks.tables import write_table


def reach_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2024-09-01T00:00:00Z", target: str | None = None) -> DataFrame:
    """Learn from videos uploaded before ``cutoff`` how many plays a scored video gets, and forecast the later ones.

    Saves the model as ``<target>/model``, and its error beside that of a constant forecast as ``<target>/errors``.
    """
    t = Tables(spark, tables_dir)
    target = target or fresh_path(spark, "reach")
    ratings = [r["field"] for r in t.rubric_fields.where("kind = 'rating'").orderBy("position").collect()]
    videos = keyed_snapshot(t.video_metadata).select(
        "video_id", "video_plays", "duration", "lang", "user_followers", upload_instant().alias("uploaded"))
    videos = videos.join(t.current().select("video_id", *ratings), "video_id").where("uploaded is not null").checkpoint()
    early = F.col("uploaded") < F.lit(as_instant(cutoff))
    constant = videos.where(early & (F.col("video_plays") >= 0)).agg(F.avg(reach.log_plays())).first()[0]
    later = videos.where(~early)
    if constant is None:
        return later.select("video_id", F.col("video_plays").alias("plays"), F.lit(0.0).alias("predicted"))
    reach.fit_reach(videos.where(early), ratings, f"{target}/model")
    forecast = reach.forecast_reach(later, ratings, f"{target}/model").select("video_id", F.col("video_plays").alias("plays"), "predicted")
    write_table(reach.forecast_errors(forecast, constant), f"{target}/errors", "errorifexists")
    return forecast


def duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement by video length, with the best curve that has one peak."""
    return curves.duration_curve(Tables(spark, tables_dir).snapshot())


def metadata_at_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted answer with its video's metadata as it stood when the answer was given."""
    t = Tables(spark, tables_dir)
    return history.metadata_at_scoring(t.classified(), t.video_metadata)


def creator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creator profiles with the periods in which they held."""
    return history.creator_history(Tables(spark, tables_dir).video_metadata)


def setting_significance(spark: SparkSession, tables_dir: str, min_coverage: float = 0.9) -> DataFrame:
    """Whether the best setting is really better than each other one, or just luckier on the rated videos."""
    t = Tables(spark, tables_dir)
    best = labels.best_settings(labels.label_agreement(t.human_labels, t.run_log, t.scoring_configs), t.scoring_configs, min_coverage)
    return validation.setting_significance(t.human_labels, t.run_log, t.scoring_configs, best)


def model_error_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of video on which the model misses the human ratings by unusually much."""
    t = Tables(spark, tables_dir)
    return validation.model_error_groups(t.human_labels, t.run_log, keyed_snapshot(t.video_metadata))


def halving_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the best setting with few calls; logged predictions answer in the model's place."""
    t = Tables(spark, tables_dir)

    def ask(config_ids: list[int], videos: DataFrame) -> DataFrame:
        return t.run_log.where(F.col("config_id").isin(config_ids)).join(videos, "video_id", "left_semi")

    return validation.halving_sweep(t.human_labels, t.scoring_configs, ask)


def twist_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of what surprises viewers, by the model's descriptions, with the engagement of each."""
    t = Tables(spark, tables_dir)
    return themes.twist_themes(keyed_snapshot(t.video_metadata), t.current())


def twist_timing_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement by the part of a video that has passed before the surprise."""
    t = Tables(spark, tables_dir)
    return themes.twist_timing_engagement(keyed_snapshot(t.video_metadata), t.current())


def expectation_gap_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement by what viewers expected and what they got: better, worse or as welcome."""
    t = Tables(spark, tables_dir)
    return themes.expectation_gap_engagement(keyed_snapshot(t.video_metadata), t.current())
