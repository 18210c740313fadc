"""Jobs on what goes with better ratings and more plays, and the validation run that acts on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import effects as E
from reelscope.operators import labels as L
from reelscope.operators.current import keyed_snapshot
from reelscope.plans.audits import resume_unscored_media
from reelscope.plans.common import Tables
from reelscope.plans.scoring import settings_of, storage_uri_prefix
from reelscope.session import fresh_path
from reelscope.sinks.tables import write_table

_SETTINGS = {"config_id": "long", "model_name": "string", "temperature": "double", "top_p": "double", "seed": "long",
             "max_output_tokens": "long", "prompt_version": "string"}


def knowledge_text_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's error with and without knowledge text, on the same human ratings."""
    t = Tables(spark, tables_dir)
    return E.knowledge_text_effect(t.human_labels, t.run_log, t.scoring_configs)


def rating_effect_within_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How plays rise with each rating among videos of one creator, beside the pooled slope."""
    t = Tables(spark, tables_dir)
    return E.rating_effect_within_creator(keyed_snapshot(t.video_metadata), t.current(), t.rubric_fields)


def validation_run(spark: SparkSession, tables_dir: str, prefix: str = "clips/", min_coverage: float = 0.9,
                   min_gap: int = 1, target: str | None = None) -> DataFrame:
    """Compare the settings sweep with human ratings and list the next videos to score under the best setting.

    Writes ``label_agreement``, ``label_discrepancies`` and ``best_settings`` below ``target``, which must
    not hold them yet. There are no rows if no setting covers ``min_coverage`` of the ratings.
    """
    t = Tables(spark, tables_dir)
    target = target or fresh_path(spark, "validation")
    write_table(L.label_agreement(t.human_labels, t.run_log, t.scoring_configs), f"{target}/label_agreement", "errorifexists")
    write_table(L.label_discrepancies(t.human_labels, t.run_log, min_gap), f"{target}/label_discrepancies", "errorifexists")
    agreement = spark.read.parquet(f"{target}/label_agreement")
    write_table(L.best_settings(agreement, t.scoring_configs, min_coverage), f"{target}/best_settings", "errorifexists")
    best = spark.read.parquet(f"{target}/best_settings").where("rank = 1").first()
    chosen = settings_of(t.scoring_configs, best["config_id"]) | {"prompt_version": best["prompt_version"]} if best else {}
    videos = resume_unscored_media(spark, tables_dir, prefix).where(F.lit(best is not None))
    return videos.select(
        "path", F.concat(F.lit(storage_uri_prefix(t.video_metadata)), "path").alias("uri"), F.lit("video/mp4").alias("mime_type"),
        *[F.lit(chosen.get(name)).cast(kind).alias(name) for name, kind in _SETTINGS.items()])
