"""Jobs that call the model: request building, scoring, the live scoring run and the settings sweep.

A scorer factory is a picklable callable returning ``scorer(request: dict) -> str``; it must be
importable on executors like any other function Spark ships. Quota refusals are signalled by raising
:class:`reelscope.operators.scoring.QuotaExceeded`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.ids import is_video_name, video_id_from_path
from reelscope.operators import scoring as SC
from reelscope.operators.responses import classify_records
from reelscope.plans.common import Tables
from reelscope.plans.pipeline import newest_videos, publish_run
from reelscope.session import as_instant, fresh_path
from reelscope.sinks.tables import read_if_exists
from reelscope.sources.media import latest_batch_media

ANSWER_SCHEMA = ("response_id bigint, path string, scored_at timestamp, attempts bigint, error string, raw_response string, "
                 "run bigint")


def storage_uri_prefix(metadata: DataFrame) -> str:
    """The bucket URI the metadata's ``gcs_path`` values point into (the most common one)."""
    row = (
        metadata.select(F.regexp_extract("gcs_path", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+/)", 1).alias("p"))
        .where(F.col("p") != "")
        .groupBy("p").count().orderBy(F.col("count").desc(), F.col("p")).first()
    )
    if row is None:
        raise ValueError("no storage URI found in the metadata gcs_path column")
    return row["p"]


def settings_of(configs: DataFrame, config_id: int) -> dict:
    """One row of the settings table as a dict; a missing id is an error."""
    rows = configs.where(F.col("config_id") == config_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one settings row with config_id {config_id}, found {len(rows)}")
    return rows[0].asDict()


def build_requests(
    spark: SparkSession, tables_dir: str, prefix: str = "clips/", config_id: int = 3, uri_prefix: str | None = None
) -> DataFrame:
    """One model request per newest-batch video, with the settings of ``config_id``."""
    t = Tables(spark, tables_dir)
    videos = latest_batch_media(t.media_manifest, prefix)
    return SC.build_requests(
        videos, t.rubric_fields, settings_of(t.scoring_configs, config_id), uri_prefix or storage_uri_prefix(t.video_metadata)
    )


def score_in_portions(
    requests: DataFrame, scorer_factory, saved: str, run: int = 1, again: bool = False, portion: int = 10_000,
    after_portion: Callable[[int], None] | None = None, **options,
) -> None:
    """Score requests in portions of about ``portion`` videos, each appended to the answers at ``saved`` once done.

    A run that is stopped keeps every portion it has finished, and a restart asks the model only for videos
    without a saved answer. With ``again``, only answers of the same ``run`` count as saved. ``after_portion`` is
    told the number of records that this call has saved so far; an exception from it stops the run there.
    ``options`` go to the scorer loop (``partitions``, ``calls_per_second``, ...).
    """
    spark = requests.sparkSession
    answers = read_if_exists(spark, saved)
    if answers is not None:
        answered = answers.where(F.col("raw_response").isNotNull() & ((F.col("run") == run) | F.lit(not again)))
        requests = requests.join(answered.select("path"), "path", "left_anti")
    requests = requests.checkpoint()
    portions = -(-requests.count() // portion)
    done = 0
    for number in range(portions):
        own = requests.where(F.pmod(F.xxhash64("path"), F.lit(portions)) == number)
        scored = SC.responses_from_scores(SC.score_media(own, scorer_factory, **options))
        scored.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(saved)
        if after_portion:
            done += own.count()
            after_portion(done)


def score_media(
    spark: SparkSession, tables_dir: str, scorer_factory, prefix: str = "clips/", config_id: int = 3,
    target: str | None = None, portion: int = 10_000, partitions: int | None = None, calls_per_second: float | None = None,
) -> DataFrame:
    """Score every newest-batch video once and save the raw answers to ``target``, portion by portion.

    Videos with an answer under ``target`` are not scored again. Returns the saved records read back, so the
    model is called once however often the result is used.
    """
    target = target or fresh_path(spark, "responses")
    score_in_portions(build_requests(spark, tables_dir, prefix, config_id), scorer_factory, target, portion=portion,
                      partitions=partitions, calls_per_second=calls_per_second)
    return saved_answers(spark, target).drop("run")


def saved_answers(spark: SparkSession, path: str) -> DataFrame:
    """The saved answers at ``path``, none if nothing was saved yet."""
    found = read_if_exists(spark, path)
    return found if found is not None else spark.createDataFrame([], ANSWER_SCHEMA)


def scoring_run(
    spark: SparkSession, tables_dir: str, scorer_factory, prefix: str = "clips/", config_id: int = 3,
    run_ts: datetime | str | None = None, target: str | None = None, skip_scored: bool = False, portion: int = 10_000,
    partitions: int | None = None, calls_per_second: float | None = None, after_portion: Callable[[int], None] | None = None,
) -> DataFrame:
    """The scoring run: newest batch, model calls, results history, star schema. Returns the fact.

    Fails when there is no batch or no video. Raw answers are saved under ``<target>/responses`` in portions,
    before they are parsed. A run that was stopped before its end is taken up again by the next call with the
    same ``target``: it keeps the saved answers and scores only the rest. With ``skip_scored`` videos that
    earlier, finished runs have answered are not scored again either.
    """
    t = Tables(spark, tables_dir)
    ts = as_instant(run_ts)
    target = target or fresh_path(spark, "scoring_run")
    finished = read_if_exists(spark, f"{target}/finished_runs")
    run = 1 + ((finished.agg(F.max("run")).first()[0] or 0) if finished is not None else 0)
    requests = SC.build_requests(
        newest_videos(t.media_manifest, prefix), t.rubric_fields, settings_of(t.scoring_configs, config_id), storage_uri_prefix(t.video_metadata)
    )
    score_in_portions(requests, scorer_factory, f"{target}/responses", run, not skip_scored, portion, after_portion,
                      partitions=partitions, calls_per_second=calls_per_second)
    answers = saved_answers(spark, f"{target}/responses").where(F.col("run") == run).drop("run")
    fact = publish_run(spark, classify_records(answers), t.video_metadata, target, ts)
    spark.range(run, run + 1).toDF("run").write.mode("append").parquet(f"{target}/finished_runs")
    return fact


def rated_media(manifest: DataFrame, human_labels: DataFrame) -> DataFrame:
    """One stored video object per human-rated video id: its smallest path among video objects."""
    rated = human_labels.select("video_id").distinct()
    objects = manifest.where(is_video_name("path")).select("path", video_id_from_path("path").alias("video_id"))
    return objects.join(rated, "video_id").groupBy("video_id").agg(F.min("path").alias("path"))


def sweep_settings(
    spark: SparkSession, tables_dir: str, scorer_factory, target: str | None = None,
    metrics: tuple[str, ...] = tuple(c for _, c in rubric.FOCUS_RATINGS), partitions: int | None = None,
) -> DataFrame:
    """Score every human-rated video under every candidate setting and log one prediction per
    setting, video and rated metric: ``config_id, video_id, metric, predicted, logged_at``.

    Settings are a small table; each becomes literal columns of its own request set, and the sets are
    unioned, so no join multiplies the videos.
    """
    t = Tables(spark, tables_dir)
    media = rated_media(t.media_manifest, t.human_labels)
    uri = storage_uri_prefix(t.video_metadata)
    configs = t.scoring_configs.limit(1001).collect()
    if len(configs) > 1000:
        raise ValueError("more than 1000 candidate settings")
    # Each video is expanded into one request per setting by exploding a literal array of the
    # settings: one pass over the videos, no join and no per-setting recomputation.
    settings = F.explode(F.array(*[
        F.struct(
            F.lit(c["config_id"]).cast("bigint").alias("config_id"),
            F.lit(c["temperature"]).cast("double").alias("temperature"),
            F.lit(c["top_p"]).cast("double").alias("top_p"),
            F.lit(c["seed"]).cast("bigint").alias("seed"),
            F.lit(c["max_output_tokens"]).cast("bigint").alias("max_output_tokens"),
            F.lit(c["context_text"]).cast("string").alias("context_text"),
            F.lit(c["model_name"]).cast("string").alias("model_name"),
            F.trim(F.lit(c["prompt_version"])).cast("string").alias("prompt_version"),
        )
        for c in sorted(configs, key=lambda r: r["config_id"])
    ])).alias("_s")
    base = SC.build_requests(media, t.rubric_fields, {}, uri).drop(*SC.SETTING_COLUMNS)
    requests = base.select("*", settings).select(
        *base.columns, "_s.temperature", "_s.top_p", "_s.seed", "_s.max_output_tokens", "_s.config_id", "_s.context_text",
        "_s.model_name", "_s.prompt_version",
    )
    scored = SC.score_media(requests, scorer_factory, partitions=partitions)
    run_dir = fresh_path(spark, "sweep_responses")
    scored.select("config_id", "path", "scored_at", "attempts", "error", "raw_response").write.parquet(run_dir)
    saved = spark.read.parquet(run_dir).withColumn("response_id", F.xxhash64("config_id", "path"))
    classified = classify_records(saved).join(saved.select("response_id", "config_id"), "response_id")
    log = SC.prediction_rows(classified.where(F.col("status") == "accepted"), list(metrics))
    target = target or fresh_path(spark, "run_log")
    log.write.mode("append").parquet(target)
    return spark.read.parquet(target)
