"""Incremental jobs on Structured Streaming.

Each ``start_*`` function starts a streaming query writing under ``target`` with its checkpoint in
``<target>/_checkpoint`` and returns the ``StreamingQuery``; ``read_*`` reads the current result.
Restarting with the same ``target`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope import rubric
from reelscope.functions.ids import is_video_name, video_id_from_path
from reelscope.operators.current import latest_per_key
from reelscope.operators.engagement import upload_instant
from reelscope.operators.labels import clean_labels
from reelscope.operators.responses import classify_records, split_results
from reelscope.sinks.tables import VersionedTable, read_if_exists
from reelscope.sources.media import batch_of


def _writer(df: DataFrame, target: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", f"{target}/_checkpoint")
    return w.trigger(**(trigger or {"availableNow": True}))


# Media discovery -------------------------------------------------------------------------------

def start_media_discovery(listing: DataFrame, target: str, prefix: str = "clips/", trigger: dict | None = None) -> StreamingQuery:
    """Emit each new video object under ``prefix`` once, with its batch and id (file sink, exactly once)."""
    videos = listing.where(F.col("path").startswith(prefix) & is_video_name("path")).select(
        "path", batch_of(prefix).alias("batch"), video_id_from_path("path").alias("video_id")
    )
    return _writer(videos, target, trigger).format("parquet").option("path", f"{target}/videos").start()


def read_media_discovery(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/videos")


# Response ingestion ----------------------------------------------------------------------------

def start_response_ingest(records: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Append accepted answers to ``<target>/results`` and rejects to ``<target>/rejects``.

    A ``response_id`` seen in an earlier micro-batch is dropped (its id is kept in the state store;
    no watermark, because late records must still count). Each micro-batch writes to folders named
    by its batch id with overwrite, so a replayed batch replaces its own output.
    """
    fresh = records.dropDuplicates(["response_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        accepted, rejected = split_results(classified)
        accepted.select(*rubric.RESULT_COLUMNS, "response_id").write.mode("overwrite").parquet(
            f"{target}/results/batch_id={batch_id}"
        )
        rejected.write.mode("overwrite").parquet(f"{target}/rejects/batch_id={batch_id}")
        classified.unpersist()

    return _writer(fresh, target, trigger).foreachBatch(write).start()


def read_response_ingest(spark: SparkSession, target: str) -> DataFrame:
    rows = read_if_exists(spark, f"{target}/results")
    if rows is None:
        return spark.createDataFrame([], rubric.RESULTS_DDL)
    return rows.select(*rubric.RESULT_COLUMNS)


# Scoring health --------------------------------------------------------------------------------

def start_scoring_health(records: DataFrame, target: str, window: str = "15 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Counts per tumbling event-time window of ``scored_at``: records, errors, bad answers, accepted.

    No watermark: late records still count in their own window, so windows stay open; the state is
    one row of counts per window. Complete mode rewrites the small result table each micro-batch.
    """
    fresh = records.dropDuplicates(["response_id"])
    classified = classify_records(fresh)
    status = F.col("status")
    counts = classified.groupBy(F.window("scored_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("error")).alias("errors"),
        F.count(F.when(status == "bad_json", 1)).alias("bad_json"),
        F.count(F.when(status == "bad_id", 1)).alias("bad_id"),
        F.count(F.when(status == "accepted", 1)).alias("accepted"),
    ).select(F.col("w.start").alias("window_start"), "records", "errors", "bad_json", "bad_id", "accepted")

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, f"{target}/health").replace(batch)

    return _writer(counts, target, trigger).outputMode("complete").foreachBatch(write).start()


def read_scoring_health(spark: SparkSession, target: str) -> DataFrame:
    return VersionedTable(spark, f"{target}/health").read()


# Latest metadata -------------------------------------------------------------------------------

def start_latest_metadata(scrapes: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each micro-batch into the snapshot keyed by ``id``; a newer ``scraped_at`` wins, so a
    late, older scrape never replaces a newer row. Re-applying a batch changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, f"{target}/snapshot", "id", ["scraped_at"]).merge(batch)

    return _writer(scrapes, target, trigger).foreachBatch(write).start()


def read_latest_metadata(spark: SparkSession, target: str) -> DataFrame:
    return VersionedTable(spark, f"{target}/snapshot", "id", ["scraped_at"]).read()


# Label agreement -------------------------------------------------------------------------------

def start_label_agreement(
    predictions: DataFrame, human_labels: DataFrame, configs: DataFrame, target: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running agreement of each setting with the human labels as predictions arrive.

    Exact repeated predictions are dropped across micro-batches by the state store. Per
    (setting, metric, video) the match counts and error sums are kept as streaming aggregate state;
    each micro-batch merges the updated groups into a table with one row per group, and the small
    summary per setting and metric is recomputed from that table.
    """
    fresh = predictions.dropDuplicates(["config_id", "video_id", "metric", "predicted", "logged_at"])
    labels = clean_labels(human_labels).where(F.col("label").isNotNull()).select("video_id", "metric", "label")
    m = fresh.where(F.col("predicted").isNotNull()).join(labels, ["video_id", "metric"])
    err = (F.col("predicted") - F.col("label")).cast("double")
    per_video = m.groupBy("config_id", "metric", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(err)).alias("abs_err"), F.sum(err).alias("err"),
        F.count(F.when(err == 0, 1)).alias("exact"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        groups = VersionedTable(spark, f"{target}/per_video", ["config_id", "metric", "video_id"], ["batch_id"])
        groups.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        summary = agreement_from_groups(groups.read(), human_labels, configs)
        VersionedTable(spark, f"{target}/agreement").replace(summary)

    return _writer(per_video, target, trigger).outputMode("update").foreachBatch(write).start()


def agreement_from_groups(groups: DataFrame, human_labels: DataFrame, configs: DataFrame) -> DataFrame:
    """``label_agreement`` computed from per-(setting, metric, video) match sums."""
    metrics = [c for _, c in rubric.FOCUS_RATINGS]
    pairs = clean_labels(human_labels).where(F.col("label").isNotNull()).select("video_id", "metric").distinct()
    n_labels = pairs.groupBy("metric").agg(F.count(F.lit(1)).alias("n_labels"))
    stats = groups.groupBy("config_id", "metric").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("_covered"),
        (F.sum("abs_err") / F.sum("n")).alias("mae"), (F.sum("err") / F.sum("n")).alias("bias"),
        (F.sum("exact") / F.sum("n")).alias("exact_rate"),
    )
    grid = configs.select("config_id", F.explode(F.array(*[F.lit(x) for x in metrics])).alias("metric"))
    out = grid.join(n_labels, "metric", "left").join(stats, ["config_id", "metric"], "left")
    n_lab = F.coalesce("n_labels", F.lit(0))
    return out.select(
        "config_id", "metric", n_lab.cast("bigint").alias("n_labels"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(n_lab > 0, F.coalesce("_covered", F.lit(0)) / n_lab).alias("coverage"),
        F.col("mae").cast("double"), F.col("bias").cast("double"), F.col("exact_rate").cast("double"),
    )


def read_label_agreement(spark: SparkSession, target: str) -> DataFrame:
    return VersionedTable(spark, f"{target}/agreement").read()


# Daily uploads ---------------------------------------------------------------------------------

DAILY_KEYS = ["day", "lang"]


def _daily_row(df: DataFrame) -> DataFrame:
    return df.select("id", F.to_date(upload_instant()).alias("day"), "lang", "video_plays")


def start_daily_uploads(scrapes: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily uploads and plays per language, each video counted once with its latest scrape.

    Each micro-batch (1) reduces its rows to the latest scrape per id, (2) looks up the stored rows of
    those ids, (3) merges them into the snapshot, and (4) adds the difference between the new and the
    old contributions to the daily totals. Only the ids of the batch and the small totals table are
    touched. The totals are written before the snapshot and name the batch they hold last, so a batch that
    is repeated after a stop between the two is not added again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snap = VersionedTable(spark, f"{target}/snapshot", "id", ["scraped_at"])
        totals = VersionedTable(spark, f"{target}/daily")
        latest = latest_per_key(batch, "id", ["scraped_at"]).persist()
        # Rows of this batch's ids as stored before the merge; versions are immutable, so this
        # lookup stays valid after the merge commits.
        old = snap.read_keys(latest.select("id"))
        new = latest if old is None else latest_per_key(old.unionByName(latest.select(*old.columns)), "id", ["scraped_at"])
        plus = _daily_row(new).withColumn("sign", F.lit(1))
        delta = plus if old is None else plus.unionByName(_daily_row(old).withColumn("sign", F.lit(-1)))
        delta = delta.where(F.col("day").isNotNull()).select(
            *DAILY_KEYS, F.col("sign").cast("bigint").alias("videos"),
            (F.col("sign") * F.coalesce(F.col("video_plays"), F.lit(0))).cast("bigint").alias("total_plays"),
            (F.col("sign") * F.when(F.col("video_plays").isNotNull(), 1).otherwise(0)).cast("bigint").alias("_with_plays"),
        )
        current = totals.read()
        if current is not None:
            if not current.where(F.col("_batch") == batch_id).isEmpty():
                snap.merge(latest)
                latest.unpersist()
                return
            current = current.drop("_batch")
        rows = delta if current is None else current.unionByName(delta)
        summed = rows.groupBy(*DAILY_KEYS).agg(
            F.sum("videos").alias("videos"), F.sum("total_plays").alias("total_plays"), F.sum("_with_plays").alias("_with_plays")
        ).where(F.col("videos") != 0)
        totals.replace(summed.select(*DAILY_KEYS, F.col("videos").cast("bigint"), F.col("total_plays").cast("bigint"),
                                     F.col("_with_plays").cast("bigint"), F.lit(batch_id).cast("bigint").alias("_batch")))
        snap.merge(latest)
        latest.unpersist()

    return _writer(scrapes, target, trigger).foreachBatch(write).start()


def read_daily_uploads(spark: SparkSession, target: str) -> DataFrame:
    rows = VersionedTable(spark, f"{target}/daily").read()
    return rows.select(
        "day", "lang", "videos", F.when(F.col("_with_plays") > 0, F.col("total_plays")).alias("total_plays")
    )
