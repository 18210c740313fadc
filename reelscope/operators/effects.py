"""What goes with better ratings and more plays, with like compared to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.operators.labels import clean_labels, clean_predictions


def knowledge_text_effect(human_labels: DataFrame, run_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Per rated metric: the model's mean error with and without knowledge text, on the same human rows.

    A setting has knowledge text where ``context_text`` holds anything but white space. Each human row
    counts once, with its mean error on either side, if it has predictions on both. ``std_error`` is that
    of the mean difference.
    """
    informed = configs.select("config_id", F.coalesce(F.col("context_text").rlike(r"\S"), F.lit(False)).alias("informed"))
    predictions = clean_predictions(run_log).where("predicted is not null").join(informed, "config_id").select(
        "video_id", "metric", "predicted", "informed")
    # The spelling keeps rows apart that are equal only once their metric is cleaned.
    human = clean_labels(human_labels.withColumn("spelling", F.col("metric"))).where("label is not null")
    error = F.abs(F.col("predicted") - F.col("label"))
    rows = predictions.join(human, ["video_id", "metric"]).groupBy(
        "video_id", "metric", "spelling", "label", "rater_id", "labeled_at").agg(
        F.avg(F.when(F.col("informed"), error)).alias("with_text"),
        F.avg(F.when(~F.col("informed"), error)).alias("without")).where("with_text is not null and without is not null")
    found = rows.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("with_text").alias("error_with"), F.avg("without").alias("error_without"),
        (F.stddev_samp(F.col("with_text") - F.col("without")) / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
    metrics = configs.sparkSession.createDataFrame([(m,) for _, m in rubric.FOCUS_RATINGS], "metric string")
    return metrics.join(found, "metric", "left").select(
        "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "error_with", "error_without", "std_error")


def rating_effect_within_creator(snapshot: DataFrame, current: DataFrame, rubric_fields: DataFrame) -> DataFrame:
    """Slope of log plays on each rating, among videos of the same creator and over all of them.

    ``snapshot`` has ``video_id``. Only creators with two or more rated videos count. Moments are taken per
    creator with map-side combining, so one who owns much of the table adds no load to a single task; the
    pooled slope adds how the creators' means spread.
    """
    videos = snapshot.where("video_plays >= 0 and user_id is not null").select(
        "video_id", "user_id", F.log1p("video_plays").alias("y"))
    rated = current.select("video_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("x")) for f in rubric.NUMERIC_FIELDS
    ])).alias("_v")).select("video_id", "_v.field", "_v.x").where("x is not null")
    creators = videos.join(rated, "video_id").groupBy("field", "user_id").agg(
        F.count(F.lit(1)).alias("k"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("vxy")).where("k > 1").checkpoint()
    means = creators.groupBy("field").agg(
        (F.sum(F.col("k") * F.col("mx")) / F.sum("k")).alias("all_x"), (F.sum(F.col("k") * F.col("my")) / F.sum("k")).alias("all_y"))
    dx, dy = F.col("mx") - F.col("all_x"), F.col("my") - F.col("all_y")
    found = creators.join(F.broadcast(means), "field").groupBy("field").agg(
        F.count(F.lit(1)).alias("creators"), F.sum("k").alias("n"),
        F.sum(F.col("k") * F.col("vx")).alias("xx"), F.sum(F.col("k") * F.col("vxy")).alias("xy"),
        F.sum(F.col("k") * (F.col("vx") + dx * dx)).alias("pooled_xx"), F.sum(F.col("k") * (F.col("vxy") + dx * dy)).alias("pooled_xy"))
    return rubric_fields.where("kind = 'rating'").select("field").join(found, "field", "left").select(
        "field", F.coalesce("creators", F.lit(0)).cast("long").alias("creators"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).alias("within_slope"),
        F.when(F.col("pooled_xx") > 0, F.col("pooled_xy") / F.col("pooled_xx")).alias("pooled_slope"))
