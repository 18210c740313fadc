"""What surprises viewers, when it comes, and how welcome it is, with the reach of such videos."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.session import shared_dir


def _reach() -> list[Column]:
    """Mean engagement; the mean of log plays is less moved by single hits."""
    plays = F.when(F.col("video_plays") >= 0, F.col("video_plays"))
    return [*(F.avg(column).cast("double").alias(f"mean_{name}") for name, column in rubric.MEASURES), F.avg(F.log1p(plays)).alias("mean_log_plays")]


def twist_timing_engagement(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Engagement by the tenth of a video in which the surprise comes, 0 to 9.

    ``tenth`` is NULL where the model put the surprise outside the video.
    """
    seconds, duration = F.col(rubric.SECONDS_FIELD), F.col("duration")
    videos = snapshot.where("duration > 0").join(current.where(seconds.isNotNull()), "video_id")
    tenth = F.when(seconds.between(0, duration), F.least(F.expr(f"10 * {rubric.SECONDS_FIELD} div duration"), F.lit(9)))
    return videos.groupBy(tenth.cast("long").alias("tenth")).agg(
        F.count(F.lit(1)).alias("videos"), F.avg("ai_unexpectedness_rating").cast("double").alias("mean_unexpectedness"), *_reach())


def expectation_gap_engagement(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Engagement by how desirable the expected outcome was and how desirable the actual one, both 1 to 5."""
    expected, actual = F.col("ai_expected_desirability"), F.col("ai_unexpected_desirability")
    rated = current.select("video_id", expected.alias("expected"), actual.alias("actual"))
    # The join comes before the filter on purpose: conditions on answers would otherwise move into their parsing.
    videos = snapshot.join(rated, "video_id").where("expected between 1 and 5 and actual between 1 and 5")
    return videos.groupBy("expected", "actual").agg(F.count(F.lit(1)).alias("videos"), *_reach()).withColumn(
        "gap", F.col("actual") - F.col("expected")).select(
        "expected", "actual", "gap", "videos", *(f"mean_{name}" for name, _ in rubric.MEASURES), "mean_log_plays")


def video_themes(current: DataFrame, k: int = 12, vocabulary: int = 4096, min_videos: int = 5,
                 tries: int = 3, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """Sort described videos into at most ``k`` themes by the words of their descriptions.

    Words are weighted by how few descriptions hold them (those in fewer than ``min_videos`` or in more than half
    don't count), and k-means groups the descriptions by the angle between them; the closest fit of several tries
    stays. Returns ``video_id, theme`` for each video with a description, and ``theme, terms``: the words that
    tell a theme from the others. Themes are numbered from 1 by size; 0 holds descriptions without a telling word.

    The vocabulary and a share per theme and word are all that reaches the driver.
    """
    spark = current.sparkSession
    shared_dir(spark)
    text = F.col(rubric.TEXT_FIELD)
    described = current.select("video_id", text.alias("text")).checkpoint().where((F.trim("text") != rubric.MISSING_TEXT) & F.col("text").rlike(r"\w"))
    empty = spark.createDataFrame([], "theme long, terms array<string>")
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="all_words", pattern=r"[^\p{L}\p{N}]+"),
        StopWordsRemover(inputCol="all_words", outputCol="words", locale="en_US")]).fit(described).transform(described).select("video_id", "words").checkpoint()
    counted = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    half = words.count() / 2
    if counted.where((F.col("count") >= min_videos) & (F.col("count") <= half)).isEmpty():
        return words.select("video_id", F.lit(0).cast("long").alias("theme")), empty
    vectors = Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="held", vocabSize=vocabulary, minDF=min_videos, maxDF=half, binary=True),
        IDF(inputCol="held", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features")]).fit(words)
    names = np.array(vectors.stages[0].vocabulary)
    # As text, a vector without an entry ends in an empty list of indices and one of values.
    rows = vectors.transform(words).withColumn("blank", F.col("held").cast("string").endswith("[],[])")).select(
        "video_id", "held", "features", "blank").checkpoint()
    telling = rows.where("not blank")
    fits = [KMeans(k=k, seed=seed + i, distanceMeasure="cosine", predictionCol="cluster").fit(telling) for i in range(tries)]
    model = min(fits, key=lambda m: m.summary.trainingCost)
    grouped = model.transform(telling).select("video_id", "cluster", "held").checkpoint()

    shares = grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(F.col("held")).alias("share")).collect()
    shares.sort(key=lambda r: (-r["n"], r["cluster"]))
    inside = np.array([r["share"].toArray() for r in shares])
    sizes = np.array([r["n"] for r in shares])[:, None]
    overall = (inside * sizes).sum(0) / sizes.sum()
    lift = inside * np.log(np.maximum(inside, 1e-12) / np.maximum(overall, 1e-12))
    terms = [(i + 1, names[[j for j in np.argsort(-row, kind="stable")[:8] if row[j] > 0]].tolist()) for i, row in enumerate(lift)]
    number = spark.createDataFrame([(r["cluster"], i + 1) for i, r in enumerate(shares)], "cluster int, theme long")
    themes = grouped.join(F.broadcast(number), "cluster").select("video_id", "theme")
    return themes.union(rows.where("blank").select("video_id", F.lit(0).cast("long"))), spark.createDataFrame(terms, "theme long, terms array<string>")


def twist_themes(snapshot: DataFrame, current: DataFrame, k: int = 12) -> DataFrame:
    """Each theme of the descriptions with its telling words, its videos and their mean engagement.

    Videos without metadata count as videos, but have no engagement.
    """
    shared_dir(current.sparkSession)
    # Parsed once, for the themes and for their ratings.
    current = current.select("video_id", rubric.TEXT_FIELD, "ai_unexpectedness_rating").checkpoint()
    themes, terms = video_themes(current, k)
    rated = themes.join(current.select("video_id", "ai_unexpectedness_rating"), "video_id")
    videos = rated.join(snapshot.select("video_id", *(c for _, c in rubric.MEASURES)), "video_id", "left")
    found = videos.groupBy("theme").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("ai_unexpectedness_rating").cast("double").alias("mean_unexpectedness"), *_reach())
    return found.join(F.broadcast(terms), "theme", "left").select(
        "theme", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"), *found.columns[1:])
