"""Engagement analytics over the fact table and the current metadata snapshot.

Aggregations are computed wide (one pass, all measures) and only the small aggregated result is
unpivoted, so no row of the fact table is copied per measure before the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.stats import lower_quantile, pearson, ranges_for, spearman
from reelscope.session import shared_dir

MEASURE_NAMES = [m for m, _ in rubric.MEASURES]


def _by_measure(df: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and measure: ``n`` non-NULL values and their mean, from one wide aggregation."""
    aggs = []
    for name, col in rubric.MEASURES:
        aggs += [F.count(col).alias(f"n_{name}"), F.avg(col).alias(f"mean_{name}")]
    wide = df.groupBy(key).agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("measure"), F.col(f"n_{name}").alias("n"), F.col(f"mean_{name}").alias("mean"))
            for name in MEASURE_NAMES
        ])
    ).alias("_m")
    return wide.select(key, stacked).select(key, "_m.measure", "_m.n", "_m.mean")


def engagement_by_duration(fact: DataFrame) -> DataFrame:
    """Per video length and measure: rows with a value (``n``) and their mean (NULL when n is 0)."""
    out = _by_measure(fact.where(F.col("duration").isNotNull()), "duration")
    return out.select("duration", "measure", F.col("n").cast("bigint"), F.col("mean").cast("double"))


def engagement_by_rating_level(fact: DataFrame, rating: str = "ai_unexpectedness_rating") -> DataFrame:
    """Per rating level (off-scale values are levels too) and measure: ``n`` and mean."""
    out = _by_measure(fact.where(F.col(rating).isNotNull()).withColumnRenamed(rating, "rating"), "rating")
    return out.select("rating", "measure", F.col("n").cast("bigint"), F.col("mean").cast("double"))


def peak_engagement_duration(by_duration: DataFrame, min_n: int = 1) -> DataFrame:
    """Per measure, the length with the greatest mean among lengths with ``n >= min_n``;
    ties go to the shorter length."""
    ok = by_duration.where((F.col("n") >= min_n) & F.col("mean").isNotNull())
    best = F.max_by(F.struct("duration", "n", "mean"), F.struct("mean", -F.col("duration"))).alias("_b")
    return ok.groupBy("measure").agg(best).select("measure", "_b.duration", "_b.n", "_b.mean")


def rating_engagement_points(fact: DataFrame) -> DataFrame:
    """Scatter points: per video, its fact rows, mean focus ratings and mean measures."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(col).cast("double").alias(name) for name, col in rubric.FOCUS_RATINGS]
    aggs += [F.avg(col).cast("double").alias(name) for name, col in rubric.MEASURES]
    return fact.groupBy("video_id").agg(*aggs)


def _pairs_long(points: DataFrame, ratings: list[str], measures: list[str]) -> DataFrame:
    """(rating, measure, x, y) rows for every pair, both values non-NULL."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rating"), F.lit(m).alias("measure"), F.col(r).alias("x"), F.col(m).alias("y"))
        for r in ratings for m in measures
    ])).alias("_p")
    return points.select(pairs).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())


def rating_engagement_spearman(points: DataFrame, ratings=None, measures=None) -> DataFrame:
    """Spearman's rho of each rating against each measure over the per-video points."""
    ratings = ratings or [r for r, _ in rubric.FOCUS_RATINGS]
    measures = measures or MEASURE_NAMES
    long = _pairs_long(points, ratings, measures)
    rho = spearman(long, ["rating", "measure"], "x", "y", ranges=ranges_for(points.count()))
    grid = points.sparkSession.createDataFrame(
        [(r, m) for r in ratings for m in measures], "rating string, measure string"
    )
    return grid.join(rho, ["rating", "measure"], "left").select(
        "rating", "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho"
    )


def rating_engagement_trend(points: DataFrame, ratings=None, measures=None) -> DataFrame:
    """Least-squares line ``measure = intercept + slope * rating`` and its r-squared, per pair."""
    ratings = ratings or [r for r, _ in rubric.FOCUS_RATINGS]
    measures = measures or MEASURE_NAMES
    long = _pairs_long(points, ratings, measures)
    stats = long.groupBy("rating", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    out = stats.select(
        "rating", "measure", "n",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )
    grid = points.sparkSession.createDataFrame(
        [(r, m) for r in ratings for m in measures], "rating string, measure string"
    )
    return grid.join(out, ["rating", "measure"], "left").select(
        "rating", "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept", "r2"
    )


def engagement_rates(snapshot: DataFrame) -> DataFrame:
    """Per current video: plays and like, share, comment and bookmark rates relative to plays."""
    plays = F.col("video_plays")

    def rate(col: str):
        return F.when(plays.isNotNull() & (plays != 0), F.col(col).cast("double") / plays.cast("double"))

    return snapshot.select(
        F.col("video_id"), plays.alias("plays"),
        rate("video_likes").alias("like_rate"), rate("video_shares").alias("share_rate"),
        rate("video_comments").alias("comment_rate"), rate("video_bookmarks").alias("bookmark_rate"),
    )


def top_videos_per_rating(
    snapshot: DataFrame, current: DataFrame, k: int = 10, rating: str = "ai_unexpectedness_rating", salts: int = 16
) -> DataFrame:
    """Per rating level, the ``k`` most played current videos (NULL plays last, ties to smaller id).

    A level can hold a large share of all videos, so the top-k runs twice: first within
    (level, salt) slices, which spreads a hot level over ``salts`` tasks, then over the at most
    ``k * salts`` survivors of each level.
    """
    videos = snapshot.select("video_id", F.col("video_plays").alias("plays")).join(
        current.where(F.col(rating).isNotNull()).select("video_id", F.col(rating).alias("rating")), "video_id"
    )
    order = [F.col("plays").desc_nulls_last(), F.col("video_id").asc()]
    salted = videos.withColumn("_salt", F.pmod(F.xxhash64("video_id"), F.lit(salts)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("rating", "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("rating").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("rating", F.col("rank").cast("bigint"), "video_id", "plays")


def engagement_rollup(fact: DataFrame, langs: DataFrame, rating: str = "ai_unexpectedness_rating") -> DataFrame:
    """Mean plays and row counts by (lang, rating), by lang, and overall."""
    rows = fact.join(langs.select("lang_id", "lang"), "lang_id").select("lang", F.col(rating).alias("rating"), "video_plays")
    agg = rows.rollup("lang", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.avg("video_plays").alias("mean_plays"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "lang_rating").when(F.col("_g") == 1, "lang").otherwise("total")
    return agg.select(level.alias("level"), "lang", "rating", F.col("n").cast("bigint"), F.col("mean_plays").cast("double"))


def upload_instant(col: str = "createTimeISO"):
    """The upload instant of an ISO text like ``2024-05-01T10:00:00.000Z``, read as UTC; NULL if unreadable."""
    return F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def posting_hour_engagement(snapshot: DataFrame, tz: str = rubric.PROJECT_TZ) -> DataFrame:
    """Per local hour of upload: videos, mean plays and the lower median of plays."""
    hours = snapshot.select(
        F.hour(F.from_utc_timestamp(upload_instant(), tz)).cast("bigint").alias("hour"), "video_plays"
    ).where(F.col("hour").isNotNull())
    stats = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.avg("video_plays").alias("mean_plays"))
    median = lower_quantile(hours, ["hour"], "video_plays", 0.5, "median_plays")
    return stats.join(median, "hour", "left").select(
        "hour", "n", F.col("mean_plays").cast("double"), F.col("median_plays").cast("bigint")
    )


def language_engagement_summary(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Per language: current videos, scored ones, mean plays and mean focus ratings of scored ones."""
    cur = current.select(
        "video_id", F.lit(True).alias("_scored"),
        *[F.col(c).alias(f"_{n}") for n, c in rubric.FOCUS_RATINGS],
    )
    rows = snapshot.select("video_id", "lang", "video_plays").join(cur, "video_id", "left")
    return rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count("_scored").alias("scored"),
        F.avg("video_plays").cast("double").alias("mean_plays"),
        F.avg("_unexpectedness").cast("double").alias("mean_unexpectedness"),
        F.avg("_intensity").cast("double").alias("mean_intensity"),
    )


def creator_engagement_summary(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Per creator: videos, total and mean plays, latest follower count, scored videos and their
    mean unexpectedness. All parts are plain aggregates, so a creator owning a large share of rows
    is reduced map-side before the shuffle."""
    cur = current.select("video_id", F.lit(True).alias("_scored"), F.col("ai_unexpectedness_rating").alias("_u"))
    rows = snapshot.select("video_id", "user_id", "video_plays", "user_followers", "scraped_at").join(cur, "video_id", "left")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("video_plays").cast("bigint").alias("total_plays"),
        F.avg("video_plays").cast("double").alias("mean_plays"),
        F.max_by("user_followers", F.struct("scraped_at", "video_id")).alias("followers"),
        F.count("_scored").alias("scored"),
        F.avg("_u").cast("double").alias("mean_unexpectedness"),
    )


# A hashtag: '#' and the longest run of letters of any script, digits and underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"


def hashtag_engagement(snapshot: DataFrame) -> DataFrame:
    """Per lower-cased caption hashtag: videos using it and their mean plays."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all(F.col("text"), F.lit(HASHTAG_PATTERN), 0), F.lower))
    rows = snapshot.where(F.col("text").isNotNull()).select(F.explode(tags).alias("tag"), "video_plays")
    return rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("video_plays").cast("double").alias("mean_plays")
    )


def rating_correlation_matrix(current: DataFrame, rating_fields: list[str]) -> DataFrame:
    """Pearson r of every pair of rating fields (``field_a`` before ``field_b``).

    Each row is expanded to its pairs inside the scan stage and reduced map-side, so the shuffle
    carries one small partial aggregate per pair and task.
    """
    pairs = [(a, b) for i, a in enumerate(rating_fields) for b in rating_fields[i + 1:]]
    long = current.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for i, (a, b) in enumerate(pairs)
    ])).alias("_p")).select("_p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stats = long.groupBy("i").agg(F.count(F.lit(1)).alias("n"), pearson("a", "b").alias("r"))
    names = current.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, field_a string, field_b string"
    )
    return names.join(stats, "i", "left").orderBy("i").select(
        "field_a", "field_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r"
    )


REGRESSION_TERMS = ("intercept", "ai_unexpectedness_rating", "ai_emotional_intensity", "ai_positivity",
                    "ai_negativity", "ai_perceived_realism", "log_duration")


def engagement_regression(fact: DataFrame) -> DataFrame:
    """OLS of ln(1 + plays) on five ratings and ln(1 + duration), with an intercept.

    The normal equations are summed in one distributed aggregation (the 7x7 cross-product matrix
    and the 7-vector), and only that small system is solved on the driver.
    """
    ratings = list(REGRESSION_TERMS[1:6])
    rows = fact.where((F.col("video_plays") >= 0) & (F.col("duration") >= 0))
    # Cut the plan after the seven input columns, and test the ratings only after the cut: a filter
    # on them would be pushed into the answer parsing as whole extraction expressions, outgrowing the
    # JVM's method size limit for generated code.
    shared_dir(fact.sparkSession)
    rows = rows.select("video_plays", "duration", *ratings).checkpoint()
    for r in ratings:
        rows = rows.where(F.col(r).isNotNull())
    feats = [F.lit(1.0)] + [F.col(r).cast("double") for r in ratings] + [F.log1p(F.col("duration").cast("double"))]
    y = F.log1p(F.col("video_plays").cast("double"))
    p = len(feats)
    # Each row emits its cross-product terms as (index, value) pairs, summed map-side per index: the
    # shuffle carries one partial sum per index and task, and the generated code stays small.
    terms = [(0, F.lit(1.0))]
    cells = {}
    for i in range(p):
        terms.append((len(terms), feats[i] * y))
        cells[("xy", i)] = len(terms) - 1
        for j in range(i, p):
            terms.append((len(terms), feats[i] * feats[j]))
            cells[("xx", i, j)] = len(terms) - 1
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in terms
    ])).alias("_t")).select("_t.k", "_t.v")
    sums = {r["k"]: r["s"] for r in long.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    n = int(sums.get(0, 0) or 0)
    coefs: list = [None] * p
    if n > 0:
        xtx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = sums[cells[("xx", i, j)]]
        xty = np.array([sums[cells[("xy", i)]] for i in range(p)])
        if np.linalg.matrix_rank(xtx) == p:
            coefs = [float(c) for c in np.linalg.solve(xtx, xty)]
    spark = fact.sparkSession
    return spark.createDataFrame(
        [(t, c, n) for t, c in zip(REGRESSION_TERMS, coefs)], "term string, coefficient double, n bigint"
    )
