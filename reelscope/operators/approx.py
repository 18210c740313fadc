"""Approximate summaries for very large inputs: distinct counts, quantiles, rank correlation and
heavy hitters. Each keeps a stated error bound while avoiding the exact method's cost (a distinct
set, a full sort, a rank join or a per-key count table).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.stats import pearson


def approx_distinct_creators(metadata: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per language: exact rows and the approximate number of distinct creators (HyperLogLog++,
    relative standard deviation ``rsd``), never above the row count."""
    stats = metadata.groupBy("lang").agg(
        F.count(F.lit(1)).alias("videos"), F.approx_count_distinct("user_id", rsd).alias("_c")
    )
    return stats.select("lang", "videos", F.least("_c", "videos").cast("bigint").alias("creators"))


def approx_plays_quantiles(snapshot: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per video length: exact count and approximate median and 90th percentile of plays.

    ``percentile_approx`` keeps a mergeable sketch per group, so its rank error is at most
    ``n / accuracy``, well inside one percent of ``n`` for ``accuracy >= 100``.
    """
    rows = snapshot.where(F.col("duration").isNotNull() & F.col("video_plays").isNotNull())
    q = F.percentile_approx("video_plays", [0.5, 0.9], accuracy)
    return rows.groupBy("duration").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "duration", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def _bucket_midranks(df: DataFrame, bucket: str, out: str, within: F.Column) -> DataFrame:
    """Add ``out``: the mid-rank of each row's bucket among the rows where ``within`` holds.

    Bucket sizes are counted exactly into a table of at most the split count rows, so a single
    ordered window over it is cheap and the broadcast is bounded.
    """
    sizes = df.where(within).groupBy(bucket).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(bucket, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + (F.col("_cnt") + 1) / 2.0).alias(out))
    return df.join(F.broadcast(sizes), bucket, "left")


def approx_spearman_pairs(
    points: DataFrame, pairs: list[tuple[str, str]], splits_count: int = 1000, accuracy: int = 10000
) -> list[tuple[str, str, int, float | None]]:
    """Spearman's rho of each ``(x, y)`` pair from approximate ranks, with exact pair counts.

    One aggregation gives, per pair, the count, exact minima and maxima and quantile sketches of both
    columns over that pair's rows. One Bucketizer pass puts every value in its quantile bucket (a
    binary search), bucket sizes are counted exactly, and each value takes its bucket's mid-rank. A
    column with few values gets one bucket per value, so its ranks are exact; otherwise rank errors
    are at most one bucket (about ``n / splits_count``), which moves rho by well under 0.01. rho is
    NULL exactly when the exact one is: fewer than two pairs or a constant side.
    """
    fractions = [i / splits_count for i in range(1, splits_count)]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)).cast("double"), F.when(both, F.col(y)).cast("double")
        aggs += [F.count(F.when(both, 1)), F.min(xs), F.max(xs), F.min(ys), F.max(ys),
                 F.percentile_approx(xs, fractions, accuracy), F.percentile_approx(ys, fractions, accuracy)]
    stats = points.agg(*aggs).first()
    results, live = [], []
    for i, (x, y) in enumerate(pairs):
        n, x_lo, x_hi, y_lo, y_hi, xb, yb = stats[7 * i: 7 * i + 7]
        if n < 2 or x_lo == x_hi or y_lo == y_hi:
            results.append((x, y, int(n), None))
        else:
            results.append((x, y, int(n), 0.0))
            live.append((i, x, y, xb, yb))
    if not live:
        return results
    inputs, outputs, splits = [], [], []
    for i, x, y, xb, yb in live:
        for col, bounds, tag in ((x, xb, "x"), (y, yb, "y")):
            inputs.append(f"_{tag}{i}")
            outputs.append(f"_{tag}{i}_b")
            splits.append([float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")])
    frame = points.select(*[
        F.col(c).cast("double").alias(f"_{tag}{i}") for i, x, y, _, _ in live for c, tag in ((x, "x"), (y, "y"))
    ])
    # Bucketizer needs a value to search: NULLs are searched as 0 and masked by their flags below.
    bucketed = Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=outputs).transform(
        frame.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in frame.columns],
                     *[F.col(c).isNull().alias(f"{c}_null") for c in frame.columns])
    )
    for i, x, y, _, _ in live:
        within = ~F.col(f"_x{i}_null") & ~F.col(f"_y{i}_null")
        bucketed = _bucket_midranks(bucketed, f"_x{i}_b", f"_rx{i}", within)
        bucketed = _bucket_midranks(bucketed, f"_y{i}_b", f"_ry{i}", within)
    rhos = bucketed.agg(*[
        pearson(F.when(~F.col(f"_x{i}_null") & ~F.col(f"_y{i}_null"), F.col(f"_rx{i}")), F.col(f"_ry{i}"))
        for i, _, _, _, _ in live
    ]).first()
    for k, (i, x, y, _, _) in enumerate(live):
        results[i] = (x, y, results[i][2], rhos[k])
    return results


def approx_spearman(points: DataFrame, x: str, y: str, splits_count: int = 1000, accuracy: int = 10000) -> tuple[int, float | None]:
    """Approximate Spearman's rho of one pair and its exact count (see :func:`approx_spearman_pairs`)."""
    _, _, n, rho = approx_spearman_pairs(points, [(x, y)], splits_count, accuracy)[0]
    return n, rho


def approx_top_creators(metadata: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Creators with more than ``min_share`` of all rows: ``user_id, rows, share``.

    A frequent-items sketch (one pass, memory ``1 / min_share``) proposes every creator above the
    share, with possible false positives; one more pass counts just those candidates exactly, and
    the exact share drops the false positives.
    """
    spark = metadata.sparkSession
    total = metadata.count()
    if total == 0:
        return spark.createDataFrame([], "user_id bigint, rows bigint, share double")
    candidates = metadata.stat.freqItems(["user_id"], support=min_share).first()[0]
    candidates = [c for c in candidates if c is not None]
    if not candidates:
        return spark.createDataFrame([], "user_id bigint, rows bigint, share double")
    counted = metadata.where(F.col("user_id").isin(candidates)).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "user_id", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(float(total))).alias("share")
    ).where(F.col("share") > min_share)
