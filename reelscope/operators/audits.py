"""Audits of the listing, the scoring records, the results and the metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.ids import INTEGER_PATTERN, is_video_name, lenient_long, video_id_from_path
from reelscope.functions.stats import lower_quantile
from reelscope.sources.media import batch_of
from reelscope.sources.metadata import COUNT_COLUMNS


def _path_outcomes(responses: DataFrame) -> DataFrame:
    """Per scored path: whether any record has an answer (``answered``)."""
    return responses.groupBy("path").agg(F.max(F.col("raw_response").isNotNull()).alias("answered"))


def batch_inventory(manifest: DataFrame, responses: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Per batch: objects, videos, video bytes, and videos answered, failed only, or unscored."""
    objs = manifest.where(F.col("path").startswith(prefix)).select(
        batch_of(prefix).alias("batch"), "path", "size_bytes", is_video_name("path").alias("_video")
    ).where(F.col("batch").isNotNull())
    rows = objs.join(_path_outcomes(responses), "path", "left")
    video = F.col("_video")
    return rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(video, 1)).alias("videos"),
        F.coalesce(F.sum(F.when(video, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("video_bytes"),
        F.count(F.when(video & F.col("answered"), 1)).alias("answered"),
        F.count(F.when(video & ~F.col("answered"), 1)).alias("failed"),
        F.count(F.when(video & F.col("answered").isNull(), 1)).alias("unscored"),
    )


def error_kind(error: str = "error"):
    """The error class: text before the first ':' trimmed, the whole text without one, or 'ok'."""
    e = F.col(error)
    return F.when(e.isNull(), F.lit("ok")).otherwise(F.regexp_replace(F.substring_index(e, ":", 1), r"^\s+|\s+$", ""))


def scoring_error_summary(records: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Per batch and error kind: records, distinct paths, attempts used and the most attempts."""
    rows = records.select(batch_of(prefix).alias("batch"), error_kind().alias("kind"), "path", "attempts")
    return rows.groupBy("batch", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("path").alias("paths"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.max("attempts").cast("bigint").alias("max_attempts"),
    )


def _bounds(rubric_fields: DataFrame) -> list:
    """The rubric table is a dozen rows; read it once to generate per-field expressions."""
    rows = rubric_fields.select("position", "field", "kind", "min_value", "max_value").limit(1000).collect()
    return sorted(rows, key=lambda r: r["position"])


def _off_scale(col, lo, hi):
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (col < F.lit(lo))
    if hi is not None:
        cond = cond | (col > F.lit(hi))
    return col.isNotNull() & cond


def rubric_field_coverage(accepted: DataFrame, rubric_fields: DataFrame) -> DataFrame:
    """Per rubric field: accepted rows, filled values, off-scale values and the fill rate."""
    spec = [r for r in _bounds(rubric_fields) if r["field"] in rubric.FIELDS]
    aggs = [F.count(F.lit(1)).alias("n")]
    for r in spec:
        c = F.col(r["field"])
        filled = (c != F.lit(rubric.MISSING_TEXT)) if r["field"] == rubric.TEXT_FIELD else c.isNotNull()
        aggs.append(F.count(F.when(filled, 1)).alias(f"f_{r['position']}"))
        if r["field"] == rubric.TEXT_FIELD:
            aggs.append(F.lit(0).alias(f"o_{r['position']}"))
        else:
            aggs.append(F.count(F.when(_off_scale(c, r["min_value"], r["max_value"]), 1)).alias(f"o_{r['position']}"))
    wide = accepted.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(r["position"]).cast("bigint").alias("position"), F.lit(r["field"]).alias("field"),
            F.col(f"f_{r['position']}").cast("bigint").alias("filled"), F.col(f"o_{r['position']}").cast("bigint").alias("off_scale"),
        ) for r in spec
    ])).alias("_f")
    out = wide.select("n", stacked).select("_f.position", "_f.field", F.col("n").cast("bigint").alias("n"), "_f.filled", "_f.off_scale")
    return out.withColumn("filled_rate", F.when(F.col("n") > 0, F.col("filled") / F.col("n")))


def off_scale_ratings(accepted: DataFrame, rubric_fields: DataFrame) -> DataFrame:
    """One row per accepted record and numeric field whose value lies outside its bounds."""
    spec = [r for r in _bounds(rubric_fields)
            if r["field"] in rubric.NUMERIC_FIELDS and (r["min_value"] is not None or r["max_value"] is not None)]
    hits = F.explode(F.filter(F.array(*[
        F.struct(F.lit(r["field"]).alias("field"), F.col(r["field"]).alias("value"),
                 _off_scale(F.col(r["field"]), r["min_value"], r["max_value"]).alias("_off"))
        for r in spec
    ]), lambda s: s["_off"])).alias("_h")
    return accepted.select("response_id", "video_id", hits).select("response_id", "video_id", "_h.field", "_h.value")


def rating_distribution(accepted: DataFrame) -> DataFrame:
    """Histogram of every numeric field over accepted rows, NULL as a value of its own."""
    long = accepted.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in rubric.NUMERIC_FIELDS
    ])).alias("_v")).select("_v.field", "_v.value")
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    # Every accepted row has one value per field, so a field's counts sum to the row total.
    total = F.sum("n").over(Window.partitionBy("field"))
    return counts.select("field", "value", "n", (F.col("n") / total).cast("double").alias("share"))


def _value_counts(rows: np.ndarray) -> np.ndarray:
    """Add up rows of ``video, missing, value, count`` that differ only in their count, in ascending order."""
    rows = rows[:, np.lexsort(rows[2::-1])]
    first = np.flatnonzero(np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(0)))
    return np.vstack([rows[:3, first], np.add.reduceat(rows[3], first)])


def _pair_sums(counts: np.ndarray) -> tuple[int, int, int, float]:
    """Pairs of equal values, of different ones, of a value and a NULL, and the sum of all differences."""
    if not counts.shape[1]:
        return 0, 0, 0, 0.0
    video, missing, value, n = counts
    first = np.flatnonzero(np.append(True, video[1:] != video[:-1]))
    own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(video))))
    known = np.where(missing == 0, n, 0)
    total = np.add.reduceat(known, first)[own]
    reached = np.cumsum(known)
    reached -= (reached - known)[first][own]
    # Each step between neighbouring values counts for all pairs on both sides of it.
    steps = np.diff(value.astype(float)) * reached[:-1] * (total - reached)[:-1]
    return (int((known * (known - 1) // 2).sum()), int((known * (reached - known)).sum()),
            int(((n - known) * total).sum()), float(steps.sum()))


def _rescored_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of pair sums for each numeric field, from answers sorted by video.

    Of a video that goes on in the next batch, only the counts of its values are kept.
    """
    open_videos = [np.zeros((4, 0), np.int64) for _ in rubric.NUMERIC_FIELDS]
    sums = [[] for _ in rubric.NUMERIC_FIELDS]
    for batch in batches:
        if not batch.num_rows:
            continue
        video = batch.column("video_id").to_numpy()
        for i, field in enumerate(rubric.NUMERIC_FIELDS):
            values = batch.column(field)
            rows = np.vstack([video, values.is_null().to_numpy(zero_copy_only=False), values.fill_null(0).to_numpy(), np.ones(len(video), np.int64)])
            counts = _value_counts(np.hstack([open_videos[i], rows]))
            ended = np.searchsorted(counts[0], video[-1])
            sums[i].append(_pair_sums(counts[:, :ended]))
            open_videos[i] = counts[:, ended:]
    for own, counts in zip(sums, open_videos):
        own.append(_pair_sums(counts))
    columns = zip(*[map(sum, zip(*own)) for own in sums])
    yield pa.RecordBatch.from_arrays([pa.array(rubric.NUMERIC_FIELDS), *map(pa.array, columns)], ["field", "same", "unlike", "missing", "difference"])


def rescore_consistency(accepted: DataFrame) -> DataFrame:
    """How far answers for the same video agree, per numeric field, over all pairs of answers.

    Pairs are counted from the distinct values of a video, in order, and never listed. An answer stays one
    row until its video is counted, so a task holds little more than the ratings themselves. Fields without
    a pair have NULL rates.
    """
    answers = accepted.select("video_id", *rubric.NUMERIC_FIELDS).repartition("video_id").sortWithinPartitions("video_id")
    found = answers.mapInArrow(_rescored_pairs, "field string, same long, unlike long, missing long, difference double")
    found = found.groupBy("field").agg(*[F.sum(c).alias(c) for c in ("same", "unlike", "missing", "difference")])
    fields = accepted.sparkSession.createDataFrame([(f,) for f in rubric.NUMERIC_FIELDS], "field string")
    pairs = F.coalesce(F.col("same") + F.col("unlike"), F.lit(0))
    some = F.when(pairs > 0, pairs)
    return fields.join(found, "field", "left").select(
        "field", pairs.alias("pairs"), F.coalesce("missing", F.lit(0)).cast("long").alias("one_missing"),
        (F.col("same") / some).alias("exact_rate"), (F.col("difference") / some).alias("mean_abs_diff"))


def follower_changes(metadata: DataFrame) -> DataFrame:
    """Every change in a creator's follower count between consecutive scrapes.

    A creator can own a large share of all rows, so rows are ordered within (creator, hour) slices,
    and the last known count of earlier hours comes from a small per-(creator, hour) table. No task
    holds more than one creator-hour.
    """
    rows = metadata.select(
        "user_id", "scraped_at", lenient_long(F.col("id")).alias("_vid"), "user_followers", "id"
    ).distinct().withColumn("_day", F.date_trunc("hour", "scraped_at"))
    order = [F.col("scraped_at"), F.col("_vid"), F.col("id")]
    in_day = Window.partitionBy("user_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_day", F.last("user_followers", ignorenulls=True).over(in_day))
    day_last = rows.where(F.col("user_followers").isNotNull()).groupBy("user_id", "_day").agg(
        F.max_by("user_followers", F.struct(*order)).alias("_last")
    )
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.select("user_id", "_day").distinct()
    # Days without a count still need the carry of the days before them.
    carry = days.join(day_last, ["user_id", "_day"], "left").select(
        "user_id", "_day",
        F.last("_last", ignorenulls=True).over(earlier).alias("_carry"),
    )
    out = rows.join(carry, ["user_id", "_day"], "left").withColumn(
        "previous", F.coalesce("_prev_in_day", "_carry")
    )
    return out.where(
        F.col("user_followers").isNotNull() & F.col("previous").isNotNull() & (F.col("user_followers") != F.col("previous"))
    ).select(
        "user_id", "scraped_at", F.col("previous").cast("bigint"), F.col("user_followers").alias("current"),
        (F.col("user_followers") - F.col("previous")).cast("bigint").alias("change"),
    )


def scoring_lag_by_batch(manifest: DataFrame, responses: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Per batch: videos with a record, and the mean, lower-median and largest wait in seconds
    between landing in storage and their first record."""
    first = responses.groupBy("path").agg(F.min("scored_at").alias("_first"))
    videos = manifest.where(F.col("path").startswith(prefix) & is_video_name("path")).select(
        "path", batch_of(prefix).alias("batch"), "modified_at"
    )
    lags = videos.join(first, "path").select(
        "batch",
        ((F.unix_micros("_first") - F.unix_micros("modified_at")) / F.lit(1e6)).alias("lag"),
    )
    stats = lags.groupBy("batch").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("lag").alias("mean_lag_s"), F.max("lag").alias("max_lag_s")
    )
    median = lower_quantile(lags, ["batch"], "lag", 0.5, "p50_lag_s")
    return stats.join(median, "batch").select("batch", "videos", "mean_lag_s", "p50_lag_s", "max_lag_s")


def scored_without_metadata(accepted: DataFrame, metadata: DataFrame) -> DataFrame:
    """Accepted video ids with no metadata row: their result rows and distinct source paths."""
    ids = metadata.select(lenient_long(F.col("id")).alias("video_id")).where(F.col("video_id").isNotNull())
    orphans = accepted.join(ids, "video_id", "left_anti")
    return orphans.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_results"), F.countDistinct("path").alias("n_paths")
    )


def metadata_without_media(metadata: DataFrame, manifest: DataFrame) -> DataFrame:
    """Metadata videos with no video object anywhere in storage."""
    stored = manifest.where(is_video_name("path")).select(video_id_from_path("path").alias("video_id")).where(
        F.col("video_id").isNotNull()
    )
    meta = metadata.select(lenient_long(F.col("id")).alias("video_id"), "gcs_path", "scraped_at").where(
        F.col("video_id").isNotNull()
    )
    missing = meta.join(stored, "video_id", "left_anti")
    return missing.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max_by("gcs_path", "scraped_at").alias("gcs_path")
    )


def duplicate_results(accepted: DataFrame) -> DataFrame:
    """Video ids with two or more accepted rows, their paths and first and last scoring times."""
    stats = accepted.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_results"), F.countDistinct("path").alias("n_paths"),
        F.min("scored_at").alias("first_scored_at"), F.max("scored_at").alias("last_scored_at"),
    )
    return stats.where(F.col("n_results") >= 2)


def metadata_rule_checks(metadata: DataFrame) -> DataFrame:
    """All metadata rows with ``rules``: the array of rules each breaks (empty when clean)."""
    counts = ("duration",) + COUNT_COLUMNS
    # Copies of one scrape can be a large share of all rows, so they are counted with an aggregate
    # (combined map-side) and joined back, rather than gathered in one window partition.
    copies = metadata.groupBy("id", "scraped_at").agg(F.count(F.lit(1)).alias("_copies"))
    rows = metadata.join(copies, ["id", "scraped_at"], "left").select(*metadata.columns, "_copies")
    checks = [
        ("bad_id", ~F.coalesce(F.col("id").rlike(INTEGER_PATTERN) & F.col("id").try_cast("bigint").isNotNull(), F.lit(False))),
        ("no_lang", F.coalesce(F.col("lang").rlike(r"^\s*$"), F.lit(True))),
        ("null_count", F.greatest(*[F.col(c).isNull() for c in counts])),
        ("negative_count", F.coalesce(F.greatest(*[F.col(c) < 0 for c in counts]), F.lit(False))),
        ("repeat", F.col("_copies") > 1),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return rows.withColumn("rules", rules).drop("_copies")


def metadata_validation(metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split metadata into clean rows (unchanged) and quarantine rows ``id, scraped_at, rule``."""
    checked = metadata_rule_checks(metadata)
    clean = checked.where(F.size("rules") == 0).select(*metadata.columns)
    bad = checked.select("id", "scraped_at", F.explode("rules").alias("rule")).distinct()
    return clean, bad


def rejects_by_reason(classified: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Rejected scoring records per batch and reason, with their distinct paths and video ids."""
    rejected = classified.where(F.col("status") != "accepted")
    return rejected.groupBy(batch_of(prefix).alias("batch"), F.col("status").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("path").alias("paths"),
        F.countDistinct("video_id").alias("videos"),
    )


def scoring_throughput(classified: DataFrame) -> DataFrame:
    """Per UTC hour of scoring time: records, distinct paths, model calls (attempts), failed calls'
    records, their share, and accepted answers; for sizing the model quota of a run."""
    hour = F.date_trunc("hour", F.col("scored_at")).alias("hour")
    stats = classified.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("path").alias("paths"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count(F.col("error")).alias("errors"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
    )
    return stats.select(
        "hour", "records", "paths", "attempts", "errors",
        (F.col("errors") / F.col("records")).cast("double").alias("error_share"), "accepted",
    )
