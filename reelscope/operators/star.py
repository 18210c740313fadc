"""The star schema: language and user dimensions, the video dimension and the fact table.

Dimensions are built from all metadata rows, scored or not; the video dimension and the fact come
from joining metadata to results on the 64-bit id. Repeats on either side multiply, as in the plain
inner joins the schema is defined by, and a NULL language never matches the language dimension.

The results are always joined by sorting both sides. They are parsed from compressed answers, whose
stored size says little about theirs: Spark would take them for small and gather them on the driver.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.sources.metadata import COUNT_COLUMNS, scan_metadata

USER_COLUMNS = ("user_id", "user", "user_nickname", "user_signature", "user_followers", "user_videos")

FACT_METADATA = ("user_id", "createTimeISO", "duration") + COUNT_COLUMNS


def with_audit_columns(df: DataFrame, run_ts: datetime, with_date: bool = True, tz: str = rubric.PROJECT_TZ) -> DataFrame:
    """Stamp rows with one load instant ``created_at`` and, optionally, its ``analysis_date``.

    The instant is read once by the caller, so every row and table of a load agrees; the date is the
    instant's calendar date in the project time zone, daylight saving applied.
    """
    out = df.withColumn("created_at", F.lit(run_ts).cast("timestamp"))
    if with_date:
        local_day = run_ts.astimezone(ZoneInfo(tz)).date()
        out = out.withColumn("analysis_date", F.lit(local_day).cast("date"))
    return out


def dim_lang(metadata: DataFrame, run_ts: datetime) -> DataFrame:
    """Every distinct ``lang`` (NULL and '' included) with ``lang_id`` 1, 2, ... in byte order, NULL first."""
    langs = metadata.select("lang").distinct()
    # One row per language: a handful of rows, so the single ordered window is cheap.
    order = Window.orderBy(F.col("lang").asc_nulls_first())
    keyed = langs.select(F.row_number().over(order).cast("bigint").alias("lang_id"), "lang")
    return with_audit_columns(keyed, run_ts, with_date=False)


def dim_user(metadata: DataFrame, run_ts: datetime) -> DataFrame:
    """Each distinct six-field creator record; a creator whose counts changed has several rows."""
    users = metadata.select(*USER_COLUMNS).distinct()
    return with_audit_columns(users, run_ts, with_date=False)


def _keyed_metadata(metadata: DataFrame) -> DataFrame:
    return scan_metadata(metadata)


def dim_video(metadata: DataFrame, results: DataFrame, run_ts: datetime) -> DataFrame:
    """Caption and storage path of scored videos, one row per (metadata row, results row) match."""
    m = _keyed_metadata(metadata).select("video_id", "text", "gcs_path")
    joined = m.join(results.select("video_id").hint("merge"), "video_id")
    return with_audit_columns(joined, run_ts, with_date=False)


def fact_rows(metadata: DataFrame, results: DataFrame, langs: DataFrame) -> DataFrame:
    """Fact rows without audit columns: results joined to metadata on id and to ``langs`` on lang."""
    m = _keyed_metadata(metadata).select("video_id", "lang", *FACT_METADATA)
    joined = m.join(results.select(*rubric.RESULT_COLUMNS).hint("merge"), "video_id").join(
        langs.select("lang", "lang_id"), "lang"
    )
    return joined.select(
        "video_id", "user_id", "lang_id", "createTimeISO", "duration", *COUNT_COLUMNS, *rubric.FIELDS
    )


def fact_video_analytics(metadata: DataFrame, results: DataFrame, langs: DataFrame, run_ts: datetime) -> DataFrame:
    """The fact table: ``fact_rows`` plus ``analysis_date`` and ``created_at``."""
    fact = with_audit_columns(fact_rows(metadata, results, langs), run_ts)
    return fact.select(*[c for c in fact.columns if c not in ("analysis_date", "created_at")], "analysis_date", "created_at")
