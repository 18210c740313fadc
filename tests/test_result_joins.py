"""Parsed answers are joined to the metadata without being gathered on Spark's driver."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.operators import engagement, star
from reelscope.operators.current import current_results, keyed_snapshot
from reelscope.sources.metadata import STAR_COLUMNS

NOW = datetime(2024, 10, 2, tzinfo=timezone.utc)
TEXT = {"text", "gcs_path", "lang", "createTimeISO", "user", "user_nickname", "user_signature"}


def metadata(spark):
    return spark.range(1, 4).select(
        F.col("id").cast("string"), *[F.lit("en" if c in TEXT else 7).cast("string" if c in TEXT else "long").alias(c)
                                      for c in STAR_COLUMNS if c != "id"], F.lit(NOW).alias("scraped_at"))


def results(spark):
    fields = [F.lit("N/A").alias(f) if f == rubric.TEXT_FIELD else F.lit(3).cast("long").alias(f) for f in rubric.FIELDS]
    return spark.range(1, 4).select(F.col("id").alias("video_id"), *fields, F.lit(NOW).alias("scored_at"), F.col("id").alias("response_id"))


def langs(spark):
    return star.dim_lang(metadata(spark), NOW).select("lang", "lang_id")


JOINS = {
    "fact rows": lambda s: star.fact_rows(metadata(s), results(s), langs(s)),
    "stamped fact": lambda s: star.fact_video_analytics(metadata(s), results(s), langs(s), NOW),
    "summary by language": lambda s: engagement.language_engagement_summary(keyed_snapshot(metadata(s)), current_results(results(s))),
    "rated snapshot": lambda s: keyed_snapshot(metadata(s)).join(current_results(results(s)).select("video_id", *rubric.NUMERIC_FIELDS), "video_id"),
    "one row per rating": lambda s: keyed_snapshot(metadata(s)).join(current_results(results(s)).select(
        "video_id", F.explode(F.array(*rubric.NUMERIC_FIELDS)).alias("x")), "video_id"),
    "video dimension": lambda s: star.dim_video(metadata(s), results(s), NOW),
}


@pytest.mark.parametrize("name", JOINS)
def test_results_are_not_broadcast(spark, name):
    joined = JOINS[name](spark)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        joined.explain()
    assert "SortMergeJoin [video_id" in plan.getvalue()
    assert "BroadcastHashJoin [video_id" not in plan.getvalue()
    assert joined.count() > 0
