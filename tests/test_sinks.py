"""Appends, stamped appends, versioned merges and star publication."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.operators.responses import accepted_results, classify_records
from reelscope.sinks.star import publish_star
from reelscope.sinks.tables import RESULTS_SCHEMA, VersionedTable, append_results, append_stamped
from reelscope.operators.current import current_results
from tests.compare import _sort_key

T = datetime(2024, 10, 2, 21, 30, tzinfo=timezone.utc)


def results(spark, folder):
    return accepted_results(classify_records(spark.read.parquet(f"{folder}/model_responses.parquet")))


def test_append_creates_then_appends_never_replaces(spark, sf001):
    target = tempfile.mkdtemp(prefix="results-") + "/ai_results"
    rows = results(spark, sf001)
    n = rows.count()
    assert append_results(rows, target).count() == n
    assert append_results(rows, target).count() == 2 * n
    assert spark.read.parquet(target).schema == RESULTS_SCHEMA


def test_append_refuses_null_ids_and_wrong_schema_whole(spark, sf001):
    target = tempfile.mkdtemp(prefix="results-") + "/ai_results"
    good = results(spark, sf001).limit(5)
    append_results(good, target)
    bad = good.withColumn("video_id", F.when(F.col("ai_positivity") > 100, F.col("video_id")))
    with pytest.raises(ValueError):
        append_results(bad, target)
    with pytest.raises(ValueError):
        append_results(good.withColumn("ai_positivity", F.col("ai_positivity").cast("int")), target)
    assert spark.read.parquet(target).count() == 5


def test_append_stamped_adds_one_instant(spark, sf001):
    target = tempfile.mkdtemp(prefix="stamped-") + "/labels"
    rows = spark.read.parquet(f"{sf001}/human_labels.parquet")
    out = append_stamped(rows, target, T)
    assert out.count() == rows.count()
    assert [r[0] for r in out.select("created_at").distinct().collect()] == [datetime(2024, 10, 2, 21, 30)]
    assert append_stamped(rows, target, T).count() == 2 * rows.count()


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    rows = accepted_results(
        classify_records(spark.read.parquet(f"{sf001}/model_responses.parquet")), keep=("scored_at", "response_id")
    )
    early = rows.where(F.col("scored_at") < F.lit(datetime(2024, 9, 1, tzinfo=timezone.utc)))
    late = rows.where(F.col("scored_at") >= F.lit(datetime(2024, 9, 1, tzinfo=timezone.utc)))
    key, order = "video_id", ["scored_at", "response_id"]
    a = VersionedTable(spark, tempfile.mkdtemp(prefix="upsert-a-"), key, order)
    b = VersionedTable(spark, tempfile.mkdtemp(prefix="upsert-b-"), key, order, compact_every=2)
    a.merge(early)
    a.merge(late)
    a.merge(late)
    for part in (late, early, late, early):
        b.merge(part)
    want = sorted(map(tuple, current_results(rows).collect()), key=_sort_key)
    assert sorted(map(tuple, a.read().drop("response_id").collect()), key=_sort_key) == want
    assert sorted(map(tuple, b.read().drop("response_id").collect()), key=_sort_key) == want
    kinds = [r["kind"] for r in spark.read.parquet(f"{b.root}/log").orderBy("version").collect()]
    assert kinds[0] == "full" and "full" in kinds[1:] and "delta" in kinds


def test_publish_writes_four_tables_with_one_instant(spark, sf001):
    target = tempfile.mkdtemp(prefix="star-")
    meta = spark.read.parquet(f"{sf001}/video_metadata.parquet")
    fact = publish_star(meta, results(spark, sf001), target, T)
    for name in ("dim_lang", "dim_user", "dim_video", "fact_video_analytics"):
        stamps = spark.read.parquet(f"{target}/{name}").select("created_at").distinct().collect()
        assert [r[0] for r in stamps] == [datetime(2024, 10, 2, 21, 30)]
    assert [r[0] for r in fact.select("analysis_date").distinct().collect()] == [datetime(2024, 10, 3).date()]
    langs = {r["lang_id"]: r["lang"] for r in spark.read.parquet(f"{target}/dim_lang").collect()}
    assert langs[1] is None and langs[2] == ""
    joined = fact.join(spark.read.parquet(f"{target}/dim_lang"), "lang_id")
    assert joined.count() == fact.count()


def test_publish_fails_on_a_bad_metadata_id_before_writing(spark, sf001):
    target = tempfile.mkdtemp(prefix="star-")
    meta = spark.read.parquet(f"{sf001}/video_metadata.parquet")
    broken = meta.withColumn("id", F.when(F.col("duration") == 7, F.lit("abc")).otherwise(F.col("id")))
    with pytest.raises(ValueError):
        publish_star(broken, results(spark, sf001), target, T)
    with pytest.raises(Exception):
        spark.read.parquet(f"{target}/dim_lang").count()


def test_missing_user_column_fails(spark, sf001):
    from reelscope.sources.metadata import scan_metadata

    meta = spark.read.parquet(f"{sf001}/video_metadata.parquet").drop("user")
    with pytest.raises(ValueError):
        scan_metadata(meta)


def test_results_columns_in_fixed_order():
    assert [f.name for f in RESULTS_SCHEMA.fields] == list(rubric.RESULT_COLUMNS)
