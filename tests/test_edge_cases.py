"""Batches, ids and star tables on small made-up inputs."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Row

from reelscope import rubric
from reelscope.operators import star as S
from reelscope.sources.media import latest_batch_media, list_batches, newest_batch
from reelscope.sources.metadata import scan_metadata

T = datetime(2024, 10, 1, 21, 30, tzinfo=timezone.utc)


def listing(spark, paths):
    return spark.createDataFrame([(p, 1, None) for p in paths], "path string, size_bytes bigint, modified_at timestamp")


def test_newest_batch_is_greatest_text(spark):
    m = listing(spark, ["clips/2024-9-30/1.mp4", "clips/2024-10-01/2.mp4", "clips/2024-10-01/x/3.mp4"])
    assert newest_batch(m, "clips/") == "2024-9-30"
    assert [r["batch"] for r in list_batches(m, "clips/").orderBy("rank").collect()] == ["2024-9-30", "2024-10-01"]


def test_no_fallback_when_newest_batch_has_no_video(spark):
    m = listing(spark, ["clips/2024-10-02/notes.txt", "clips/2024-10-01/2.mp4"])
    assert latest_batch_media(m, "clips/").count() == 0


def test_sub_folders_and_case_insensitive_extension(spark):
    m = listing(spark, ["clips/b/1.mp4", "clips/b/extra/2.MP4", "clips/b/raw/2/3.Mp4", "clips/b/4.mov", "clips/b/5.json"])
    assert sorted(r["path"] for r in latest_batch_media(m, "clips/").collect()) == [
        "clips/b/1.mp4", "clips/b/extra/2.MP4", "clips/b/raw/2/3.Mp4"]


def test_empty_prefix_lists_top_level_folders(spark):
    m = listing(spark, ["clips/b/1.mp4", "archive/b/2.mp4", "top.mp4"])
    assert sorted(r["batch"] for r in list_batches(m, "").collect()) == ["archive", "clips"]


def metadata_rows(spark, rows):
    base = dict(text="t", gcs_path="gs://bucket/clips/b/1.mp4", createTimeISO="2024-09-01T10:00:00.000Z", duration=10,
                user="u", user_nickname="n", user_signature="s", user_videos=3, video_likes=1, video_shares=1,
                video_plays=10, video_bookmarks=1, video_comments=1, scraped_at=datetime(2024, 9, 2))
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows]).select(
        "id", "text", "gcs_path", "lang", "createTimeISO", "duration", "user_id", "user", "user_nickname",
        "user_signature", "user_followers", "user_videos", "video_likes", "video_shares", "video_plays",
        "video_bookmarks", "video_comments", "scraped_at")


def results_rows(spark, ids):
    cols = {f: (None if f != rubric.TEXT_FIELD else "N/A") for f in rubric.FIELDS}
    return spark.createDataFrame([Row(video_id=i, **cols) for i in ids], rubric.RESULTS_DDL)


def test_copies_multiply_and_null_language_stays_out_of_the_fact(spark):
    meta = metadata_rows(spark, [
        dict(id="42", lang=None, user_id=1, user_followers=5),
        dict(id="43", lang="en", user_id=1, user_followers=6),
    ])
    res = results_rows(spark, [42, 42, 43])
    assert S.dim_video(meta, res, T).count() == 3
    langs = S.dim_lang(meta, T)
    fact = S.fact_video_analytics(meta, res, langs, T)
    assert [r["video_id"] for r in fact.collect()] == [43]
    assert S.dim_user(meta, T).count() == 2
    assert {r["lang_id"]: r["lang"] for r in langs.collect()} == {1: None, 2: "en"}


def test_analysis_date_is_the_project_zone_date(spark):
    meta = metadata_rows(spark, [dict(id="43", lang="en", user_id=1, user_followers=5)])
    fact = S.fact_video_analytics(meta, results_rows(spark, [43]), S.dim_lang(meta, T), T)
    row = fact.first()
    assert str(row["analysis_date"]) == "2024-10-02"
    assert row["created_at"] == datetime(2024, 10, 1, 21, 30)


def test_a_bad_metadata_id_fails_the_query(spark):
    meta = metadata_rows(spark, [dict(id="abc", lang="en", user_id=1, user_followers=5)])
    with pytest.raises(Exception):
        scan_metadata(meta).collect()
    big = metadata_rows(spark, [dict(id="9223372036854775808", lang="en", user_id=1, user_followers=5)])
    with pytest.raises(Exception):
        scan_metadata(big).collect()
