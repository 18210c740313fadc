"""Scraped video metadata and its 64-bit join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.ids import strict_long

# The metadata columns the star schema reads. A missing one must fail the job: a column called
# ``user`` that is absent would otherwise resolve to the session's user name in SQL.
STAR_COLUMNS = (
    "id", "text", "gcs_path", "lang", "createTimeISO", "duration", "user_id", "user",
    "user_nickname", "user_signature", "user_followers", "user_videos", "video_likes",
    "video_shares", "video_plays", "video_bookmarks", "video_comments",
)

COUNT_COLUMNS = ("video_likes", "video_shares", "video_plays", "video_bookmarks", "video_comments")


def require_columns(df: DataFrame, columns, what: str = "metadata") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def scan_metadata(metadata: DataFrame) -> DataFrame:
    """All metadata rows unchanged plus ``video_id``: ``id`` read strictly as a 64-bit integer.

    A missing star column fails at once; an id that is not a sign and ASCII digits in range fails
    the query when it runs, with no output.
    """
    require_columns(metadata, STAR_COLUMNS)
    return metadata.withColumn("video_id", strict_long(F.col("id"), "metadata id"))
