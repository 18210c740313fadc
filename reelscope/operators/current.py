"""Current state: one metadata row per video and one result per video.

Both pick a winner per key with ``max_by`` over an ordering struct. That is a plain aggregate, so
Spark combines it map-side before the shuffle: a video scraped many times, or a creator owning a
large share of rows, adds no extra shuffle volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.ids import strict_long


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key`` (a column or list of columns): the row with the greatest ``order``
    tuple, all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*others), F.struct(*order)).alias("_w")
    picked = df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    return picked.select(*df.columns)


def latest_metadata_snapshot(metadata: DataFrame) -> DataFrame:
    """One row per ``id``: its latest scrape by ``scraped_at``; late rows compete on that time.

    Rows equal in ``id`` and ``scraped_at`` are copies, so the winner is well defined, and merging
    a snapshot with later input gives the same rows as one pass over the union.
    """
    return latest_per_key(metadata, "id", ["scraped_at"])


def current_results(accepted: DataFrame) -> DataFrame:
    """One result per ``video_id``: the accepted answer with the greatest (scored_at, response_id).

    ``accepted`` holds the results columns plus ``scored_at`` and ``response_id``. Returns the 13
    results columns plus ``scored_at``. Joins with them sort both sides: Spark would judge the parsed
    answers by their compressed size, and gather them on the driver to broadcast them.
    """
    cols = list(rubric.RESULT_COLUMNS) + ["scored_at"]
    best = latest_per_key(accepted.select(*cols, "response_id"), "video_id", ["scored_at", "response_id"])
    return best.select(*cols).hint("merge")


def keyed_snapshot(metadata: DataFrame) -> DataFrame:
    """The current metadata snapshot with ``video_id`` (the id read strictly as an integer)."""
    return latest_metadata_snapshot(metadata).withColumn("video_id", strict_long(F.col("id"), "metadata id"))
