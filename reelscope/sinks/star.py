"""Publishing the star schema: four tables replaced under one run instant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.ids import INTEGER_PATTERN
from reelscope.operators import star as S
from reelscope.session import shared_dir
from reelscope.sinks.tables import write_table
from reelscope.sources.metadata import STAR_COLUMNS, require_columns

# Broadcast the written language dimension only while it stays below this many rows.
BROADCAST_DIM_ROWS = 100_000


def check_metadata_ids(metadata: DataFrame) -> None:
    """Fail before anything is written when a metadata id is not a 64-bit integer."""
    bad = metadata.select("id").where(
        F.col("id").isNotNull() & ~(F.col("id").rlike(INTEGER_PATTERN) & F.col("id").try_cast("bigint").isNotNull())
    )
    first = bad.limit(1).collect()
    if first:
        raise ValueError(f"metadata id is not a 64-bit integer: {first[0]['id']!r}")


def publish_star(metadata: DataFrame, results: DataFrame, target: str, run_ts: datetime) -> DataFrame:
    """Replace ``dim_lang``, ``dim_user``, ``dim_video`` and ``fact_video_analytics`` under ``target``.

    All four carry the same ``created_at``. ``dim_lang`` is written first and the fact is joined to
    the written table, so ids in the two agree. The results are checkpointed because both the video
    dimension and the fact read them. Returns the fact table read back.
    """
    spark = metadata.sparkSession
    require_columns(metadata, STAR_COLUMNS)
    check_metadata_ids(metadata)
    shared_dir(spark)
    history = results.checkpoint()
    write_table(S.dim_lang(metadata, run_ts), f"{target}/dim_lang", "overwrite")
    langs = spark.read.parquet(f"{target}/dim_lang")
    if langs.count() <= BROADCAST_DIM_ROWS:
        langs = F.broadcast(langs)
    write_table(S.dim_user(metadata, run_ts), f"{target}/dim_user", "overwrite")
    write_table(S.dim_video(metadata, history, run_ts), f"{target}/dim_video", "overwrite")
    write_table(S.fact_video_analytics(metadata, history, langs, run_ts), f"{target}/fact_video_analytics", "overwrite")
    return spark.read.parquet(f"{target}/fact_video_analytics")
