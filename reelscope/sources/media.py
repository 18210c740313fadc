"""The object-store listing: batch folders, video objects and file-name ids.

The listing is a DataFrame with at least ``path`` (the object name below the bucket). It can come
from a listing table (``media_manifest``) or from the files themselves with :func:`list_objects`.
Batches are folders directly under a prefix, and "newest" means the greatest name as text, so
``2024-9-30`` outranks ``2024-10-02``; there is no date parsing and no fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.ids import is_video_name, video_id_from_path

VIDEO_GLOB = "*.[mM][pP]4"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List video files under ``root`` at any depth as ``path, size_bytes, modified_at``.

    File contents are never read: only the listing columns are selected, so the binary source
    prunes ``content``. ``path`` is made relative to ``root``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", VIDEO_GLOB)
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    base = (root.rstrip("/") + "/").split("://", 1)[-1]
    start = F.instr(F.col("path"), base) + F.lit(len(base))
    return files.withColumn("path", F.substr(F.col("path"), start))


def batch_of(prefix: str) -> F.Column:
    """The folder name right after ``prefix`` in ``path``; NULL when the path has no such folder."""
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return F.when(
        F.col("path").startswith(prefix) & rest.contains("/"), F.substring_index(rest, "/", 1)
    )


def list_batches(manifest: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Batch folders directly under ``prefix``, newest first: ``batch, rank``.

    Every object type counts. Rank 1 is the greatest name in byte order; ranks have no gaps.
    """
    batches = (
        manifest.where(F.col("path").startswith(prefix))
        .select(batch_of(prefix).alias("batch"))
        .where(F.col("batch").isNotNull())
        .distinct()
    )
    # One row per folder: a small table, so a single ordered window is cheap.
    return batches.select(
        "batch", F.row_number().over(Window.orderBy(F.col("batch").desc())).cast("bigint").alias("rank")
    )


def scan_media(manifest: DataFrame, prefix: str = "clips/") -> DataFrame:
    """Every video object under ``prefix`` at any depth: ``path, size_bytes, modified_at``."""
    return manifest.where(F.col("path").startswith(prefix) & is_video_name("path")).select(
        "path", "size_bytes", "modified_at"
    )


def newest_batch(manifest: DataFrame, prefix: str = "clips/") -> str | None:
    """Name of the newest batch under ``prefix``, over all object types; None if there is none."""
    row = (
        manifest.where(F.col("path").startswith(prefix))
        .select(batch_of(prefix).alias("batch"))
        .agg(F.max("batch").alias("batch"))
        .first()
    )
    return row["batch"] if row else None


def latest_batch_media(manifest: DataFrame, prefix: str = "clips/", batch: str | None = None) -> DataFrame:
    """Videos of the newest batch, sub-folders included: ``batch, path``.

    The batch is chosen over all object names before the video filter; a newest batch without
    videos gives an empty result, never an older batch. The chosen name becomes a literal prefix,
    so the scan of the listing is pruned to that folder.
    """
    if batch is None:
        batch = newest_batch(manifest, prefix)
    if batch is None:
        return manifest.where(F.lit(False)).select(F.lit(None).cast("string").alias("batch"), "path")
    folder = f"{prefix}{batch}/"
    return manifest.where(F.col("path").startswith(folder) & is_video_name("path")).select(
        F.lit(batch).alias("batch"), "path"
    )


def with_video_id(manifest: DataFrame) -> DataFrame:
    """Each object's numeric video id from its file name: ``path, video_id`` (NULL for bad names)."""
    return manifest.select("path", video_id_from_path("path").alias("video_id"))
