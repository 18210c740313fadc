"""Parquet table sinks.

Parquet tables have no transactions, no ``NOT NULL`` and cannot be overwritten while being read. So
appends check their rows before writing anything, and keyed upserts write a new version folder and
then commit it by appending one row to a small version log; readers only see committed versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelscope import rubric
from reelscope.operators.current import latest_per_key
from reelscope.session import shared_dir

RESULTS_SCHEMA = StructType(
    [StructField("video_id", LongType())]
    + [StructField(f, StringType() if f == rubric.TEXT_FIELD else LongType()) for f in rubric.FIELDS]
)


def write_table(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _same_shape(df: DataFrame, schema: StructType) -> bool:
    return [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def append_checked(df: DataFrame, path: str, schema: StructType, key: str | None = None) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path``, creating it with ``schema`` if absent.

    A batch whose columns differ from ``schema``, or with a NULL ``key``, is refused whole and the
    table is left as it was. The batch is checkpointed first, so the check and the write read the
    same rows and upstream work runs once. Returns the table read back.
    """
    spark = df.sparkSession
    if not _same_shape(df, schema):
        raise ValueError(f"refusing append to {path}: schema {df.schema.simpleString()} is not {schema.simpleString()}")
    existing = read_if_exists(spark, path)
    if existing is not None and not _same_shape(existing, schema):
        raise ValueError(f"refusing append to {path}: the table has schema {existing.schema.simpleString()}")
    shared_dir(spark)
    batch = df.checkpoint()
    if key is not None and not batch.where(F.col(key).isNull()).isEmpty():
        raise ValueError(f"refusing append to {path}: rows with NULL {key}")
    write_table(batch, path, "append")
    return spark.read.parquet(path)


def append_results(df: DataFrame, path: str) -> DataFrame:
    """Append accepted results to the permanent 13-column results table; never overwrites."""
    return append_checked(df.select(*rubric.RESULT_COLUMNS), path, RESULTS_SCHEMA, key="video_id")


def append_stamped(df: DataFrame, path: str, run_ts: datetime) -> DataFrame:
    """Append rows to any table with one ``created_at`` instant on every row.

    The table is created with ``created_at`` in its schema; a row error fails the whole call.
    """
    stamped = df.withColumn("created_at", F.lit(run_ts).cast("timestamp"))
    return append_checked(stamped, path, stamped.schema)


class VersionedTable:
    """A keyed Parquet table: full versions plus merge-on-read deltas, committed through a log.

    ``<root>/data/v=<n>`` holds version ``n``: either the full table or a delta (the winning rows of
    one merged batch). ``<root>/log`` lists committed versions with their kind; appending a log row
    is the commit, so a failed write leaves the previous state current. A merge writes only its own
    rows, so its cost follows the batch, not the table; a read takes the latest full version and the
    deltas after it and keeps, per key, the row with the greatest ordering columns. Every
    ``compact_every`` deltas a merge writes a new full version instead. Versions are never modified,
    so a DataFrame read earlier stays valid while later merges commit.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str] | None = None,
                 order: list[str] | None = None, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key, self.order, self.compact_every = key, order, compact_every

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/log")

    def _live_entries(self) -> list[tuple[int, str]]:
        """Committed versions from the latest full one on: a short list."""
        log = self._log()
        if log is None:
            return []
        last_full = log.where(F.col("kind") == "full").agg(F.max("version")).first()[0]
        live = log if last_full is None else log.where(F.col("version") >= last_full)
        # A retried commit can log a version twice; each version counts once.
        return sorted({(r["version"], r["kind"]) for r in live.select("version", "kind").collect()})

    def current_version(self) -> int | None:
        entries = self._live_entries()
        return entries[-1][0] if entries else None

    def _path(self, version: int) -> str:
        return f"{self.root}/data/v={version:08d}"

    def read(self) -> DataFrame | None:
        entries = self._live_entries()
        if not entries:
            return None
        frames = [self.spark.read.parquet(self._path(v)) for v, _ in entries]
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        if len(frames) == 1:
            return rows
        return latest_per_key(rows, self.key, self.order)

    def _commit(self, state: DataFrame, kind: str, version: int) -> None:
        write_table(state, self._path(version), "overwrite")
        entry = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(kind).alias("kind"),
            F.current_timestamp().alias("committed_at"),
        )
        write_table(entry, f"{self.root}/log", "append")

    def replace(self, state: DataFrame) -> None:
        """Commit ``state`` as the next full version."""
        self._commit(state, "full", (self.current_version() or 0) + 1)

    def merge(self, updates: DataFrame, key: str | list[str] | None = None, order: list[str] | None = None) -> None:
        """Merge ``updates``: per key, the row with the greatest ordering columns wins."""
        self.key, self.order = key or self.key, order or self.order
        entries = self._live_entries()
        version = (entries[-1][0] if entries else 0) + 1
        winners = latest_per_key(updates, self.key, self.order)
        if not entries:
            self._commit(winners, "full", version)
            return
        current = self.read()
        winners = winners.select(*current.columns)
        if len(entries) >= self.compact_every:
            self._commit(latest_per_key(current.unionByName(winners), self.key, self.order), "full", version)
        else:
            self._commit(winners, "delta", version)

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """Current rows of the keys in ``keys`` only (a semi join placed before the resolution)."""
        entries = self._live_entries()
        if not entries:
            return None
        k = [self.key] if isinstance(self.key, str) else list(self.key)
        frames = [self.spark.read.parquet(self._path(v)).join(keys.select(*k), k, "left_semi") for v, _ in entries]
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        return rows if len(frames) == 1 else latest_per_key(rows, self.key, self.order)
