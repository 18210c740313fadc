"""Shared pieces of the jobs: table access and the frequently reused derived tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.current import current_results, latest_metadata_snapshot
from reelscope.operators.responses import accepted_results, classify_records
from reelscope.operators.star import dim_lang, fact_rows
from reelscope.session import read_table, shared_dir, use_utc


# Placeholder instant for derived tables whose audit columns are dropped.
UNSTAMPED = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Tables:
    """Lazy access to the input tables of one folder; the session is pinned to UTC."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        shared_dir(spark)
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    # Derived tables used by many jobs.
    def classified(self) -> DataFrame:
        return classify_records(self.model_responses)

    def results(self) -> DataFrame:
        """Accepted results over all saved answers (the whole results history)."""
        return accepted_results(self.classified())

    def current(self) -> DataFrame:
        """One current result per video."""
        return current_results(accepted_results(self.classified(), keep=("scored_at", "response_id")))

    def snapshot(self) -> DataFrame:
        return latest_metadata_snapshot(self.video_metadata)

    def fact(self) -> DataFrame:
        """Fact rows without audit columns (the run instant plays no part)."""
        meta = self.video_metadata
        langs = dim_lang(meta, UNSTAMPED).select("lang", "lang_id")
        return fact_rows(meta, self.results(), langs)
