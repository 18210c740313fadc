"""Streaming sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.session import read_table, use_utc


def parquet_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob``; new files are new rows.

    The schema is taken from the files present at start, as file streams need a fixed schema.
    """
    use_utc(spark)
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the table ``<tables_dir>/<name>.parquet``, stored as one file or as a folder of part files.

    A file stream takes a single file only by a pattern, and a pattern that matches a folder reads the
    files in it, so the path is written as a pattern that matches nothing but the table.
    """
    use_utc(spark)
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}[.]parquet")
