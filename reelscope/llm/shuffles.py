"""Give back the disk space of shuffles that are no longer needed."""

from __future__ import annotations

import gc
import time

from pyspark.sql import SparkSession


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles that nothing refers to, as after a checkpoint.

    Spark notices this when the driver's JVM collects garbage, which by itself it may not do for half an hour.
    The shuffles of the very last job stay until another one has run, and listeners hold a finished query for a
    moment longer; hence the second pass.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
