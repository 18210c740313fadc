"""Whole jobs: each takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``media_manifest.parquet``, ``video_metadata.parquet``,
``model_responses.parquet``, ``human_labels.parquet``, ``run_log.parquet``, ``scoring_configs.parquet``,
``rubric_fields.parquet``).
"""
