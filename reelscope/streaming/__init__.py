"""Structured Streaming jobs for the incremental parts of the pipeline.

Sources are Parquet folders read as file streams (new files are new rows). Every job checkpoints
its progress, and every sink is idempotent per micro-batch (the file sink's own log, or writes keyed
by batch id, or versioned merges), so a stopped and restarted stream neither loses nor repeats rows.
"""
