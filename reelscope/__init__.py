"""reelscope: short-video scoring and engagement analytics as Spark jobs.

Layers:

* ``sources``   - reading the object listing, metadata and saved model answers.
* ``functions`` - column expressions (file-name ids, strict integers, JSON answers, statistics).
* ``operators`` - DataFrame-to-DataFrame jobs: answer ingestion, star schema, engagement,
  audits, label validation, approximate summaries.
* ``sinks``     - append, stamped append, versioned upsert and star publication.
* ``plans``     - whole jobs that take ``(spark, tables_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["rubric"]
