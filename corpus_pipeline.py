"""Prepare documents for training a language model, from raw text to packed token sequences.

``run`` applies the stages in order. Every stage takes ``(spark, docs, sf_dir)``, works on all documents
that the one before it kept, and is written to the shared folder before the next one reads it; so a lost
executor costs only the stage at work. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import packing, passages, secrets, set_join, toxicity
from reelscope.llm.membership import Members
from reelscope.session import fresh_path, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected toxicity grade stays below one half, learned from the labelled ones."""
    model = toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.severity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares 80 % of its five-word shingles."""
    groups = set_join.similar_texts(docs, size=5, part=80, whole=100)
    copies = groups.where("doc_id != component_id").select("doc_id").checkpoint()
    # Most texts are no copy of another, and need not move for the join.
    suspect = Members(copies).maybe(F.col("doc_id"))
    kept = docs.where(suspect).join(copies, "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~suspect).union(kept)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has."""
    return passages.without_passages(docs, passages.repeated_passages(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of every secret, encoded ones included."""
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, as a row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
