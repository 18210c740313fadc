"""The operators applied to whole tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    bpe, grammar, lines, packing, passages, ranked_search, secrets, set_join, source_audit, top_matches, toxicity, url_rules, winnowing)
from reelscope.session import fresh_path, read_table

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the url rules, aliases included."""
    return url_rules.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a grammar-compressed token file and list them as read back from it."""
    path = fresh_path(spark, "token-file")
    grammar.write_token_file(read_table(spark, tables_dir, "documents"), path)
    stored = grammar.read_token_file(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay all documents into training sequences of 1024 tokens, with a checksum for each piece."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document."""
    return winnowing.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of plain ones, their digest, and all spans with decoded ones."""
    found = secrets.scan_documents(read_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda x: x["layer"] == "")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product of scaled integers."""
    vectors = read_table(spark, tables_dir, "embeddings").selectExpr("vec_id id", "cast(embedding as array<double>) x")
    finite = "forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    vectors = vectors.where(f"x is not null and {finite}").selectExpr("id", "transform(x, v -> floor(256 * v)) vector")
    best = top_matches.top_matches(vectors.where("id % 50 = 0"), vectors, 5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def encode_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token ids and decode them again, with digests of both."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"))
    return bpe.decode_documents(encoded).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected toxicity grade of every document, learned from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.grade_documents(documents, toxicity.fit_severity(documents, read_table(spark, tables_dir, "labels")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return set_join.similar_texts(read_table(spark, tables_dir, "documents"), size=4, part=85, whole=100)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts, and a digest of the text that is left without lines of earlier documents."""
    documents = read_table(spark, tables_dir, "documents")
    kept = lines.without_repeated_lines(documents, lines.keep_bitmaps(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and each one's telling words."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))


def search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search.ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
