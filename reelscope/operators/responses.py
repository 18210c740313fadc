"""Saved model answers to typed result rows.

Every scoring record is classified once: ``bad_id`` when its file name gives no video id,
``scorer_error`` when the model call failed, ``bad_json`` when the answer is not exactly one JSON
object, else ``accepted``. Accepted answers become the 13-column results rows. Records stored twice
(same ``response_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.answers import (
    answer_object,
    description_text,
    field_value,
    lenient_integer,
    object_keys,
)
from reelscope.functions.ids import video_id_from_path

RECORD_COLUMNS = ("response_id", "path", "scored_at", "attempts", "error", "raw_response")


def parsed_once(raw: Column) -> Column:
    """The parsed answer object, as a column that later filters cannot re-evaluate.

    Filters on status would otherwise be pushed below the projection that parses, repeating the
    parse inside the filter. A generator output is a boundary for that pushdown, so the object is
    produced by exploding a one-element array (a NULL element still gives its row).
    """
    return F.explode(F.array(answer_object(raw)))


def distinct_records(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; stored copies of a record are identical."""
    return responses.select(*RECORD_COLUMNS).dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Whether each answer is one well-formed JSON object, and its sorted keys if so.

    Returns ``response_id, is_valid, keys``.
    """
    obj = answer_object(F.col("raw_response"))
    parsed = distinct_records(responses).select("response_id", obj.alias("_obj"))
    return parsed.select(
        "response_id",
        F.col("_obj").isNotNull().alias("is_valid"),
        F.when(F.col("_obj").isNotNull(), object_keys(F.col("_obj"))).alias("keys"),
    )


def with_typed_fields(df: DataFrame, obj_col: str = "_obj") -> DataFrame:
    """Add the 12 rubric columns read from the parsed answer ``obj_col`` (and drop it).

    The work is staged over three projections: each field's value, then its kind and text, then
    the typed column. Spark keeps a projection of its own for an expensive expression used more than
    once, so every variant lookup runs once per field instead of once per branch that uses it.
    """
    keep = [c for c in df.columns if c != obj_col]
    obj = F.col(obj_col)
    n = len(rubric.FIELDS)
    values = df.select(*keep, *[field_value(obj, f).alias(f"_v{i}") for i, f in enumerate(rubric.FIELDS)])
    described = values.select(
        *keep,
        *[F.col(f"_v{i}") for i in range(n)],
        *[F.schema_of_variant(f"_v{i}").alias(f"_k{i}") for i in range(n)],
        *[F.try_variant_get(f"_v{i}", "$", "string").alias(f"_s{i}") for i in range(n)],
    )
    typed = []
    for i, field in enumerate(rubric.FIELDS):
        v, k, t = F.col(f"_v{i}"), F.col(f"_k{i}"), F.col(f"_s{i}")
        expr = description_text(v, k, t) if field == rubric.TEXT_FIELD else lenient_integer(v, k, t)
        typed.append(expr.alias(field))
    return described.select(*keep, *typed)


def classify_records(responses: DataFrame) -> DataFrame:
    """Every distinct record with its ``video_id``, ``status`` and, if valid, the typed fields.

    Columns: ``response_id, path, scored_at, attempts, error, video_id, status`` and the 12 rubric
    fields (NULL unless the answer is valid). ``status`` is the first failing reason or
    ``accepted``.
    """
    records = distinct_records(responses).select(
        *RECORD_COLUMNS,
        video_id_from_path("path").alias("video_id"),
        parsed_once(F.col("raw_response")).alias("_obj"),
    )
    status = (
        F.when(F.col("video_id").isNull(), "bad_id")
        .when(F.col("raw_response").isNull(), "scorer_error")
        .when(F.col("_obj").isNull(), "bad_json")
        .otherwise("accepted")
    )
    statused = records.select(
        "response_id", "path", "scored_at", "attempts", "error", "video_id", status.alias("status"), "_obj"
    )
    return with_typed_fields(statused)


def split_results(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected ones (with ``status`` as the reason)."""
    accepted = classified.where(F.col("status") == "accepted")
    rejected = classified.where(F.col("status") != "accepted").select(
        "response_id", "path", "video_id", F.col("status").alias("reason"), "error", "scored_at"
    )
    return accepted, rejected


def accepted_results(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 results columns of accepted records, plus any record columns named in ``keep``."""
    return classified.where(F.col("status") == "accepted").select(*rubric.RESULT_COLUMNS, *keep)


def ingest_saved_responses(responses: DataFrame) -> DataFrame:
    """Results rows of every accepted saved answer: the 13-column results schema."""
    return accepted_results(classify_records(responses))


def normalize_analysis(responses: DataFrame) -> DataFrame:
    """Each valid answer projected onto the 12 typed rubric columns, keyed by ``response_id``."""
    parsed = distinct_records(responses).select("response_id", parsed_once(F.col("raw_response")).alias("_obj"))
    return with_typed_fields(parsed.where(F.col("_obj").isNotNull()))


def coerce_ratings(responses: DataFrame) -> DataFrame:
    """One row per valid answer and numeric field: ``response_id, field, value``."""
    wide = normalize_analysis(responses).drop(rubric.TEXT_FIELD)
    return wide.unpivot(["response_id"], list(rubric.NUMERIC_FIELDS), "field", "value")
