"""Model requests and the model-call job.

A request is one row per video: its storage URI, MIME type, an instruction, the rubric questions in
answer order and the generation settings. ``score_media`` sends each request to a scorer the caller
supplies and records the raw answer. The scorer is created once per partition; quota errors are
retried with bounded exponential backoff, calls are paced to a per-partition rate, and any other
failure becomes that video's error row instead of stopping the job. A scorer that cannot be created
fails the task, and so the job.

Model calls are side effects. Spark may re-run a task (retries, lost executors, a second action on
the same plan), so callers should write the answers out once and read them back, and must accept
at-least-once calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reelscope import rubric

SETTING_COLUMNS = ("temperature", "top_p", "seed", "max_output_tokens")

INSTRUCTION = (
    "Watch the video and answer every question below. Reply with one JSON object only, with no "
    "surrounding text or code fences. Use exactly these keys, in this order: {fields}. Give every "
    "value as a string; write 'N/A' when a value cannot be determined."
)


class QuotaExceeded(Exception):
    """Raised by a scorer when the model service refuses a call for quota reasons."""


def rubric_spec(rubric_fields: DataFrame, limit: int = 1000) -> list:
    """The rubric rows ordered by position. The table holds a dozen rows; more than ``limit`` is an error."""
    rows = rubric_fields.select("position", "field", "question").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rubric has more than {limit} questions")
    return sorted(rows, key=lambda r: r["position"])


def build_requests(
    videos: DataFrame, rubric_fields: DataFrame, settings: dict, uri_prefix: str, extra_settings: tuple = ()
) -> DataFrame:
    """One request per video path: URI, MIME type, instruction, questions, fields and settings.

    The rubric and the settings are a handful of values, so they become literals in the projection
    rather than a joined table.
    """
    spec = rubric_spec(rubric_fields)
    fields = [r["field"] for r in spec]
    questions = [r["question"] for r in spec]
    instruction = INSTRUCTION.format(fields=", ".join(fields))
    cols = [
        F.col("path"),
        F.concat(F.lit(uri_prefix), F.col("path")).alias("uri"),
        F.lit("video/mp4").alias("mime_type"),
        F.lit(instruction).alias("instruction"),
        F.array(*[F.lit(q) for q in questions]).alias("questions"),
        F.array(*[F.lit(f) for f in fields]).alias("fields"),
        F.lit(settings.get("temperature")).cast("double").alias("temperature"),
        F.lit(settings.get("top_p")).cast("double").alias("top_p"),
        F.lit(settings.get("seed")).cast("bigint").alias("seed"),
        F.lit(settings.get("max_output_tokens")).cast("bigint").alias("max_output_tokens"),
    ]
    for name, dtype in extra_settings:
        cols.append(F.lit(settings.get(name)).cast(dtype).alias(name))
    return videos.select(*cols)


def score_media(
    requests: DataFrame,
    scorer_factory: Callable[[], Callable[[dict], str]],
    partitions: int | None = None,
    max_attempts: int = 5,
    backoff_s: float = 1.0,
    max_backoff_s: float = 60.0,
    calls_per_second: float | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Call the scorer once per request; returns the request columns plus ``raw_response``,
    ``error``, ``attempts`` and ``scored_at``.

    ``partitions`` sets the number of concurrent scorer instances. ``calls_per_second`` is the
    global rate; each partition takes an equal share of it.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    per_task_interval = (n / calls_per_second) if calls_per_second else 0.0
    in_schema = requests.schema
    out_schema = StructType(in_schema.fields + [
        StructField("raw_response", StringType()), StructField("error", StringType()),
        StructField("attempts", LongType()), StructField("scored_at", TimestampType()),
    ])
    out_arrow = pa.schema([
        pa.field("raw_response", pa.string()), pa.field("error", pa.string()),
        pa.field("attempts", pa.int64()), pa.field("scored_at", pa.timestamp("us", tz="UTC")),
    ])

    def call(scorer, request: dict, pace: list) -> tuple:
        attempts, delay = 0, backoff_s
        while True:
            wait = pace[0] + per_task_interval - time.monotonic()
            if wait > 0:
                sleep(wait)
            pace[0] = time.monotonic()
            attempts += 1
            try:
                return scorer(request), None, attempts
            except QuotaExceeded as e:
                if attempts >= max_attempts:
                    return None, f"ResourceExhausted: {e}", attempts
                sleep(min(delay, max_backoff_s))
                delay *= 2
            except Exception as e:
                return None, f"{type(e).__name__}: {e}", attempts

    def run(batches):
        scorer = scorer_factory()
        pace = [float("-inf")]
        for batch in batches:
            raws, errors, tries, stamps = [], [], [], []
            for request in batch.to_pylist():
                raw, err, k = call(scorer, request, pace)
                raws.append(raw)
                errors.append(err)
                tries.append(k)
                stamps.append(int(time.time() * 1_000_000))
            extra = pa.RecordBatch.from_arrays(
                [pa.array(raws, pa.string()), pa.array(errors, pa.string()), pa.array(tries, pa.int64()),
                 pa.array(stamps, pa.int64()).cast(pa.timestamp("us", tz="UTC"))],
                schema=out_arrow,
            )
            yield pa.RecordBatch.from_arrays(batch.columns + extra.columns, names=batch.schema.names + extra.schema.names)

    return requests.repartition(n).mapInArrow(run, out_schema)


def responses_from_scores(scored: DataFrame) -> DataFrame:
    """Saved-answer records from scored requests: ``response_id, path, scored_at, attempts, error,
    raw_response``; the id is a hash of the path and the scoring instant."""
    rid = F.xxhash64("path", "scored_at")
    return scored.select(rid.alias("response_id"), "path", "scored_at", "attempts", "error", "raw_response")


def prediction_rows(parsed: DataFrame, metrics: list[str]) -> DataFrame:
    """Unpivot typed answers to one row per ``metric`` column named in ``metrics``."""
    present = [m for m in metrics if m in rubric.NUMERIC_FIELDS]
    return parsed.select(
        "config_id", "video_id", "scored_at",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("predicted")) for m in present])).alias("_m"),
    ).select("config_id", "video_id", "_m.metric", "_m.predicted", F.col("scored_at").alias("logged_at"))
