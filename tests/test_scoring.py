"""The model-call job: retries on quota errors, isolation of failures, one call per request."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from reelscope import rubric
from reelscope.operators.scoring import QuotaExceeded, build_requests, score_media


def _requests(spark, sf001, n=12):
    videos = spark.createDataFrame([(f"clips/b/{7300000000000000000 + i}.mp4",) for i in range(n)], "path string")
    rubric_fields = spark.read.parquet(f"{sf001}/rubric_fields.parquet")
    return build_requests(videos, rubric_fields, dict(rubric.DEFAULT_SETTINGS), "gs://bucket/")


def _answer(request):
    # A made-up, well-formed answer for the test.
    return json.dumps({f: "3" for f in request["fields"]})


class CountingScorer:
    """Counts calls in a file per request, fails with a quota error a set number of times first."""

    def __init__(self, folder, quota_failures=0, broken_suffix=None):
        self.folder, self.quota_failures, self.broken_suffix = folder, quota_failures, broken_suffix

    def __call__(self):
        folder, quota_failures, broken_suffix = self.folder, self.quota_failures, self.broken_suffix

        def score(request):
            name = os.path.join(folder, request["path"].replace("/", "_"))
            with open(name, "a") as fh:
                fh.write("x")
            calls = os.path.getsize(name)
            if broken_suffix and request["path"].endswith(broken_suffix):
                raise RuntimeError("made-up model failure")
            if calls <= quota_failures:
                raise QuotaExceeded("made-up quota refusal")
            return _answer(request)

        return score


def test_requests_hold_questions_in_order(spark, sf001):
    req = _requests(spark, sf001, 2).first()
    assert req["fields"] == list(rubric.FIELDS)
    assert len(req["questions"]) == 12 and req["mime_type"] == "video/mp4"
    assert req["uri"].startswith("gs://bucket/clips/b/")
    assert (req["temperature"], req["top_p"], req["seed"], req["max_output_tokens"]) == (0.5, 0.95, 42, 8000)


def test_quota_errors_are_retried_then_succeed(spark, sf001):
    calls = tempfile.mkdtemp(prefix="calls-")
    out = score_media(_requests(spark, sf001), CountingScorer(calls, quota_failures=2), partitions=3, backoff_s=0.0)
    rows = out.collect()
    assert all(r["error"] is None and r["attempts"] == 3 for r in rows)
    assert sorted(os.path.getsize(os.path.join(calls, f)) for f in os.listdir(calls)) == [3] * 12


def test_quota_exhaustion_and_other_failures_become_error_rows(spark, sf001):
    calls = tempfile.mkdtemp(prefix="calls-")
    scorer = CountingScorer(calls, quota_failures=99, broken_suffix="5.mp4")
    rows = score_media(_requests(spark, sf001), scorer, partitions=2, max_attempts=3, backoff_s=0.0).collect()
    assert len(rows) == 12
    broken = [r for r in rows if r["path"].endswith("5.mp4")]
    assert broken and all(r["error"].startswith("RuntimeError") and r["attempts"] == 1 for r in broken)
    rest = [r for r in rows if not r["path"].endswith("5.mp4")]
    assert all(r["error"].startswith("ResourceExhausted") and r["attempts"] == 3 and r["raw_response"] is None for r in rest)


def test_a_scorer_that_cannot_start_fails_the_job(spark, sf001):
    def factory():
        raise RuntimeError("made-up: no credentials")

    with pytest.raises(Exception):
        score_media(_requests(spark, sf001, 2), factory, partitions=1).collect()
