"""Agreement between repeated answers against all pairs listed one by one."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelscope import rubric
from reelscope.operators.audits import _rescored_pairs, rescore_consistency
from reelscope.plans import audits
from reelscope.plans.common import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_of_answers(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    answers = defaultdict(list)
    for row in Tables(spark, tables).results().collect():
        answers[row["video_id"]].append(row)
    got = {r["field"]: r for r in audits.rescore_consistency(spark, tables).collect()}
    assert sorted(got) == sorted(rubric.NUMERIC_FIELDS)
    for field, row in got.items():
        pairs = [(a[field], b[field]) for rows in answers.values() for a, b in combinations(rows, 2)]
        both = [(a, b) for a, b in pairs if a is not None and b is not None]
        assert (row["pairs"], row["one_missing"]) == (len(both), sum((a is None) != (b is None) for a, b in pairs))
        assert row["exact_rate"] == pytest.approx(sum(a == b for a, b in both) / len(both))
        assert row["mean_abs_diff"] == pytest.approx(sum(abs(a - b) for a, b in both) / len(both))


def test_videos_that_span_batches():
    rng = np.random.default_rng(6)
    video = np.sort(np.append(rng.integers(0, 40, 200), [41] * 150))
    values = [None if v == 5 else int(v) for v in rng.integers(0, 6, len(video))]
    rows = pa.RecordBatch.from_arrays([pa.array(video), *[pa.array(values, pa.int64())] * len(rubric.NUMERIC_FIELDS)], ["video_id", *rubric.NUMERIC_FIELDS])
    found = next(_rescored_pairs(rows.slice(at, 60) for at in range(0, len(video), 60))).to_pylist()
    pairs = [(a, b) for (v, a), (w, b) in combinations(zip(video, values), 2) if v == w]
    both = [(a, b) for a, b in pairs if None not in (a, b)]
    same = sum(a == b for a, b in both)
    assert [r.pop("field") for r in found] == list(rubric.NUMERIC_FIELDS)
    assert all(r == {"same": same, "unlike": len(both) - same, "missing": sum((a is None) != (b is None) for a, b in pairs),
                     "difference": sum(abs(a - b) for a, b in both)} for r in found)


def test_answers_stay_one_row_each(spark, capsys):
    answers = spark.range(5).selectExpr("id video_id", *(f"id {f}" for f in rubric.NUMERIC_FIELDS))
    rescore_consistency(answers).explain()
    assert "Generate" not in capsys.readouterr().out
