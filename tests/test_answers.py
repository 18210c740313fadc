"""Answer parsing, lenient conversion and file-name ids on small made-up rows, and a brute-force
comparison with Python's strict JSON parser over whole tables."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelscope import rubric
from reelscope.functions.answers import answer_object, field_value, lenient_integer
from reelscope.functions.ids import video_id_from_path
from reelscope.operators.responses import classify_records, normalize_analysis, parse_responses
from tests.conftest import data_root


def ids(spark, names):
    df = spark.createDataFrame([(f"clips/2024-10-02/{n}",) for n in names], "path string")
    return [r[0] for r in df.select(video_id_from_path("path")).collect()]


def test_file_name_ids(spark):
    names = ["7300000000000000123.mp4", "Copy of 42.mp4", "42.MP4", "0042.mp4", "-42.mp4",
             "Copy of Copy of 42.mp4", "copy of 42.mp4", "42 (1).mp4", "4.2.mp4", "clip.mp4",
             "1_000.mp4", "9223372036854775808.mp4", "draft-42.mp4", "42_v2.mp4", "+7.mov", "9223372036854775807.json"]
    assert ids(spark, names) == [7300000000000000123, 42, 42, 42, -42, None, None, None, None, None,
                                 None, None, None, None, 7, 9223372036854775807]


def values(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    obj = answer_object(F.col("raw"))
    return [r[0] for r in df.select(lenient_integer(field_value(obj, "a"))).collect()]


def test_lenient_integers(spark):
    raws = ['{"a":"3"}', '{"a":" 3 "}', '{"a":"+3"}', '{"a":3}', '{"a":"true"}', '{"a":"TRUE"}', '{"a":true}',
            '{"a":"false"}', '{"a":false}', '{"a":3.7}', '{"a":-3.7}', '{"a":"9"}', '{"a":"-2"}',
            '{"a":"3.7"}', '{"a":"3.0"}', '{"a":"0:05"}', '{"a":"4 - Very"}', '{"a":""}', '{"a":" true "}',
            '{"a":"N/A"}', '{"a":null}', '{}', '{"a":[1,2]}', '{"a":{"x":1}}', '{"a":"1_000"}', '{"a":"007"}',
            '{"a":1e2}', '{"a":99999999999999999999}']
    assert values(spark, raws) == [3, 3, 3, 3, 1, 1, 1, 0, 0, 3, -3, 9, -2,
                                   None, None, None, None, None, None, None, None, None, None, None, None, 7,
                                   100, None]


def test_whole_answer_validity(spark):
    raws = ['{}', '{"a":1, "extra": 2}', '  {"a":1}\n', '{\n  "a": "\\u0041"\n}', '{"a":1', '', "{'a':1}",
            '```json\n{"a":1}\n```', '{"a":1} trailing', '{"a":1}]', '[{"a":1}]', '3', 'null', '{"a":1,"a":2}',
            '{"a":NaN}', '{"a":Infinity}', '{"a":{"b":1,"b":2}}', '{"a":1},{"a":1}', None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    got = [r[0] for r in df.orderBy("i").select(answer_object(F.col("raw")).isNotNull()).collect()]
    assert got == [True, True, True, True] + [False] * 15


def test_statuses_first_failure_wins(spark):
    # Made-up scoring records covering each reject reason and their precedence.
    rows = [(1, "clips/b/draft-1.mp4", None), (2, "clips/b/2.mp4", None), (3, "clips/b/3.mp4", "{oops"),
            (4, "clips/b/4.mp4", "{}"), (4, "clips/b/4.mp4", "{}"), (5, "clips/b/x.mp4", "{}")]
    df = spark.createDataFrame(
        [(i, p, None, 1, None if r is not None or i == 1 else "Boom: x", r) for i, p, r in rows],
        "response_id bigint, path string, scored_at timestamp, attempts bigint, error string, raw_response string",
    )
    got = {r["response_id"]: r["status"] for r in classify_records(df).collect()}
    assert got == {1: "bad_id", 2: "scorer_error", 3: "bad_json", 4: "accepted", 5: "bad_id"}
    wide = {r["response_id"]: r for r in classify_records(df).collect()}
    assert wide[4][rubric.TEXT_FIELD] == "N/A"
    assert all(wide[4][f] is None for f in rubric.NUMERIC_FIELDS)


class _Repeated(Exception):
    pass


def _strict(raw):
    if raw is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise _Repeated()
        return dict(items)

    def constant(_):
        raise _Repeated()

    try:
        value = json.loads(raw, object_pairs_hook=pairs, parse_constant=constant)
    except (ValueError, _Repeated):
        return None
    return value if isinstance(value, dict) else None


def _lenient(v):
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, str):
        if v.lower() in ("true", "false"):
            return 1 if v.lower() == "true" else 0
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v, flags=re.ASCII)
        v = int(m.group(1)) if m else None
        return v if v is not None and -(2 ** 63) <= v < 2 ** 63 else None
    v = int(v)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _text(v):
    if v is None:
        return rubric.MISSING_TEXT
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_strict_python_parser(spark, scale):
    folder = os.path.join(data_root(), scale)
    pdf = pd.read_parquet(os.path.join(folder, "model_responses.parquet")).drop_duplicates("response_id")
    expected = {}
    for rid, raw in zip(pdf["response_id"], pdf["raw_response"]):
        obj = _strict(raw)
        expected[int(rid)] = None if obj is None else tuple(
            _text(obj.get(f)) if f == rubric.TEXT_FIELD else _lenient(obj.get(f)) for f in rubric.FIELDS
        )
    responses = spark.read.parquet(os.path.join(folder, "model_responses.parquet"))
    valid = {r["response_id"]: r["is_valid"] for r in parse_responses(responses).collect()}
    typed = {r["response_id"]: tuple(r[f] for f in rubric.FIELDS) for r in normalize_analysis(responses).collect()}
    assert {k: v is not None for k, v in expected.items()} == valid
    assert {k: v for k, v in expected.items() if v is not None} == typed
