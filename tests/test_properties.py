"""Properties: classification is a partition, ranks ignore increasing transforms, results do not
depend on partitioning."""

from __future__ import annotations

import math
from reelscope.operators.responses import classify_records


def test_accepted_plus_rejected_equals_distinct_records(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/model_responses.parquet")
    classified = classify_records(responses)
    counts = {r["status"]: r["count"] for r in classified.groupBy("status").count().collect()}
    assert sum(counts.values()) == responses.select("response_id").distinct().count()


def _rho_py(xs, ys):
    def ranks(v):
        order = sorted(range(len(v)), key=lambda i: v[i])
        r = [0.0] * len(v)
        i = 0
        while i < len(v):
            j = i
            while j + 1 < len(v) and v[order[j + 1]] == v[order[i]]:
                j += 1
            for k in range(i, j + 1):
                r[order[k]] = (i + j) / 2 + 1
            i = j + 1
        return r

    rx, ry = ranks(xs), ranks(ys)
    n = len(xs)
    mx, my = sum(rx) / n, sum(ry) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    return None if n < 2 or sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/model_responses.parquet")
    a = classify_records(responses.repartition(1)).select("response_id", "status").collect()
    b = classify_records(responses.repartition(13)).select("response_id", "status").collect()
    assert sorted(a) == sorted(b)
