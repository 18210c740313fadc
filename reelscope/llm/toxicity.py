"""Grade the severity of toxic texts by cumulative-link ordinal regression on their words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.batches import mix, text_bytes, text_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_PREFIXES = (4, 5, 6)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as 64-bit hashes, and the row that each belongs to.

    Features are words (runs of letters, A-Z as a-z) and their first 4, 5 and 6 bytes, which catch the
    forms of a stem.
    """
    data, offsets = text_bytes(texts)
    solid = _LETTER[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = solid[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = np.searchsorted(offsets, starts, "right") - 1
    letters = data[solid]
    letters = letters + np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
    begin = np.flatnonzero(first[solid])
    length = np.diff(np.append(begin, len(letters)))
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(letters * powers[np.arange(len(letters)) - np.repeat(begin, length)]))
    hashes, rows = [mix(sums[begin + length] - sums[begin])], [row]
    for size in _PREFIXES:
        long = length > size
        hashes.append(mix((sums[begin[long] + size] - sums[begin[long]]) ^ np.uint64(size)))
        rows.append(row[long])
    return np.concatenate(hashes), np.concatenate(rows)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


@dataclass(frozen=True)
class SeverityModel:
    """One weight per feature, shared by all grades, and an ascending threshold for each grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """The expected grade of each text, from 0 to the number of thresholds."""
        total = np.zeros(len(texts))
        if len(self.features):
            hashes, rows = text_features(texts)
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            known = self.features[at] == hashes
            hashes, rows = _distinct(hashes[known], rows[known])
            total = np.bincount(rows, self.weights[np.searchsorted(self.features, hashes)], len(texts))
        return (1 / (1 + np.exp(self.thresholds[None, :] - total[:, None]))).sum(1)


def fit_thresholds(hashes: np.ndarray, rows: np.ndarray, grades: np.ndarray, steps: int = 400,
                   penalty: float = 1e-4) -> SeverityModel:
    """Fit P(grade >= k) = sigmoid(weights . features - threshold k) by maximum likelihood.

    ``hashes`` and ``rows`` are the distinct features of texts whose grades are 0, 1, ...
    """
    features, column = np.unique(hashes, return_inverse=True)
    top, n = int(grades.max()), len(grades)
    weights, levels = np.zeros(len(features)), np.append(1.0, np.full(top - 1, -1.0))
    moments = [np.zeros(len(weights) + top), np.zeros(len(weights) + top)]
    for step in range(1, steps + 1):
        # Steps between thresholds are exponentials, which keeps them in order.
        gaps = np.append(levels[0], np.exp(levels[1:]))
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        score = np.bincount(rows, weights[column], n)
        below, above = (1 / (1 + np.exp(np.clip(score - b, -500, 500))) for b in (bounds[grades], bounds[grades + 1]))
        share = np.maximum(above - below, 1e-12)
        slope_low, slope_high = below * (1 - below) / share, above * (1 - above) / share
        by_score = slope_high - slope_low
        by_bound = (np.bincount(grades + 1, -slope_high, top + 2) + np.bincount(grades, slope_low, top + 2))[1:-1]
        by_gap = np.cumsum(by_bound[::-1])[::-1] * np.append(1.0, gaps[1:])
        slope = np.append(np.bincount(column, by_score[rows], len(weights)), by_gap) / n
        slope[: len(weights)] += penalty * weights
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, levels = weights - move[: len(weights)], levels - move[len(weights):]
    return SeverityModel(features, weights, np.cumsum(np.append(levels[0], np.exp(levels[1:]))))


def fit_severity(documents: DataFrame, labels: DataFrame, per_class: int = 4000, kept_features: int = 4096) -> SeverityModel:
    """Learn severity grades from documents labelled ``toxic`` 0 or 1.

    At most ``per_class`` documents of each label are used, chosen by a hash of their id; their features
    are gathered on the driver, which that bound keeps small. The labels only say whether a text is
    toxic, so toxic ones are graded 1 to 3 by how many distinct features they hold that no clean text
    has. The ``kept_features`` that tell the labels apart best enter the model. Rows with a null id,
    label or text are passed over; without labels of both kinds, every text gets severity 0.
    """
    spread = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic")
    chosen = [known.where(F.col("toxic") == x).orderBy(spread, "doc_id").limit(per_class) for x in (0, 1)]
    sample = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("text is not null").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def extract(batches):
        for batch in text_slices(batches, max_bytes=1 << 20):
            hashes, rows = _distinct(*text_features(batch.column("text")))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), lists], ["doc_id", "toxic", "features"])

    found = sample.mapInArrow(extract, "doc_id long, toxic int, features array<long>").toArrow().sort_by("doc_id")
    toxic = found["toxic"].to_numpy().astype(bool) if found.num_rows else np.zeros(0, bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(3, np.inf))
    lists = found["features"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    features, column = np.unique(hashes, return_inverse=True)
    with_toxic, without = (np.bincount(column[toxic[rows] == x], minlength=len(features)) for x in (True, False))
    share = (with_toxic + without) / len(toxic)
    gap = with_toxic / toxic.sum() - without / (~toxic).sum()
    strength = np.abs(gap) / np.sqrt(share * (1 - share) + 1e-9)
    strength[with_toxic + without < 2] = 0
    kept = np.zeros(len(features), bool)
    kept[np.argsort(-strength, kind="stable")[:kept_features]] = True
    marks = np.bincount(rows, (kept & (without == 0))[column], len(toxic))
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(marks[toxic], [1 / 3, 2 / 3]), marks), 0)
    _, grades = np.unique(grades, return_inverse=True)
    return fit_thresholds(hashes[kept[column]], rows[kept[column]], grades)


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected severity grade of each text; nulls count as empty."""
    @F.arrow_udf("double")
    def grade(texts: pa.Array) -> pa.Array:
        column = pa.record_batch([texts], ["text"])
        parts = [model.severity(part.column("text")) for part in text_slices(iter([column]), max_bytes=1 << 20)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return grade(text)


def grade_documents(documents: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """``doc_id``, expected ``severity`` and whether it reaches ``limit`` (``toxic``) for every document."""
    graded = documents.select("doc_id", severity(F.col("text"), model).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") >= limit)
