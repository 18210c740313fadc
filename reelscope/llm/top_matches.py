"""Exact nearest rows by inner product, accumulated term by term."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _postings(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every non-zero component, ordered by term."""
    lists = rows.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    return row[order], term[order], values[order]


def _terms(row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    cuts = np.flatnonzero(np.diff(term)) + 1
    return {int(t[0]): (r, w) for r, t, w in zip(np.split(row, cuts), np.split(term, cuts), np.split(weight, cuts)) if len(t)}


def score_cell(table: pa.Table, k: int, at_once: int = 256) -> pa.Table:
    """The ``k`` best candidates of a cell for each of its queries, ties to smaller ids.

    Each query row scatters its weight times a term's postings into a dense array of scores.
    """
    is_query = table["is_query"].to_numpy()
    queries, rows = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
    rows = rows.sort_by("id")
    query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        postings = _terms(*_postings(rows["vector"]))
        for start in range(0, len(query_ids), at_once):
            part = query_ids[start: start + at_once]
            scores = np.zeros((len(part), len(ids)), np.int64)
            for term, (own, weights) in _terms(*_postings(queries["vector"].slice(start, at_once))).items():
                if term in postings:
                    at, values = postings[term]
                    if len(at) == len(ids) and len(own) == len(part):
                        scores += weights[:, None] * values
                    else:
                        scores[own[:, None], at] += weights[:, None] * values
            for query, score in zip(part, scores):
                other = np.flatnonzero(ids != query)
                score = score[other]
                least = np.partition(score, len(score) - k)[len(score) - k] if len(score) > k else None
                best = np.arange(len(score)) if least is None else np.flatnonzero(score >= least)
                best = best[np.argsort(-score[best], kind="stable")][:k]
                out.append((np.full(len(best), query), ids[other[best]], score[best]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns))))


def top_matches(queries: DataFrame, rows: DataFrame, k: int = 5, rows_per_cell: int = 4096,
                queries_per_cell: int = 4096) -> DataFrame:
    """For each query the ``k`` rows of highest inner product: ``query_id, rank, id, score``.

    Both tables have ``id`` and ``vector``, an array of integers; components that one vector lacks
    count as 0. A row with the query's own id is no candidate. Rows with a null id, a null vector or a
    null component take no part; queries that repeat an id count once, with the smallest vector.

    Queries and rows are dealt over a grid of cells of bounded size; each cell scores its queries
    against its rows exhaustively, and only its ``k`` best rows per query are merged. Sums must stay
    within 64-bit integers.
    """
    whole = "id is not null and vector is not null and forall(vector, x -> x is not null)"
    asked = queries.selectExpr("cast(id as long) id", "cast(vector as array<long>) vector").where(whole)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    others = rows.selectExpr("cast(id as long) id", "cast(vector as array<long>) vector").where(whole)
    height, width = -(-max(1, queries.count()) // queries_per_cell), -(-max(1, rows.count()) // rows_per_cell)

    def lines(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own_line(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    asked = asked.select(own_line(height).alias("y"), lines(width).alias("x"), F.lit(True).alias("is_query"), "id", "vector")
    others = others.select(lines(height).alias("y"), own_line(width).alias("x"), F.lit(False).alias("is_query"), "id", "vector")
    scored = asked.unionByName(others).groupBy("y", "x").applyInArrow(
        lambda cell: score_cell(cell, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
