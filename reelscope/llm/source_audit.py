"""Audit how much the sources of a text collection differ in their use of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.batches import text_slices
from reelscope.llm.terms import equal_terms, find_terms
from reelscope.session import shared_dir

_CELLS = 1 << 21


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: how often a source uses a term, and in how many documents.

    Each ``lang`` and ``source`` that occurs also has a row for the empty term, with zeros. Nulls count as
    empty strings; each row is a document, repeated or not; other columns play no part.

    A task sorts the terms of a slice of texts, cut by bytes, and counts the runs of equal ones; Spark adds
    up these counts before and after the shuffle, so a frequent term is one row per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names = batch.select(["lang", "source"]).to_pandas()
            group = names.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            group = group[order]
            first = order[np.flatnonzero(np.append(True, group[1:] != group[:-1]))]
            nothing = np.zeros(len(first), np.int64)
            labels = [batch.column("lang"), batch.column("source")]
            yield pa.RecordBatch.from_arrays([*(x.take(pa.array(first)) for x in labels), pa.array([""] * len(first)),
                                              pa.array(nothing), pa.array(nothing)], ["lang", "source", "term", "count", "docs"])
            terms = find_terms(batch.column("text").take(pa.array(order)))
            for own, new in equal_terms(terms):
                text = terms.texts[own]
                new |= np.append(True, group[text[1:]] != group[text[:-1]])
                new_text = new | np.append(True, text[1:] != text[:-1])
                begin = np.flatnonzero(new)
                row = pa.array(order[text[begin]])
                yield pa.RecordBatch.from_arrays(
                    [*(x.take(row) for x in labels), terms.strings(own[begin]), pa.array(np.diff(np.append(begin, len(own)))),
                     pa.array(np.add.reduceat(new_text.astype(np.int64), begin))], ["lang", "source", "term", "count", "docs"])

    texts = documents.selectExpr("coalesce(lang, '') lang", "coalesce(source, '') source", "text")
    found = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """``1 + floor(1e9 * (count + 5) / (total + 5 * n_terms))``, exact for totals below 9e15."""
    whole = totals + 5 * n_terms
    share, rest = np.divmod(counts + 5, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def source_divergence(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: the distance of each source to each other one of its language.

    Terms are runs of letters, those that at least ``min_docs`` documents of a language hold. A source gives
    each of them a smoothed share of its words, in billionths. In part ``pair``, ``item`` is another source
    and ``value`` the sum of the differences of all shares. In part ``term``, ``item`` is one of the ``top``
    terms that the source uses more than its language does, and ``value`` by how much. Ranks begin at 1,
    with ties in the order of ``item``. A source without terms has the shares of one that uses none.

    The totals of all sources go to every task. They are few beside the result, which has a row for each
    pair of them.
    """
    shared_dir(documents.sparkSession)
    counts = count_terms(documents).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))
    kept = counts.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs").checkpoint()
    sizes = {x["lang"]: x["n"] for x in kept.groupBy("lang").agg(F.sum(F.when(F.col("term") != "", 1).otherwise(0)).alias("n")).collect()}
    totals: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    for row in kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("n")).collect():
        totals[row["lang"]][row["source"]] = row["n"]

    def differences(lang: str, terms: np.ndarray, sources: pa.ListArray) -> Iterator[tuple]:
        names = list(totals[lang])
        used = np.zeros((len(terms), len(names) + 1), np.int64)
        flat = sources.flatten()
        place = np.repeat(np.arange(len(terms)), sources.value_lengths().to_numpy())
        source = pc.index_in(flat.field("source"), value_set=pa.array(names, pa.string()))
        used[place, source.to_numpy()] = flat.field("count").to_numpy()
        used[:, -1] = used.sum(1)
        used, terms = used[terms != ""], terms[terms != ""]
        whole = np.array(list(totals[lang].values()))
        share = shares(used, np.append(whole, whole.sum()), sizes[lang]) if len(terms) else used
        for i, name in enumerate(names):
            apart = np.abs(share[:, :-1] - share[:, i: i + 1]).sum(0).tolist()
            yield from ((lang, name, "pair", other, value) for j, (other, value) in enumerate(zip(names, apart)) if j != i)
            more = np.where(used[:, i] > 0, share[:, i] - share[:, -1], 0)
            least = max(1, np.partition(more, -top)[-top] if len(more) > top else 1)
            best = sorted((-more[j], terms[j].encode(), j) for j in np.flatnonzero(more >= least))[:top]
            yield from ((lang, name, "term", terms[j], -value) for value, _, j in best)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])
        for batch in batches:
            langs = batch.column("lang").to_pandas().to_numpy()
            for lang in dict.fromkeys(langs):
                rows = batch.filter(pa.array(langs == lang))
                step = max(1, _CELLS // (len(totals[lang]) + 1))
                for at in range(0, rows.num_rows, step):
                    part = rows.slice(at, step)
                    found = differences(lang, part.column("term").to_pandas().to_numpy(), part.column("sources"))
                    columns = list(zip(*found)) or [[]] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, schema.types)], schema=schema)

    found = kept.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
