"""Rank all documents for each of a set of query texts, scoring documents with equal word counts once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.batches import text_slices
from reelscope.llm.terms import equal_terms, find_terms
from reelscope.llm.tokens import spread
from reelscope.session import shared_dir

_BLOCK_BYTES = 8 << 20
_CLASSES = 2048


class Queries:
    """The terms of a block of query texts, and the queries that hold each term."""

    def __init__(self, texts: pa.Array):
        terms = find_terms(texts, digits=True)
        words, codes = np.unique(terms.strings(np.arange(len(terms.starts))).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        held, self.times = np.unique(codes * (len(texts) + 1) + terms.texts, return_counts=True)
        self.vocabulary = pa.array(words.tolist(), pa.string())
        self.queries = held % (len(texts) + 1)
        self.starts = np.searchsorted(held // (len(texts) + 1), np.arange(len(words) + 1))

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """For each text its number of terms, and the place and count of those in the vocabulary, as pairs."""
        terms = find_terms(texts, digits=True)
        found = [np.zeros((0, 3), np.int64)]
        for own, new in equal_terms(terms):
            place = pc.fill_null(pc.index_in(terms.strings(own[new]), value_set=self.vocabulary), -1).to_numpy()
            place = place[np.cumsum(new) - 1]
            own, new, place = own[place >= 0], new[place >= 0], place[place >= 0]
            text = terms.texts[own]
            begin = np.flatnonzero(new | np.append(True, text[1:] != text[:-1])[:len(new)])
            found.append(np.stack([text[begin], place[begin], np.diff(np.append(begin, len(own)))], 1))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        cuts = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)).tolist()
        pairs = rows[:, 1:].astype(np.int32)
        return np.bincount(terms.texts, minlength=len(texts)), [pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def scores(self, bags: pa.Array, norms: np.ndarray, weights: np.ndarray, n_queries: int) -> np.ndarray:
        """The score of every query (rows) for every bag (columns)."""
        sizes = pc.binary_length(bags).to_numpy() // 8
        term, count = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64).T
        bag = np.repeat(np.arange(len(bags)), sizes)
        gain = weights[term] * (10**9 * count // (1000 * count + 8 * norms[bag]))
        asked = self.starts[term + 1] - self.starts[term]
        entry = spread(self.starts[term], asked)
        total = np.zeros((n_queries, len(bags)), np.int64)
        np.add.at(total.ravel(), self.queries[entry] * len(bags) + np.repeat(bag, asked), self.times[entry] * np.repeat(gain, asked))
        return total


def _best(rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query by descending score, then ascending first document."""
    query, score, first = (rows[c].to_numpy() for c in ("query", "score", "first"))
    order = np.lexsort((first, -score, query))
    query = query[order]
    place = np.arange(len(query))
    begin = np.maximum.accumulate(np.where(np.append(True, query[1:] != query[:-1])[:len(query)], place, 0))
    return rows.take(pa.array(order[place - begin < top]))


def _search_block(documents: DataFrame, items: pa.Table, top: int) -> DataFrame:
    queries = Queries(items["text"].combine_chunks())
    item_ids = items["item_id"].combine_chunks()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, bags = queries.bags(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
    bags = texts.mapInArrow(collect, "doc_id long, n long, bag binary").where("n > 0").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.vocabulary), np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), np.int32)[::2], minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "docs"])

    n_docs, n_terms = bags.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["docs"] + 1)))

    norm = F.expr(f"25 + (cast(75 as decimal(38, 0)) * n * {n_docs}) div {n_terms or 1}").cast("long")
    bags = bags.where(F.length("bag") > 0).select("doc_id", norm.alias("norm"), "bag")
    classes = bags.groupBy("norm", "bag").agg(F.min("doc_id").alias("first"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "first": pa.array([], pa.int64()),
                         "norm": pa.array([], pa.int64()), "bag": pa.array([], pa.binary())})
        least = np.ones(len(item_ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _CLASSES):
                part = batch.slice(at, _CLASSES)
                total = queries.scores(part.column("bag"), part.column("norm").to_numpy(), weights, len(item_ids))
                query, own = np.nonzero(total >= least[:, None])
                rows = pa.Table.from_batches([part]).take(pa.array(own))
                new = pa.table({"query": query, "score": total[query, own], **{c: rows[c] for c in ("first", "norm", "bag")}})
                held = _best(pa.concat_tables([held, new]), top)
                full = held["query"].to_numpy()[top - 1:]
                full = np.flatnonzero(full == held["query"].to_numpy()[: len(full)]) + top - 1
                least[held["query"].to_numpy()[full]] = held["score"].to_numpy()[full]
        ids = item_ids.take(held["query"].combine_chunks())
        yield from held.add_column(0, "item_id", ids).combine_chunks().to_batches()

    def ranked(partition: list[str], *order) -> DataFrame:
        return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))

    # Each class has a document at least, so the best classes of a query hold its best documents.
    chosen = classes.mapInArrow(score, "item_id long, query long, score long, first long, norm long, bag binary")
    chosen = chosen.withColumn("rank", ranked(["query"], F.desc("score"), "first")).where(F.col("rank") <= top).drop("rank", "first").checkpoint()
    # At most ``top`` hashes for each query of the block; equality is verified by the join after it.
    hashes = chosen.select(F.xxhash64("norm", "bag").alias("hash")).distinct()
    members = bags.withColumn("hash", F.xxhash64("norm", "bag")).join(F.broadcast(hashes), "hash", "left_semi")
    members = members.withColumn("place", ranked(["norm", "bag"], "doc_id")).where(F.col("place") <= top)
    found = chosen.join(members.select("norm", "bag", "doc_id"), ["norm", "bag"])
    found = found.withColumn("rank", ranked(["query"], F.desc("score"), "doc_id")).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores for each item.

    Terms are runs of letters and digits, with A-Z as a-z. A term counts more the fewer documents hold it,
    and less in long documents; scores are integers, so that ties are exact and go by ``doc_id``. Null
    and empty texts match nothing. Rows without a ``doc_id`` are left out. Repeated rows count as documents,
    and as items, of their own. Other columns play no part.

    Documents are cut down to the words of the items. Those with the same counts and the same length norm
    form a class, which is scored once and then expanded to its first members. Items are taken in blocks of
    about 8 MB of text, and only those and what they match are sent to tasks or to the driver.
    """
    shared_dir(documents.sparkSession)
    items = items.selectExpr("cast(item_id as long) item_id", "coalesce(text, '') text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BLOCK_BYTES
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        part = _search_block(documents, own.toArrow(), top)
        found = part if found is None else found.union(part)
    return found
