"""Exact Jaccard self-join of texts by their word shingles, split by set size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.batches import mix, shingle_hashes, sorted_runs, text_slices, word_hashes
from reelscope.llm.components import connected_components
from reelscope.llm.membership import Members
from reelscope.session import fresh_path

_GROWTH = 1.25
#: One key in so many, of those that may differ, is left out for being popular.
_POPULAR = 6


@dataclass(frozen=True)
class Threshold:
    """Sets link where ``whole * |A and B| >= part * |A or B|``, and how such pairs can be found."""

    part: int
    whole: int

    def links(self, both: np.ndarray, left, right) -> np.ndarray:
        return self.whole * both >= self.part * (left + right - both)

    def subsets(self, size: int) -> int:
        """How many subsets of a set an intersection with a linked set can be."""
        return sum(comb(size, i) for i in range(size - -(-self.part * size // self.whole) + 1))

    def differ(self, size: int) -> int:
        """The most elements that only one of two linked sets has, if both have up to ``size``."""
        return max(t - 2 * -(-self.part * t // (self.part + self.whole)) for t in range(2 * size - 2, 2 * size + 1))

    def light(self) -> int:
        """The largest size at which listing subsets costs less than scanning inverted lists.

        A set that is scanned has a key for each element that may differ, and its elements are compared
        with those of the few sets, about four, that it meets by chance.
        """
        size = 1
        while self.subsets(size + 1) <= 4 * (self.differ(size + 1) + size + 2):
            size += 1
        return size

    def classes(self, longest: int) -> list[int]:
        """Upper bounds of the size classes: the light sets first, then classes of growing size."""
        tops = [self.light()]
        extend(tops, longest)
        return tops


def extend(tops: list[int], longest: int) -> None:
    """Add size classes until sets of ``longest`` elements have one."""
    while tops[-1] < longest:
        tops.append(int(tops[-1] * _GROWTH) + 1)


def _subset_keys(values: np.ndarray, threshold: Threshold) -> np.ndarray:
    """A key for each subset of the sizes that an intersection with a linked set can have."""
    total, n = values.sum(dtype=np.uint64), len(values)
    keys = [np.array([total], np.uint64)]
    for dropped in range(1, n - -(-threshold.part * n // threshold.whole) + 1):
        at = np.array(list(combinations(range(n), dropped)))
        keys.append(total - values[at].sum(1, dtype=np.uint64))
    return mix(np.concatenate(keys))


def _slice_keys(elements: np.ndarray, values: np.ndarray, differ: int) -> np.ndarray:
    """Keys for the content of slices of the hash range, of which linked sets share at least one.

    At most ``differ`` of the slices are unlike in two linked sets. Each set can leave out its last slices,
    in an order common to all sets, as long as ``differ + 1`` remain: the sets still have one in common. The
    slices with fewest elements are left out here, being the most likely to be equal by chance, and
    ``differ // _POPULAR`` more once it is known how many sets have each key.
    """
    slices = differ + differ // 4 + 2
    own = ((elements >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    counts = np.bincount(own, minlength=slices)
    sums = np.append(np.uint64(0), np.cumsum(values))
    ends = np.cumsum(counts)
    keys = mix((sums[ends] - sums[ends - counts]) ^ (np.arange(slices, dtype=np.uint64) << np.uint64(32)) ^ np.uint64(slices))
    return keys[np.lexsort((keys, -counts))[: differ + 1 + differ // _POPULAR]]


def set_keys(elements: np.ndarray, threshold: Threshold, tops: list[int]) -> dict[int, np.ndarray]:
    """Keys of a set such that any two linked sets share at least one, by how many slices may differ.

    ``tops`` grows if a set that links with this one could be larger than all its classes.

    Subsets stand under 0. Two sets that link still share a key when each leaves out its
    ``differ // _POPULAR`` most popular ones.

    The larger set of a pair decides how they meet. If it is light, both list the subsets that their
    intersection could be. If not, both cut the hash range into the same slices, and the content of a
    slice is the entry under which inverted lists hold a set: single elements would not do, since those
    of a popular passage have lists as long as the table.
    """
    n = len(elements)
    values = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    largest = n * threshold.whole // threshold.part
    extend(tops, largest)
    own, last = np.searchsorted(tops, [n, largest])
    keys = {}
    for level in range(own, last + 1):
        if level == 0:
            keys[0] = _subset_keys(values, threshold)
        elif (differ := threshold.differ(tops[level])) not in keys:
            keys[differ] = _slice_keys(elements, values, differ)
    return keys


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(shingle_hashes(words[a:b], size))


def _identity(elements: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))]))[0].view(np.int64))


def _compare(cell: pa.Table, threshold: Threshold) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set of a cell: itself, the smallest set that links within the cell lead to, and how many
    documents it links with.

    A cell holds one block of a family (all pairs count) or two (pairs across them count).
    """
    nodes, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
    second = cell["second"].to_numpy()
    elements = [np.frombuffer(x, np.uint64) for x in cell["elements"].to_pylist()]
    sizes = np.array([len(x) for x in elements])
    _, ids = np.unique(np.concatenate(elements), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    flags = np.zeros(int(ids.max()) + 1, np.int32)
    near, links = nodes.copy(), np.zeros(len(nodes), np.int64)
    across = cell["low"][0] != cell["high"][0]
    for i in range(len(nodes)):
        own = ids[starts[i]: starts[i] + sizes[i]]
        flags[own] = 1
        both = np.add.reduceat(flags[ids], starts)
        flags[own] = 0
        linked = threshold.links(both, sizes[i], sizes)
        linked &= (second != second[i]) if across else (np.arange(len(nodes)) != i)
        if linked.any():
            joined = np.append(near[linked], near[i])
            near[np.isin(near, joined)] = joined.min()
            links[i] = copies[linked].sum()
    return nodes, near, links


def similar_texts(documents: DataFrame, size: int = 5, part: int = 80, whole: int = 100, block: int = 1 << 17) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    A document's set holds its distinct shingles of ``size`` words, or its whole word sequence if it has
    fewer; null, empty and blank texts have none and link with nothing. Documents link where ``whole``
    times their sets' intersection is at least ``part`` times the union. ``component_id`` is the smallest
    ``doc_id`` that links lead to, ``n_links`` the number of documents linked directly. Repeated rows count
    as documents of their own; rows with a null ``doc_id`` are grouped too. Other columns play no part.

    Equal sets are one node throughout, so copies are never paired. Nodes that share a key (see
    ``set_keys``) form families. A family with more than ``block`` shingles is cut into blocks of about that
    many, by set size, and only blocks whose sizes allow a link are compared, exactly.
    """
    spark = documents.sparkSession
    threshold = Threshold(part, whole)
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "text")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, seen = threshold.classes(1 << 20), set()
        for batch in text_slices(batches, max_bytes=1 << 20):
            found, nodes, differ, counts = [], [], [], []
            for elements in _sets(batch.column("text"), size):
                if len(elements) and (node := _identity(elements)) not in seen:
                    seen.add(node)
                    for may_differ, own in set_keys(elements, threshold, tops).items():
                        found.append(own)
                        nodes.append(node)
                        differ.append(may_differ)
                        counts.append(len(own))
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(nodes), counts)),
                    pa.array(np.repeat(np.array(differ, np.int32), counts))], ["key", "node", "differ"])

    keyed = docs.select("text").mapInArrow(keys, "key long, node long, differ int")
    # A key moves once, sorted beside its equals; no key has many rows of the table, as every set has many keys.
    same_key = Window.partitionBy("key")
    shared = keyed.withColumns({"hub": F.min("node").over(same_key), "last": F.max("node").over(same_key),
                                "sets": F.count("*").over(same_key)}).where("hub != last")
    # Texts with a common passage share popular keys only, and linked ones others as well.
    place = F.dense_rank().over(Window.partitionBy("node", "differ").orderBy(F.desc("sets"), "key"))
    telling = shared.select("key", "node", "differ", place.alias("place")).where(f"place > differ div {_POPULAR}")
    met = telling.select("node", F.min("node").over(same_key).alias("hub")).where("node != hub").distinct().checkpoint()
    families = connected_components(met).checkpoint()

    members = Members(families.select("node"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = list(_sets(batch.column("text"), size))
            nodes = [_identity(x) if len(x) else None for x in sets]
            needed = members.among(np.array([x or 0 for x in nodes], np.int64))
            own = []
            for elements, node, member in zip(sets, nodes, needed):
                own.append(elements.tobytes() if member and node is not None and node not in seen else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(own, pa.binary())], ["doc_id", "n_shingles", "node", "elements"])

    path = fresh_path(spark, "shingle-sets")
    docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, elements binary").write.parquet(path)
    described = spark.read.parquet(path)
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"))

    # Linked sets are at most one level apart; the width has a margin for rounding.
    level = F.floor(F.log("size") / max(1.001 * log(whole / part), 0.001))
    placed = families.join(nodes, "node").select("component", "node", "copies", "size", level.alias("level"))
    family = Window.partitionBy("component")
    levels = placed.groupBy("component", "level").agg(F.sum("size").alias("total")).withColumn(
        "whole", F.sum("total").over(family) <= block).withColumn("blocks", F.ceil(F.col("total") / block))
    upward = family.orderBy("level")
    levels = levels.withColumn("end", F.sum("blocks").over(upward)).withColumn("begin", F.expr("end - blocks"))
    levels = levels.withColumns({
        "low": F.when(F.lag("level").over(upward) == F.col("level") - 1, F.lag("begin").over(upward)).otherwise(F.col("begin")),
        "high": F.when(F.lead("level").over(upward) == F.col("level") + 1, F.lead("end").over(upward)).otherwise(F.col("end"))})
    placed = placed.join(levels, ["component", "level"]).select(
        "component", "node", "copies", F.expr("if(whole, 0, begin + pmod(xxhash64(node), blocks))").alias("own"),
        F.expr("if(whole, array(0L), sequence(low, high - 1))").alias("others"))
    sets = described.where("elements is not null").select("node", "elements").dropDuplicates(["node"])
    cells = placed.join(sets, "node").withColumn("other", F.explode("others")).select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("second"), "node", "copies", "elements")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in sorted_runs(batches, ["component", "low", "high"]):
            found = [_compare(table.slice(a, b - a), threshold) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "near", "links"])

    order = ["component", "low", "high"]
    links = cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "node long, near long, links long").checkpoint()
    groups = connected_components(links.where("links > 0").select("node", "near"))
    grouped = nodes.join(groups, "node", "left").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(firsts, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return described.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
