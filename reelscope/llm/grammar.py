"""Token-id files compressed by a grammar (Re-Pair), readable from any position."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.batches import text_slices
from reelscope.llm.tokens import Encoder, spread, tokenizer_file

BLOCKS = ("part long, start long, n_tokens long, doc_ids binary, doc_tokens binary, "
          "first_rule long, rules binary, rule_lengths binary, symbols binary")

#: A rule takes 12 bytes and each use of it saves 4, so a pair must occur more than three times to pay.
MIN_COUNT = 4

_SLOT_BITS = 21
_SPAN = 1 << 17  # entries looked at together
_LEFT, _RIGHT = 0x9E3779B1, 0x85EBCA77


def _spans(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Short stretches of equally long arrays, as views, so that what is computed from them takes little memory."""
    for a in range(0, len(arrays[0]), _SPAN):
        yield [x[a: a + _SPAN] for x in arrays]


def _squeeze(fits: Callable[..., np.ndarray], *arrays: np.ndarray) -> list[np.ndarray]:
    """Move the entries for which ``fits`` holds to the front of the arrays; returns these front parts."""
    n = 0
    for parts in _spans(*arrays):
        chosen = fits(*parts)
        count = np.count_nonzero(chosen)
        if count < 0.9 * len(chosen):
            # Numpy copies long runs faster by their marks, scattered entries by their places.
            chosen = np.flatnonzero(chosen)
        for whole, part in zip(arrays, parts):
            whole[n: n + count] = part[chosen]
        n += count
    return [x[:n] for x in arrays]


def _apart(places: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places to replace, none beside another, and the number of the pair at each.

    ``level`` is twice the number of the pair at a place; of neighbours, the lower one wins.
    """
    beside = np.diff(places) == 1
    # Runs of one repeated symbol: every other pair, from the left.
    same = np.append(False, beside & (level[1:] == level[:-1]))
    if len(run := np.flatnonzero(same)):
        at = np.arange(len(run))
        begins = np.append(True, np.diff(run) > 1)
        level[run] += (at - np.maximum.accumulate(np.where(begins, at, 0)) + 1) % 2
    first = np.append(True, ~beside | (level[1:] < level[:-1])) & np.append(~beside | (level[:-1] < level[1:]), True)
    return places[first], level[first] // 2


def compress(ids: np.ndarray, last: np.ndarray, first_rule: int,
             min_count: int = MIN_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of neighbours by new symbols until no pair occurs ``min_count`` times.

    ``last`` marks ids after which a document ends; no pair crosses it. Each pass replaces many pairs:
    where two frequent pairs overlap, the more frequent one wins. Pairs are counted in hashed slots, and the
    hash changes with each pass, so that no pair hides another for good. A pair once found rare stays rare and
    is not counted again; only pairs with a new symbol are. Returns the symbols that remain, the marks of
    document ends among them, and the rules: the pair that symbol ``first_rule + i`` is.
    """
    symbols, last = ids.astype(np.uint32), last.copy()
    live = ~last
    live[-1:] = False
    rules: list[np.ndarray] = []
    made = turn = 0

    def keys(at: np.ndarray) -> np.ndarray:
        return symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]

    def frequent(at: np.ndarray, into: np.ndarray) -> np.ndarray:
        fits = often[into]
        live[at[~fits]] = False
        return fits

    while len(places := np.flatnonzero(live).astype(np.int32)):
        left, right = (np.uint32(x * (step * turn + 1) & 0xFFFFFFFF) for x, step in ((_LEFT, 2), (_RIGHT, 4)))
        turn += 1
        # Tables as large as there are pairs to count, so that small blocks and late passes cost little.
        bits = min(_SLOT_BITS, max(8, len(places).bit_length()))
        slots = 1 << bits
        slot = np.empty(len(places), np.int32)
        for at, into in _spans(places, slot):
            into[:] = (symbols[at] * left + symbols[at + 1] * right) >> np.uint32(32 - bits)
        often = np.bincount(slot, minlength=slots) >= min_count
        places, slot = _squeeze(frequent, places, slot)
        # Where two pairs share a slot, one of them waits for a later pass.
        named = np.zeros(slots, np.uint64)
        for at, into in _spans(places, slot):
            named[into] = keys(at)
        places, slot = _squeeze(lambda at, into: named[into] == keys(at), places, slot)
        counts = np.bincount(slot, minlength=slots)
        often = counts >= min_count
        places, slot = _squeeze(frequent, places, slot)
        if not len(places):
            continue
        found = np.flatnonzero(often)
        found = found[np.argsort(-counts[found], kind="stable")]
        level = np.zeros(slots, np.int32)
        level[found] = 2 * np.arange(len(found))
        level = level[slot]
        del slot
        chosen, pair = _apart(places, level)
        del places, level
        worth = np.bincount(pair, minlength=len(found)) >= min_count // 2
        chosen, pair = chosen[worth[pair]], pair[worth[pair]]
        rules.append(named[found[worth]])
        symbols[chosen] = first_rule + made + (np.cumsum(worth) - 1)[pair]
        made += len(rules[-1])
        last[chosen] = last[chosen + 1]
        for changed in (chosen, chosen[chosen > 0] - 1):
            live[changed] = ~last[changed]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        del chosen, pair, changed
        symbols, last, live, _ = _squeeze(lambda *parts: parts[-1], symbols, last, live, keep)
        del keep
        live[-1:] = False
    flat = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    return symbols, last, np.stack([flat >> np.uint64(32), flat & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)


def _layers(first_rule: int, rules: np.ndarray) -> Iterator[slice]:
    """Cut the rules into runs that refer only to ids and to rules of earlier runs."""
    newest = rules.max(1, initial=0).astype(np.int64) - first_rule
    start = 0
    while start < len(rules):
        inside = newest[start:] >= start
        stop = start + int(inside.argmax()) if inside.any() else len(rules)
        yield slice(start, stop)
        start = stop


def _sizes(first_rule: int, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for, by the lengths of the rules."""
    sizes = np.ones(symbols.shape, np.int64)
    rule = symbols >= first_rule
    sizes[rule] = lengths[symbols[rule].astype(np.int64) - first_rule]
    return sizes


def expansion_lengths(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.zeros(len(rules), np.uint32)
    for layer in _layers(first_rule, rules):
        lengths[layer] = _sizes(first_rule, lengths, rules[layer]).sum(1)
    return lengths


class Grammar:
    """Expands symbols; rules refer only to ids and earlier rules."""

    def __init__(self, first_rule: int, rules: np.ndarray):
        self.first, self.rules = first_rule, rules
        self.lengths = expansion_lengths(first_rule, rules).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.zeros(int(self.lengths.sum()), np.uint32)
        for layer in _layers(first_rule, rules):
            ids = self.expand(rules[layer].ravel())
            # The rules of a layer lie side by side.
            begin = int(self.starts[layer.start])
            self.ids[begin: begin + len(ids)] = ids

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        return _sizes(self.first, self.lengths, symbols)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for."""
        sizes = self.sizes(symbols)
        rule = symbols >= self.first
        out = np.repeat(symbols, sizes)
        inside = np.repeat(rule, sizes)
        own = symbols[rule].astype(np.int64) - self.first
        out[inside] = self.ids[spread(self.starts[own], self.lengths[own])]
        return out


def read_range(first_rule: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a sequence, expanding only the symbols and rules that hold them."""
    ends = np.cumsum(_sizes(first_rule, lengths, symbols))
    a, b = np.searchsorted(ends, [start, stop - 1], "right")
    work, ids = symbols[a: b + 1].tolist()[::-1], []
    while work:
        symbol = work.pop()
        if symbol < first_rule:
            ids.append(symbol)
        else:
            work += rules[symbol - first_rule, ::-1].tolist()
    before = int(ends[a - 1]) if a else 0
    return np.array(ids[start - before: stop - before], np.uint32)


def write_token_file(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                     min_count: int = MIN_COUNT, partitions: int | None = None) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending ``doc_id`` order.

    Each document (null or empty text: no ids) is closed by ``end_id``. The file is a Parquet folder
    with a row per block of documents: its grammar rules with their expansion lengths, its symbols, the
    length of each document, and how many ids its task wrote before it. Spark's writer commits whole tasks,
    so a lost executor leaves no partial block. Repeated rows are written as often as they occur, null ids first.
    """
    source = tokenizer_file(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(source)
        first_rule = encoder.tokenizer.get_vocab_size() + end_id + 1
        start = 0
        for batch in text_slices(batches, max_bytes=16 << 20):
            ids, at = encoder.encode(batch.column("text"))
            tokens = np.diff(at) + 1
            ends = np.cumsum(tokens) - 1
            last = np.zeros(int(tokens.sum()), bool)
            last[ends] = True
            closed = np.full(len(last), end_id, np.uint32)
            closed[~last] = ids
            del ids
            symbols, _, rules = compress(closed, last, first_rule, min_count)
            doc_ids = batch.column("doc_id")
            known = np.where(doc_ids.is_valid().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy(), np.iinfo(np.int64).min)
            cells = [TaskContext.get().partitionId(), start, len(closed), known.tobytes(),
                     tokens.astype(np.int64).tobytes(),
                     first_rule, rules.tobytes(), expansion_lengths(first_rule, rules).tobytes(), symbols.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary() if isinstance(x, bytes) else pa.int64()) for x in cells],
                [c.split()[0] for c in BLOCKS.split(", ")])
            start += len(closed)

    chosen = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    n = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def _stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, with ``start`` counted from the beginning of the file."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote: few enough to order in one place and to send to every task.
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return stored.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` of a token file, as a row of ``start`` and ``ids`` for each block that holds some.

    With a document's place, as ``read_token_file`` gives it, this reads that document alone.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[c], np.uint32) for c in ("rules", "rule_lengths", "symbols"))
                first, end = max(start, row["start"]), min(stop, row["start"] + row["n_tokens"])
                ids = read_range(row["first_rule"], rules.reshape(-1, 2), lengths, symbols, first - row["start"], end - row["start"])
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([ids.tobytes()], pa.binary())], ["start", "ids"])

    held = _stored_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)).where(F.lit(start < stop))
    return held.select("start", "n_tokens", "first_rule", "rules", "rule_lengths", "symbols").mapInArrow(pieces, "start long, ids binary")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (ids before it in the file), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(row["first_rule"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2))
                ids = grammar.expand(np.frombuffer(row["symbols"], np.uint32))
                sizes = np.frombuffer(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                doc_ids = np.frombuffer(row["doc_ids"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min),
                    pa.array(ends - sizes + row["start"]),
                    pa.array([ids[b - n: b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    columns = ["doc_ids", "doc_tokens", "first_rule", "rules", "symbols", "start"]
    return _stored_blocks(spark, path).select(*columns).mapInArrow(documents, "doc_id long, start long, ids binary")
