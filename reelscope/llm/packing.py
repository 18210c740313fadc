"""Pack documents into training sequences of a fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelscope.llm.batches import text_slices
from reelscope.llm.tokens import Encoder, tokenizer_file

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room for ``length``; None if there is none."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place items of up to ``capacity``, longest first.

    Returns ``(item, start, length, window, offset)`` for every piece, and the number of windows.
    An item is placed whole where a window has room. At the end the emptiest windows are dissolved:
    their pieces, cut where needed, fill the gaps of the others, so one window at most is not full.
    """
    free = OpenWindows(capacity)
    content: list[list[tuple[int, int, int]]] = []
    room: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = free.tightest(length)
        if found is None:
            content.append([])
            room.append(capacity)
            window = len(content) - 1
        else:
            window = found[0]
        content[window].append((item, 0, length))
        room[window] -= length
        free.add(window, room[window])
    partial = sorted((w for w in range(len(content)) if room[w]), key=lambda w: (room[w], w))
    low, high = 0, len(partial) - 1
    while low < high:
        target, source = partial[low], partial[high]
        item, start, length = content[source].pop()
        moved = min(length, room[target])
        content[target].append((item, start, moved))
        room[target] -= moved
        room[source] += moved
        if moved < length:
            content[source].append((item, start + moved, length - moved))
        low += not room[target]
        high -= not content[source]
    placed, window = [], 0
    for pieces in content:
        offset = 0
        for item, start, length in pieces:
            placed.append((item, start, length, window, offset))
            offset += length
        window += bool(pieces)
    return placed, window


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Pieces of documents, laid into sequences of at most ``length`` token ids.

    Each text (null or empty: no ids) is encoded whole and closed by ``end_id``. Documents longer
    than a sequence are first cut into full windows; what remains goes, longest first, to the open
    window that it fits most tightly. Every task packs the rows it reads, in slices of bounded size,
    so nothing is shuffled; rows that repeat are packed as often as they occur. A null ``doc_id``
    stays null. Columns besides ``doc_id`` and ``text`` play no part.

    Returns a row per piece: ``start`` and ``length`` within its document of ``doc_tokens`` ids, the
    piece's ``ids`` as little-endian unsigned 32-bit integers, and its ``offset`` in ``sequence_id``.
    """
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=16 << 20):
            ids, at = encoder.encode(batch.column("text"))
            sizes = np.diff(at) + 1
            at = at + np.arange(len(at))
            closed = np.full(int(at[-1]), end_id, np.uint32)
            inner = np.ones(len(closed), bool)
            inner[at[1:] - 1] = False
            closed[inner] = ids
            full = sizes // length
            doc = np.repeat(np.arange(len(sizes)), full)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * length
            rows = [(doc, start, np.full(len(doc), length), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
            rest = np.flatnonzero(sizes % length)
            placed, windows = best_fit(sizes[rest] % length, length)
            if placed:
                item, begin, size, window, offset = np.array(placed, np.int64).T
                owner = rest[item]
                rows.append((owner, full[owner] * length + begin, size, window + len(doc), offset))
            doc, start, size, window, offset = (np.concatenate(x) for x in zip(*rows))
            pieces = [closed[a: a + n].tobytes() for a, n in zip((at[doc] + start).tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size),
                pa.array(pieces, pa.binary()), pa.array(sizes[doc]), pa.array(window + sequence),
                pa.array(offset)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(np.unique(window))

    chosen = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return chosen.mapInArrow(pack, SCHEMA)
