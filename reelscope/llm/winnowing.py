"""Document fingerprints by winnowing: positions of the smallest k-gram hashes per window."""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.batches import mix, text_slices

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = np.uint64(0xFFFFFFFF)
_EDITS = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
          "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


class Winnower:
    """Selects, in every window of ``window`` k-grams, the smallest hash, the rightmost of ties.

    Two texts that share ``window + gram - 1`` characters in a row therefore share a fingerprint entry.
    A text shorter than a k-gram counts as one, one with fewer k-grams than a window as one window. Long
    texts are read in overlapping blocks, so that memory stays bounded.
    """

    def __init__(self, gram: int = 20, window: int = 20, block: int = 1 << 16):
        self.gram, self.window, self.block = gram, window, block
        size = block + gram + window
        self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)

    def select(self, text: str) -> np.ndarray:
        """Rows of 32-bit hash and code-point position, in order of position."""
        gram = min(self.gram, len(text))
        window = min(self.window, len(text) - gram + 1)
        if not text:
            return np.zeros((0, 2), np.uint32)
        found = []
        for at in range(0, len(text) - gram - window + 2, self.block):
            keys = self._minima(text[at: at + self.block + gram + window - 2], gram, window)
            found.append(np.stack([keys >> np.uint64(32), _LAST - (keys & _LAST) + np.uint64(at)], 1))
        rows = np.concatenate(found)
        return rows[np.append(True, rows[1:, 1] != rows[:-1, 1])].astype(np.uint32)

    def _minima(self, text: str, gram: int, window: int) -> np.ndarray:
        """The least of each window, as its hash above its place counted from the end."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        # The rolling hash of each k-gram is a difference of prefix sums, moved to position 0.
        sums = np.append(np.uint64(0), np.cumsum(points * self.up[:len(points)]))
        hashes = mix((sums[gram:] - sums[:-gram]) * self.down[: len(points) - gram + 1])
        key = (hashes & ~_LAST) | (_LAST - np.arange(len(hashes), dtype=np.uint64))
        wide = 1
        while 2 * wide <= window:
            key = np.minimum(key[:-wide], key[wide:])
            wide *= 2
        if wide < window:
            key = np.minimum(key[: len(key) - window + wide], key[window - wide:])
        return key[np.append(True, key[1:] != key[:-1])]


def written(entries: np.ndarray) -> str:
    """A fingerprint as text: in base64, all hashes (little-endian), a colon, and the steps between positions."""
    steps = np.diff(entries[:, 1].astype(np.int64), prepend=0).astype("<u2")
    return f"{b64encode(entries[:, 0].astype('<u4').tobytes()).decode()}:{b64encode(steps.tobytes()).decode()}"


def entries_of(fingerprint: str) -> np.ndarray:
    """Rows of hash and position of a fingerprint written as text."""
    hashes, steps = map(b64decode, fingerprint.split(":"))
    return np.stack([np.frombuffer(hashes, "<u4"), np.cumsum(np.frombuffer(steps, "<u2"))], 1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints, 1 for two empty ones."""
    a, b = np.unique(a[:, 0]), np.unique(b[:, 0])
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document.

    In the edited version the next document's beginning takes the place of the last half, cut down to whole
    characters. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; both likenesses go from 0 to 1. Equal texts have equal fingerprints, empty ones have no
    entries. Which rows count, and in what order, is as in ``with_next_text``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower, following, ahead = Winnower(), None, None
        for whole in batches:
            for batch in text_slices(iter([whole]), max_bytes=2 << 20):
                rows = []
                for doc_id, text, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_text"))):
                    own = ahead if text == following else winnower.select(text)
                    following, ahead = after, winnower.select(after)
                    half = len(text) // 2
                    edited = text[: len(text) - half] + after[:half]
                    changed = winnower.select(edited)
                    rows.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), written(own), written(changed),
                                 likeness(own, changed), likeness(own, ahead)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], list(_EDITS))

    return _map_neighbours(documents, compare, ", ".join(f"{name} {kind}" for name, kind in _EDITS.items()))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next document by ascending ``doc_id``.

    After the last document comes the first. Null texts count as empty; rows without a ``doc_id`` have
    no place in the order and are left out; rows that share one are ordered by text.

    Rows go to ranges of ids, one per shuffle partition, so each text moves once. The first document of
    a range also goes to the range before it, which closes the gap between two tasks.
    """
    return _map_neighbours(documents, lambda batches: batches, "doc_id long, text string, next_text string")


def _map_neighbours(documents: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                    schema: str) -> DataFrame:
    """Apply a function to the rows of ``with_next_text``, in order, where they are put together."""
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").where("doc_id is not null")
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.25 / ranges) if shares else [], float)).astype(np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    # One row per range: its first id, and the range before it that has rows.
    firsts = sorted((r["range"], r["first"]) for r in docs.groupBy(range_of("doc_id").alias("range"))
                    .agg(F.min("doc_id").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        """The range of each row, and for the first of a range also the one before."""
        own = np.searchsorted(bounds, ids.to_numpy(), "right").tolist()
        return pa.array([[r, before[i]] if i in before else [r] for r, i in zip(own, ids.to_pylist())], pa.list_(pa.int32()))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            held = rows.slice(len(rows) - 1)
            pairs = pa.table({"doc_id": rows["doc_id"][:-1], "text": rows["text"][:-1], "next_text": rows["text"][1:]})
            yield from pairs.filter(pc.equal(rows["guest"][:-1], 0)).to_batches()

    dealt = docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "range"))
    placed = dealt.repartitionById(ranges, F.col("range")).sortWithinPartitions("guest", "doc_id", "text")
    return placed.select("guest", "doc_id", "text").mapInArrow(lambda batches: function(follow(batches)), schema)
