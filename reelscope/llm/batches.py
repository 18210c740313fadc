"""Arrow helpers for work inside tasks: bounded slices, words of many texts at once, sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row slices of about ``max_bytes`` of text, one row at least.

    Python workers serve one task after another, so at the end unused Arrow memory goes back.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offset where each begins, plus the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, in order, and the word offset of each text.

    A word is a run of characters other than ASCII white space; A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    solid = (data != 32) & ((data < 9) | (data > 13))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = solid[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    letters = data[solid]
    letters = letters + np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
    begin = np.flatnonzero(first[solid])
    length = np.diff(np.append(begin, len(letters)))
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    place = np.arange(len(letters)) - np.repeat(begin, length)
    sums = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], begin)
    return mix(sums), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; of fewer words, one for the whole sequence."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mix(total * _BASE + words[i: i + n])
    return total


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes that compress well: first all their lowest bytes, then the next, and so on.

    Of small numbers, all but the first bytes are alike.
    """
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` wrote; ``kind`` is their type."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def sorted_runs(batches: Iterator[pa.RecordBatch],
                keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of equal keys, from batches sorted by them, with the runs' offsets.

    Only a run that is still open at the end of a batch is carried over.
    """
    held: pa.Table | None = None

    def offsets(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        held = held.combine_chunks()
        at = offsets(held)
        if len(at) > 2:
            yield held.slice(0, int(at[-2])), at[:-1]
            held = held.slice(int(at[-2]))
    if held is not None and held.num_rows:
        held = held.combine_chunks()
        yield held, offsets(held)
