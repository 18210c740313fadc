"""Terms of many texts at once, packed into integers so that they can be sorted and counted in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelscope.llm.batches import text_bytes
from reelscope.llm.tokens import spread

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << 64 - 8 * n) for n in range(1, 9)], np.uint64)


class Terms(NamedTuple):
    """Where each term of some texts begins in their lower-cased bytes, its length, and its text's place."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen terms as strings."""
        sizes = self.lengths[which]
        ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
        letters = self.data[spread(self.starts[which], sizes)]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())


def find_terms(texts: pa.Array, digits: bool = False) -> Terms:
    """The longest runs of letters (with ``digits``, of letters and digits) of every text, A-Z as a-z.

    All characters beyond ASCII count as letters. Null texts have no terms.
    """
    data, offsets = text_bytes(texts)
    inside = np.append((_LETTER | _DIGIT if digits else _LETTER)[data], False)
    first, last = inside.copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-1]
    last &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    return Terms(_LOWER[data], starts, lengths, np.searchsorted(offsets, starts, "right") - 1)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order by 64-bit integers, the most significant first, sorted by 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def equal_terms(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length class: its terms in an order that puts equal ones together, and where a new one begins.

    Equal terms keep their order. Terms of up to 8 and up to 16 bytes are sorted as one and as two
    integers, longer ones as bytes, in classes that double in width.
    """
    # A view in which every byte begins an integer of 8 bytes.
    padded = np.append(terms.data, np.zeros(16, np.uint8))
    eights = np.ndarray(len(terms.data) + 8, ">u8", padded, strides=(1,))
    low, width = 0, 8
    while low < terms.lengths.max(initial=0):
        own = np.flatnonzero((terms.lengths > low) & (terms.lengths <= width))
        starts, lengths = terms.starts[own], terms.lengths[own]
        if width <= 16:
            words = [eights[starts + at].astype(np.uint64) & _FIRST_BYTES[np.minimum(lengths - at, 8)] for at in range(0, width, 8)]
            order = radix_order(words)
        else:
            letters = np.zeros((len(own), width), np.uint8)
            letters[np.repeat(np.arange(len(own)), lengths), spread(np.zeros(len(own), np.int64), lengths)] = terms.data[spread(starts, lengths)]
            words = [letters.view(f"S{width}").ravel()]
            order = np.argsort(words[0], kind="stable")
        if len(own):
            new = np.ones(len(own), bool)
            new[1:] = np.logical_or.reduce([w[order[1:]] != w[order[:-1]] for w in words])
            yield own[order], new
        low, width = width, 2 * width
