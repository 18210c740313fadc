"""Token ids of many texts at once, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelscope.llm.batches import text_bytes

_SPACE = np.isin(np.arange(256), [10, 32])
_MARK = np.isin(np.arange(256), list(b".,;:!?*#$%&"))
_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))
_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)
_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or ``byte_bpe_50k.json`` of the folder in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where byte-level tokenizers always begin a new word; also each text's chunk offset.

    Such places are a space or line feed after a visible character, and an ASCII punctuation mark
    after a letter. Characters that could be rare white space never precede a cut.
    """
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        latin = np.zeros(len(data), bool)
        latin[1:] = data[:-1] == 0xC3
        cut[1:-1] = (_SPACE[data[1:]] & (_VISIBLE[data[:-1]] | latin[:-1])) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cut[offsets] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64, copy=False)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Encoder:
    """Encodes like ``Tokenizer.encode`` without special tokens, each distinct chunk only once.

    The file must hold a byte-level BPE tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.characters = dict(enumerate(byte_characters()))

    def distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, joined, and the number of ids of each."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), 20_000):
            part = pieces.slice(at, 20_000)
            plain = pc.match_substring_regex(part, _WORD).to_numpy(zero_copy_only=False)
            texts = part.to_pylist()
            others = iter(self.tokenizer.encode_batch_fast(
                [x for x, p in zip(texts, plain) if not p], add_special_tokens=False))
            found = [self._word(x) if p else next(others).ids for x, p in zip(texts, plain)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(counts[-1].sum())))
        return np.concatenate(ids), np.concatenate(counts)

    def _word(self, text: str) -> list[int]:
        """Ids of letters after at most one space: one word, so the merges apply to it as it is."""
        return [x.id for x in self.merge(text.encode().decode("latin-1").translate(self.characters))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts (null: empty), joined, and the offset of each text's ids."""
        pieces, bounds = chunks(texts)
        coded = pieces.dictionary_encode()
        del pieces
        ids, counts = self.distinct(coded.dictionary)
        known = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(counts)), pa.array(ids))
        found = known.take(coded.indices)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[bounds]
