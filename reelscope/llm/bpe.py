"""Byte-pair encoding and decoding with a pair occurrence index."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelscope.llm.batches import text_slices
from reelscope.llm.tokens import byte_characters, chunks, spread, tokenizer_file


class PairIndexEncoder:
    """Applies the merges of a byte-level BPE tokenizer file to all words of many texts together."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        # The library only cuts texts into words, so it needs no vocabulary.
        bare = {**described, "added_tokens": [], "post_processor": None, "model": {**model, "vocab": {}, "merges": []}}
        self.pre_tokenizer = Tokenizer.from_str(json.dumps(bare)).pre_tokenizer
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)) or "(?!)")
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.first_ids = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, -1 where the file has no merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and the number of ids of each.

        An index maps each merge rank to the positions where its pair occurs. Ranks that occur are
        taken in ascending order; a merge updates only the lists of the pairs beside it.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.append(self.first_ids[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        n = len(ids) - 1
        after = np.arange(1, n + 2, dtype=np.int32)
        before = np.arange(-1, n, dtype=np.int32)
        last = np.cumsum(sizes)[sizes > 0] - 1
        after[last] = n
        before[(last + 1)[:-1]] = n
        if n:
            before[0] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            ranks = self._rank(ids[places], ids[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, own in zip(ranks[np.append(0, cuts)].tolist() if len(ranks) else (), np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(own)

        for start in range(0, n, 1 << 18):
            places = np.arange(start, min(start + (1 << 18), n), dtype=np.int32)
            note(places[after[places] < n])
        left_of, right_of = np.empty(len(self.made), np.int64), np.empty(len(self.made), np.int64)
        left_of[self.ranks], right_of[self.ranks] = self.keys >> 32, self.keys & 0xFFFFFFFF
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[(ids[at] == left_of[rank]) & (ids[after[at]] == right_of[rank])]
            if left_of[rank] == right_of[rank] and len(at) > 1:
                # In a run of one repeated id, every other pair merges, from the left.
                joined = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            beside = np.concatenate([before[at], at])
            beside = beside[beside < n]
            note(np.unique(beside[after[beside] < n]))
        kept = ids[:n] >= 0
        counts = np.add.reduceat(np.append(kept, False), np.cumsum(sizes) - sizes) * (sizes > 0) if len(sizes) else sizes
        return ids[:n][kept].astype(np.uint32), counts.astype(np.int64)

    def _words(self, text: str) -> list[bytes | int]:
        """Cut a piece of text into words, as bytes, and ids of added tokens."""
        parts: list[bytes | int] = []
        at = 0
        for match in [*self.added_pattern.finditer(text), None]:
            plain = text[at: match.start() if match else len(text)]
            if plain:
                parts += [bytes(map(self.byte_of.__getitem__, w)) for w, _ in self.pre_tokenizer.pre_tokenize_str(plain)]
            if match:
                parts.append(self.added[match[0]])
                at = match.end()
        return parts

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (null: none). Each distinct word of all texts is merged only once."""
        pieces, bounds = chunks(texts)
        coded = pieces.dictionary_encode()
        known: dict[bytes | int, int] = {}
        words, sizes = [], []
        for piece in coded.dictionary.to_pylist():
            parts = self._words(piece)
            sizes.append(len(parts))
            words += [known.setdefault(x, len(known)) for x in parts]
        ids, counts = self.merge_words([x if isinstance(x, bytes) else b"" for x in known])
        added = [(i, x) for i, x in enumerate(known) if isinstance(x, int)]
        if added:
            where, values = np.array(added).T
            ids = np.insert(ids, np.cumsum(counts)[where], values)
            counts[where] = 1
        # From pieces of text to their words, and from words to their ids, one text at a time.
        word, size = np.array(words, np.int64), np.array(sizes, np.int64)
        word_at, id_at = np.cumsum(size) - size, np.cumsum(counts) - counts
        codes = coded.indices.to_numpy()
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = codes[a:b]
            own = word[spread(word_at[own], size[own])]
            yield ids[spread(id_at[own], counts[own])]


class Decoder:
    """Turns ids of a byte-level BPE tokenizer file back into text, by the bytes that each id stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        added = {t["id"]: t["content"].encode() for t in described["added_tokens"]}
        names = {**{i: bytes(map(byte_of.get, t)) for t, i in described["model"]["vocab"].items() if i not in added}, **added}
        table = [names.get(i, b"") for i in range(max(names) + 1)]
        self.counts = np.array([len(t) for t in table], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return self.bytes[spread(self.starts[ids], self.counts[ids])].tobytes().decode("utf-8", "replace")


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: its whole text in byte-pair encoding.

    ``ids`` holds little-endian unsigned 32-bit integers, none for a null or empty text. Each task
    encodes the rows it reads; repeated rows and null ids stay, other columns play no part.
    """
    path = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairIndexEncoder(path)
        for batch in text_slices(batches):
            own = [ids.tobytes() for ids in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "ids"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Rows of ``encode_documents`` with their ``text`` decoded again (null ids: empty)."""
    path = tokenizer_file(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(path)
        for batch in text_slices(batches, "ids", 1 << 20):
            texts = [decoder.decode(np.frombuffer(x or b"", np.uint32)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
