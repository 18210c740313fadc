"""Find secrets in texts, also below layers of URL, Unicode, base64 and compressed encoding."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:long,end:long,layer:string>>"
_SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.string())]))

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]++={0,2}+)(?![ \t\w.,:])")
#: The two first bytes of zlib data: method and window size, then a check of both and no preset dictionary.
_ZLIB = [bytes([a, b]) for a in range(0x08, 0x79, 16) for b in range(256) if (a << 8 | b) % 31 == 0 and not b & 32]
#: How gzip, bzip2, xz and zlib data begins.
_COMPRESSED = re.compile(b"|".join([rb"\x1f\x8b\x08", rb"BZh[1-9]1AY&SY", rb"\xfd7zXZ\x00", *map(re.escape, _ZLIB)]))
#: A text without a match has neither a secret nor an encoded layer.
_ANY = (r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}|%[0-9A-Fa-f]{2}|\\[ux]|&#|"
        r"[A-Za-z0-9+/_-]{16}")
_SUSPECT = re.compile(_ANY)
#: Inflated data is scanned in windows of so many bytes, which overlap by so many.
_WINDOW, _OVERLAP = 1 << 20, 1 << 12


class Layer(NamedTuple):
    """A decoded text; character i stands for ``lows[i]`` to ``highs[i]`` of the original text.

    Below base64 all characters stand for the whole encoded run, so one place is enough. There, ``data``
    holds the bytes that the text was read from.
    """

    text: str
    lows: np.ndarray
    highs: np.ndarray
    path: str
    data: bytes = b""

    def identity(self) -> bytes:
        """A digest of the decoded text and the places it stands for."""
        digest = hashlib.sha256(self.data or self.text.encode("utf-8", "surrogatepass"))
        for part in (self.lows, self.highs):
            digest.update(part)
        return digest.digest()

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The places in the original text of some characters."""
        last = len(self.lows) - 1
        return int(self.lows[min(start, last)]), int(self.highs[min(end - 1, last)])


def _matches(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in one layer."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _inflated(data: bytes) -> Iterator[bytes]:
    """What the gzip, zlib, bzip2 and xz streams inside some bytes hold, in overlapping windows.

    Only one window is in memory at a time, however much a stream holds. One cut short is read as far as it goes.
    """
    at = 0
    while match := _COMPRESSED.search(data, at):
        at, head = match.start() + 1, match[0][:1]
        stream = bz2.BZ2Decompressor() if head == b"B" else lzma.LZMADecompressor() if head == b"\xfd" else zlib.decompressobj(47)
        rest, tail = memoryview(data)[match.start():], b""
        try:
            while part := stream.decompress(rest, _WINDOW):
                yield tail + part
                tail = (tail + part)[-_OVERLAP:]
                rest = getattr(stream, "unconsumed_tail", b"")
                if stream.eof:
                    break
        except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError):
            continue
        if stream.eof:
            at = max(at, len(data) - len(stream.unused_data))


def _encoded_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of each run that may be base64, line breaks inside it left out.

    Wrapped lines are equally long, but for the last; the first may be joined to text before it.
    """
    end = 0
    while match := _BASE64.search(text, end):
        lines, end = [match[0]], match.end()
        while not lines[-1].endswith("=") and (more := _NEXT_LINE.match(text, end)) and len(more[1]) <= len(lines[-1]) and (
                len(lines) < 3 or len(lines[-1]) == len(lines[1])):
            lines.append(more[1])
            end = more.end()
        yield match.start(), end, "".join(lines)


def _unescaped(layer: Layer, pattern: re.Pattern, name: str) -> Layer | None:
    """The layer with all escapes of one kind replaced by their characters."""
    def character(match: re.Match) -> str:
        if pattern is _URL:
            return bytes.fromhex(match[0].replace("%", "")).decode("utf-8", "replace")
        digits = next(x for x in match.groups() if x)
        code = int(digits, 10 if match[5] else 16)
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd"

    if len(layer.lows) == 1:
        text, n = pattern.subn(character, layer.text)
        return Layer(text, layer.lows, layer.highs, f"{layer.path}/{name}") if n else None
    parts, lows, highs, at = [], [], [], 0
    for match in pattern.finditer(layer.text):
        text = character(match)
        a, b = match.span()
        parts += [layer.text[at:a], text]
        width = len(match[0]) / max(1, len(text))
        inner = (a + np.arange(len(text) + 1) * width).astype(np.int64) if len(match[0]) == 3 * len(text) else None
        lows += [layer.lows[at:a], layer.lows[inner[:-1]] if inner is not None else np.full(len(text), layer.lows[a])]
        highs += [layer.highs[at:a], layer.highs[inner[1:] - 1] if inner is not None else np.full(len(text), layer.highs[b - 1])]
        at = b
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[at:]]), np.concatenate([*lows, layer.lows[at:]]),
                 np.concatenate([*highs, layer.highs[at:]]), f"{layer.path}/{name}")


def _below(layer: Layer) -> Iterator[Layer]:
    """The layers directly below one: its escapes undone, each base64 run decoded, compressed data inflated.

    A base64 run may be joined to text before it, as in ``data/`` or ``v1/``, so it is decoded from each of its
    first four characters. Decoded data may hold any character, and bytes that are not UTF-8; it is left out
    only where it can hold neither a secret nor a further layer.
    """
    def hidden(data: bytes, lows: np.ndarray, highs: np.ndarray, name: str) -> Iterator[Layer]:
        text = data.decode("utf-8", "replace")
        if _SUSPECT.search(text) or _COMPRESSED.search(data):
            yield Layer(text, lows, highs, f"{layer.path}/{name}", data)

    for escaped in (_unescaped(layer, _URL, "url"), _unescaped(layer, _UNICODE, "unicode")):
        if escaped:
            yield escaped
    for part in _inflated(layer.data):
        yield from hidden(part, layer.lows, layer.highs, "compressed")
    for start, end, run in _encoded_runs(layer.text):
        low, high = (np.array([x]) for x in layer.span(start, end))
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        for first in range(4):
            body = run[first: len(run) - ((len(run) - first) % 4 == 1)]
            yield from hidden(base64.b64decode(body + "=" * (-len(body) % 4)), low, high, "base64")


def find_secrets(text: str) -> list[dict]:
    """Secrets of a text and of all layers below it, as spans of the text itself.

    A worklist holds the layers at work, each decoded only when its turn comes. Every layer is scanned and
    unwrapped once: a text that was met before at the same place is skipped, which ends cycles, while copies
    elsewhere have spans of their own. A secret inside base64 spans the whole encoded run. Compressed data is
    read in windows of 1 MB, so its size once inflated doesn't matter; a further compressed stream inside it is
    followed to the end of its window.
    """
    place = np.arange(len(text))
    work, seen, found = [iter([Layer(text, place, place + 1, "")])], set(), {}
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (identity := layer.identity()) not in seen:
            seen.add(identity)
            for kind, a, b in _matches(layer.text):
                span = (kind, *layer.span(a, b))
                found[span] = min(found.get(span, layer.path), layer.path)
            work.append(_below(layer))
    order = sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return [{"kind": k, "start": a, "end": b, "layer": found[k, a, b]} for k, a, b in order]


def _suspects(texts: pa.Array) -> list[tuple[str | None, bool]]:
    """Each text, and whether it can hold a secret or an encoded layer."""
    return list(zip(texts.to_pylist(), pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()))


def secret_spans(text: Column) -> Column:
    """Spans of secrets in each text, ordered by start, kind and end (null or clean: none).

    ``start`` and ``end`` (exclusive) count code points of the text. ``layer`` names the encodings
    around a secret, as in ``/base64/url``; it is empty for one that stands in the text as it is.
    """
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(x) if suspect else [] for x, suspect in _suspects(texts)], _SPAN_LIST)

    return scan(text)


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mark``; clean texts and nulls stay as they are."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for x, suspect in _suspects(texts):
            if suspect:
                parts, at = [], 0
                for span in find_secrets(x):
                    if span["start"] >= at:
                        parts += [x[at: span["start"]], mark]
                    at = max(at, span["end"])
                x = "".join([*parts, x[at:]])
            out.append(x)
        return pa.array(out, pa.string())

    return redact(text)


def scan_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; repeated rows and null ids stay."""
    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans"))
