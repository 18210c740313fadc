"""Find passages that documents repeat from earlier ones, small changes included."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.batches import packed, shingle_hashes, sorted_runs, text_slices, unpacked, word_hashes
from reelscope.llm.membership import Members
from reelscope.llm.shuffles import release_shuffles

_MARGIN = 64
_GAP_COST = 0.25


def seeds(words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the smallest run of ``size`` words in each of ``window`` runs in a row.

    Two texts that share ``size + window - 1`` words in a row share a seed there.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = shingle_hashes(words, size)
    key = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    window, wide = min(window, len(key)), 1
    while 2 * wide <= window:
        key = np.minimum(key[:-wide], key[wide:])
        wide *= 2
    if wide < window:
        key = np.minimum(key[: len(key) - window + wide], key[window - wide:])
    at = np.unique((key & np.uint64(0xFFFFFFFF)).astype(np.int64))
    # Of a phrase repeated over and over, one seed in each window is enough.
    again = np.append(False, (hashes[at[1:]] == hashes[at[:-1]]) & (np.diff(at) < size))
    run = np.maximum.accumulate(np.where(again, 0, at))
    at = at[~again | ((at - run) % size == 0)]
    return hashes[at], at


class PrefixMaximum:
    """A Fenwick tree: the greatest value, and who holds it, among keys up to a given one."""

    def __init__(self, n: int):
        self.best = [(-1e18, -1)] * (n + 1)

    def put(self, key: int, value: tuple[float, int]) -> None:
        key += 1
        while key < len(self.best):
            self.best[key] = max(self.best[key], value)
            key += key & -key

    def up_to(self, key: int) -> tuple[float, int]:
        """The greatest value of keys below ``key``."""
        found = (-1e18, -1)
        while key:
            found = max(found, self.best[key])
            key -= key & -key
        return found


def runs_of_seeds(at: np.ndarray, source_at: np.ndarray, sizes: np.ndarray, reach: int) -> np.ndarray:
    """Join matches that keep their distance in both texts: rows of start, source start and length."""
    order = np.lexsort((at + sizes, at, at - source_at))
    at, source_at, sizes = at[order], source_at[order], sizes[order]
    new = np.append(True, (np.diff(at - source_at) != 0) | (np.diff(at) > reach))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return np.stack([at[first], source_at[first], at[last] + sizes[last] - at[first]], 1)


def chains(runs: np.ndarray) -> list[np.ndarray]:
    """Chain runs that come in the same order in both texts; each run belongs to one chain.

    A chain earns the words of its runs and pays for the words skipped between them in either text. The
    best run before another is a prefix maximum over source positions, as runs are taken in text order.
    """
    if len(runs) == 1:
        return [runs]
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts, source_starts, lengths = runs.T.tolist()
    ends = runs[:, 0] + runs[:, 2]
    levels = np.unique(runs[:, 1] + runs[:, 2])
    place = np.searchsorted(levels, runs[:, 1] + runs[:, 2]).tolist()
    below = np.searchsorted(levels, runs[:, 1], "right").tolist()
    closing = np.argsort(ends, kind="stable").tolist()
    tree, closed = PrefixMaximum(len(levels)), 0
    score, before = [0.0] * len(runs), [-1] * len(runs)
    for i in range(len(runs)):
        while closed < len(closing) and ends[closing[closed]] <= starts[i]:
            j = closing[closed]
            tree.put(place[j], (score[j] + _GAP_COST * (starts[j] + source_starts[j] + 2 * lengths[j]), j))
            closed += 1
        value, j = tree.up_to(below[i])
        gain = value - _GAP_COST * (starts[i] + source_starts[i])
        score[i] = lengths[i] + max(0.0, gain)
        before[i] = j if gain > 0 else -1
    found, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(runs[chain[::-1]])
    return found


def telling(found: list[np.ndarray], sources: list[int], min_words: int, min_share: float) -> list[int]:
    """Which chains of a document to align, from those that cover most words to those that cover least.

    Of many near copies, each shares some changed words with a different earlier one; and a phrase repeated over
    and over matches at every step. Such a chain adds nothing where longer ones have matched ``min_share`` of its
    words already or, if it is shorter than a passage, half of the words around it. Of short chains to one place
    of a source, one in a quarter of a passage is enough, as aligning it extends it.
    """
    if len(found) < 2:
        return list(range(len(found)))
    matched = np.zeros(max(runs[-1, 0] + runs[-1, 2] for runs in found), bool)
    kept, places = [], set()
    for i in sorted(range(len(found)), key=lambda i: -found[i][:, 2].sum()):
        runs = found[i]
        begin, end = int(runs[0, 0]), int(runs[-1, 0] + runs[-1, 2])
        short = end - begin < min_words
        around = matched[max(0, begin - min_words): end + min_words] if short else matched[begin:end]
        if len(around) >= min_words and around.mean() >= (0.5 if short else min_share):
            continue
        place = sources[i], int(runs[0, 1]), begin // max(1, min_words // 4)
        if short and place in places:
            continue
        places.add(place)
        kept.append(i)
        if runs[:, 2].sum() >= min_share * min_words:
            for start, _, length in runs.tolist():
                matched[start: start + length] = True
    return kept


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == x, row[:-1] + 1, 0)))
    return int(row[-1])


def _extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, from their beginnings, and how many words agree there."""
    n = min(len(a), len(b))
    equal = a[:n] == b[:n]
    gain = np.cumsum(np.where(equal, 1, -2))
    best = int(np.argmax(gain)) + 1 if n and gain.max() > 0 else 0
    return best, int(equal[:best].sum())


def _word_by_word(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A step for each pair of words."""
    return np.stack([np.ones(len(words), np.int64), np.ones(len(words), np.int64), words == source], 1)


def align(words: np.ndarray, source: np.ndarray, runs: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Where a chain begins in both texts, and its steps: words taken from either text, and how many agree.

    A step is a pair of words, or all that differs between two runs.
    """
    (a, b), (c, d) = runs[0, :2].tolist(), (runs[-1, :2] + runs[-1, 2]).tolist()
    left, _ = _extension(words[:a][::-1], source[:b][::-1])
    right, _ = _extension(words[c:], source[d:])
    steps = [_word_by_word(words[a - left: a], source[b - left: b])]
    for i, (at, source_at, n) in enumerate(runs.tolist()):
        steps.append(_word_by_word(words[at: at + n], source[source_at: source_at + n]))
        if i + 1 < len(runs):
            gap, source_gap = words[at + n: runs[i + 1, 0]], source[source_at + n: runs[i + 1, 1]]
            if len(gap) == len(source_gap):
                steps.append(_word_by_word(gap, source_gap))
            else:
                steps.append(np.array([[len(gap), len(source_gap), _common(gap, source_gap)]]))
    steps.append(_word_by_word(words[c: c + right], source[d: d + right]))
    return a - left, b - left, np.concatenate(steps)


def alike(steps: np.ndarray, min_words: int, min_share: float) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) step of the longest stretch of which ``min_share`` agrees, then of those beside it.

    The ends of a stretch are cut back to where the texts stop being alike, by the measure of ``_extension``.
    """
    own = np.append(0, np.cumsum(steps[:, 0]))
    wide = steps[:, :2].max(1)
    surplus = np.append(0, np.cumsum(steps[:, 2] - min_share * wide))
    gain = np.append(0, np.cumsum(3 * steps[:, 2] - 2 * wide))
    work = [(0, len(steps))]
    while work:
        low, high = work.pop()
        part = surplus[low: high + 1]
        # For each end, the first beginning from which enough agrees.
        first = low + np.searchsorted(-np.minimum.accumulate(part), -part - 1e-6)
        length = own[low: high + 1] - own[first]
        last = int(length.argmax())
        if length[last] < min_words:
            continue
        begin, end = int(first[last]), low + last
        tight_end = end - int(gain[begin: end + 1][::-1].argmax())
        tight_begin = begin + int(gain[begin: tight_end + 1].argmin())
        if own[tight_end] - own[tight_begin] >= min_words:
            begin, end = tight_begin, tight_end
        yield begin, end
        work += [(low, begin), (end, high)]


def repeated_passages(documents: DataFrame, min_words: int = 50, min_share: float = 0.8, size: int = 8,
                      window: int = 12) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    Returns ``doc_id, start, end, source_id, source_start, source_end, same``: word offsets (end
    exclusive) in both documents and how many words agree, ``min_share`` of the passage at least. Words are
    parted by ASCII white space; A-Z count as a-z. The source of a passage is the document with the
    smallest ``doc_id`` that holds it. Null and short texts repeat nothing; rows without a ``doc_id`` are
    passed over. Rows that share a ``doc_id`` count as one document. Other columns play no part.

    Each seed is matched only with its first document, so a passage in n documents makes n - 1 matches,
    not all pairs. A seed found everywhere has one row in each document, few beside those of all words.

    Seeds are all runs of so few words that changes, however they are spread, leave one whole: of 50 words
    with 10 changed, 4 in a row are equal somewhere. As some of those also stand in unrelated earlier texts,
    ``size`` words in a row are seeds too, one in ``window`` runs.
    """
    changed = int((1 - min_share) * min_words + 1e-6)
    short = min(size, max(1, -(-(min_words - changed) // (changed + 1))))
    alone = short == size or min_words - changed - (changed + 1) * (short - 1) < 2
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")

    buckets = min(1 << 16, max(1024, 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            for width, every in {short: 1, size: window if short < size else 1}.items():
                found = [seeds(words[a:b], width, every) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                hashes, at = (np.concatenate(x) for x in zip(*found))
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x, _ in found])
                bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                counts = np.bincount(bucket, minlength=buckets)
                held = np.flatnonzero(counts)
                hashes, ids, at = hashes.astype(np.uint32)[order], ids[order], at.astype(np.int32)[order]
                cuts = np.append(0, np.cumsum(counts[held])).tolist()
                rows = [(hashes[a:b].tobytes(), packed(np.diff(ids[a:b], prepend=0)), packed(at[a:b])) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), width, np.int32)), pa.array(held.astype(np.int32)),
                                                  *(pa.array([x[i] for x in rows], pa.binary()) for i in range(3))], ["size", "bucket", "seeds", "ids", "at"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in sorted_runs(batches, ["size", "bucket"]):
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                found = np.frombuffer(b"".join(table["seeds"][a:b].to_pylist()), np.uint32)
                ids = np.concatenate([np.cumsum(unpacked(x, np.int64)) for x in table["ids"][a:b].to_pylist()])
                at = np.concatenate([unpacked(x, np.int32) for x in table["at"][a:b].to_pylist()])
                order = np.lexsort((at, ids, found))
                found, ids, at = found[order], ids[order], at[order]
                first = np.maximum.accumulate(np.where(np.append(True, found[1:] != found[:-1]), np.arange(len(found)), 0))
                later = np.flatnonzero(ids != ids[first])
                first = first[later]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    ids[later], ids[first], at[later], at[first], np.full(len(later), table["size"][a].as_py(), np.int32))],
                    ["doc_id", "source_id", "at", "source_at", "size"])

    # Seeds move packed, many to a row: as rows of their own they would take several times the room.
    dealt = docs.mapInArrow(extract, "size int, bucket int, seeds binary, ids binary, at binary")
    matches = dealt.repartition("size", "bucket").sortWithinPartitions("size", "bucket").mapInArrow(
        match, "doc_id long, source_id long, at int, source_at int, size int")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in sorted_runs(batches, ["doc_id"]):
            ids, sources = table["doc_id"].to_numpy(), table["source_id"].to_numpy()
            at, source_at, sizes = (table[c].to_numpy().astype(np.int64) for c in ("at", "source_at", "size"))
            rows = []
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                own = [begin, *(begin + 1 + np.flatnonzero(np.diff(sources[begin:end]))).tolist(), end]
                found = []
                for a, b in zip(own, own[1:]):
                    # Where every passage has several seeds, a short one alone is a common phrase.
                    if alone or b - a > 1 or sizes[a] == size:
                        for runs in chains(runs_of_seeds(at[a:b], source_at[a:b], sizes[a:b], size + window)):
                            if alone or len(runs) > 1 or runs[0, 2] > short:
                                found.append((ids[a], sources[a], runs))
                rows += [found[i] for i in telling([x[2] for x in found], [x[1] for x in found], min_words, min_share)]
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.int64()),
                *(pa.array([int(f(x[2])) for x in rows], pa.int32()) for f in (
                    lambda r: r[0, 0], lambda r: r[-1, 0] + r[-1, 2], lambda r: r[0, 1], lambda r: r[-1, 1] + r[-1, 2])),
                pa.array([x[2].astype(np.int32).tobytes() for x in rows], pa.binary())],
                ["doc_id", "source_id", "start", "end", "source_start", "source_end", "runs"])

    # A document has no more matches than seeds, so one task can hold those of any document.
    chained = matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id").mapInArrow(
        chain, "doc_id long, source_id long, start int, end int, source_start int, source_end int, runs binary").checkpoint()
    members = Members(chained.select("doc_id").union(chained.select("source_id")).distinct())
    release_shuffles(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            batch = batch.filter(pa.array(members.among(batch.column("doc_id").to_numpy())))
            words, bounds = word_hashes(batch.column("text"))
            short = (words >> np.uint64(32)).astype(np.uint32)
            own = [short[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "words"])

    def part(start: str, end: str):
        """The words of a passage with a margin on both sides."""
        return F.expr(f"substring(words, 4 * greatest(0, {start} - {_MARGIN}) + 1, 4 * ({end} + {_MARGIN} - greatest(0, {start} - {_MARGIN})))")

    texts = docs.mapInArrow(encode, "doc_id long, words binary")
    own = chained.join(texts, "doc_id").withColumn("own", part("start", "end")).drop("words")
    both = own.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id").withColumn("source", part("source_start", "source_end")).drop("words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                shift = max(0, row["start"] - _MARGIN), max(0, row["source_start"] - _MARGIN)
                runs = np.frombuffer(row["runs"], np.int32).reshape(-1, 3) - np.array([*shift, 0])
                a, b, steps = align(np.frombuffer(row["own"], np.uint32), np.frombuffer(row["source"], np.uint32), runs)
                ends = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(steps, 0)]) + np.array([a + shift[0], b + shift[1], 0])
                for first, last in alike(steps, min_words, min_share):
                    (start, source_start, before), (end, source_end, same) = ends[first].tolist(), ends[last].tolist()
                    rows.append((row["doc_id"], start, end, row["source_id"], source_start, source_end, same - before))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                             ["doc_id", "start", "end", "source_id", "source_start", "source_end", "same"])

    return both.select("doc_id", "source_id", "start", "end", "source_start", "source_end", "runs", "own", "source").mapInArrow(
        compare, "doc_id long, start long, end long, source_id long, source_start long, source_end long, same long")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``; the source keeps its own.

    All columns stay, ``n_chars`` is counted anew where there is one. A document of which no word is left
    is dropped.
    """
    spans = passages.groupBy(F.col("doc_id").alias("__of")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("__spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            raw = np.frombuffer(text.encode(), np.uint8)
            solid = (raw != 32) & ((raw < 9) | (raw > 13))
            begins = np.append(np.flatnonzero(solid & np.append(True, ~solid[:-1])), len(raw))
            keep = np.ones(len(raw), bool)
            for span in spans:
                keep[begins[span["start"]]: begins[span["end"]]] = False
            out.append(raw[keep].tobytes().decode())
        return pa.array(out, pa.string())

    joined = documents.join(spans, documents["doc_id"] == spans["__of"], "left")
    repeated = F.col("__spans").isNotNull() & F.col("text").isNotNull()
    cleaned = joined.withColumn("text", F.when(repeated, cut(F.when(repeated, F.col("text")).otherwise(""), F.coalesce("__spans", F.array()))).otherwise(F.col("text")))
    cleaned = cleaned.where(F.col("__spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(repeated, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*documents.columns)
