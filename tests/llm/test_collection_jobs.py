"""Line removal, source audit and ranked search against brute-force versions, on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import lines, ranked_search, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, word int, keep string, term string"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WORDS = ["Über", "über", "the", "The", "of", "a1b2", "x", "größer", "internationalisation", "0815", "日本語の長い文字列です",
         "z" * 40, "Z" * 40, "eightlet", "sixteenletterwor", "sixteenletterworD", "q" * 17]


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, i, "k", None) for i, row in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    stock = [" ".join(rng.choices(WORDS, k=rng.randint(1, 6))) for _ in range(40)]
    found = []
    for i in range(150):
        text = "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(stock) + rng.choice(["", "\r"]) for _ in range(rng.choice([1, 3, 9, 200])))
        found.append((i * 3 % 150, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ö", None])))
    same = "a line that is everywhere"
    found += [(200 + i, same, "en", "a") for i in range(80)]
    return found + [(300, None, None, None), (301, "", "xx", "only"), (302, "\n\n", "en", ""), (303, "\n".join([same] * 500 + ["end"]), "en", "b")]


def test_repeated_lines_stay_in_the_first_document_only(spark, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    first = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    expected = {}
    for doc_id, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or first[key(x)] == doc_id]
        expected[doc_id] = ("\n".join(kept), len(every), len(every) - len(kept))
    docs = documents(spark, rows)
    found = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs))
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == expected


def test_line_removal_takes_odd_tables(spark):
    assert lines.keep_bitmaps(documents(spark, [])).count() == 0
    docs = documents(spark, [(None, "the very same line", None, None), (2, "The very same line\nnew", None, None),
                             (2, "The very same line\nnew", None, None), (1, "x\nthe very same LINE", None, None)])
    found = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs)).select("doc_id", "text", "n_dropped").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, "the very same line", 0), (2, "new", 1), (2, "new", 1), (1, "x\nthe very same LINE", 0)]))


def test_line_removal_runs_without_python_workers(spark, rows):
    docs = documents(spark, rows)
    plan = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def divergence(rows, min_docs, top):
    held, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [x.translate(LOWER) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        held[lang].update(set(found))
        used[lang, source].update(found)
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(count):
            whole = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // whole for t in kept}

        all_of = shares(sum((used[lang, s] for s in sources), Counter()))
        share = {s: shares(used[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((all_of[t] - share[s][t], t) for t in kept if used[lang, s][t] and share[s][t] > all_of[t])
            yield from ((lang, s, "pair", item, -value, i) for i, (value, item) in enumerate(pairs, 1))
            yield from ((lang, s, "term", item, -value, i) for i, (value, item) in enumerate(terms[:top], 1))


@pytest.mark.parametrize("top", [50, 2])
def test_source_divergence_equals_brute_force(spark, rows, top):
    found = source_audit.source_divergence(documents(spark, rows), min_docs=3, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(divergence(rows, 3, top))
    assert source_audit.source_divergence(documents(spark, [])).count() == 0


def test_shares_are_exact_beyond_64_bits():

    counts, total = np.array([0, 7, 10**14 + 3, 3 * 10**14]), 4 * 10**14 + 10
    assert source_audit.shares(counts, np.array([total]), 11).tolist() == [1 + 10**9 * (c + 5) // (total + 55) for c in counts.tolist()]


def ranking(rows, items, top):
    docs = [(doc_id, [x.translate(LOWER) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for doc_id, text, *_ in rows if doc_id is not None]
    n_docs, n_terms = sum(1 for _, t in docs if t), sum(len(t) for _, t in docs)
    holding = Counter(t for _, terms in docs for t in set(terms))
    for item_id, text in items:
        asked = Counter(x.translate(LOWER) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        scores = []
        for doc_id, terms in docs:
            norm, count = 25 + 75 * len(terms) * n_docs // n_terms, Counter(terms)
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * norm))
                        for t, k in asked.items() if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top], 1))


def test_ranked_search_equals_brute_force(spark, rows, monkeypatch):
    rows = [*rows, (None, "the of x", None, None), (42, "x the", None, None)]
    items = [(1, "The 0815 of, of. " + "z" * 40), (2, "line EVERYWHERE"), (3, None), (4, "nothingknown"), (5, "größer x x a1b2"), (5, "x")]
    table = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, score int")
    expected = sorted(ranking(rows, items, 10))
    assert sorted(map(tuple, ranked_search.ranked_search(documents(spark, rows), table).collect())) == expected
    monkeypatch.setattr(ranked_search, "_BLOCK_BYTES", 40)
    monkeypatch.setattr(ranked_search, "_CLASSES", 7)
    assert sorted(map(tuple, ranked_search.ranked_search(documents(spark, rows), table).collect())) == expected


def test_ranked_search_takes_empty_tables(spark):
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search.ranked_search(documents(spark, []), items).count() == 0
    assert ranked_search.ranked_search(documents(spark, [(1, "a word", None, None)]), items.limit(0)).count() == 0
    ranked = ranked_search.ranked_search(documents(spark, [(7, "a word", None, None), (8, "b", None, None)]), items)
    assert ranked.select("doc_id", F.col("rank")).collect() == [(7, 1)]
