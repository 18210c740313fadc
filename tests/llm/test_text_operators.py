"""Text operators against brute force, exact round trips and held-out rows, on small made-up tables."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelscope.llm import bpe, grammar, packing, passages, secrets, set_join, top_matches, toxicity, url_rules, winnowing
from reelscope.llm.components import connected_components
from reelscope.llm.tokens import Encoder, tokenizer_file

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu", "ré", "sö") for b in ("", "n", "ra", "st", "ll")]
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "a  b   c\n\n d<|endoftext|>  x", "it's we'll\u2003x\u3000 y\u00a0 z é, 12,3 \x85",
             "aaaaaaaaaaaaa !!!!!!!!!!!", "日本語 текст 🙂🙂", "café !!\n\n\n", "x\x01y \x00", "a\tb\x0bc\x0cd\re"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def table(spark, texts, **columns):
    """Documents with ids 0, 1, ..., and columns whose names operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, node long")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [*ODD_TEXTS, *(prose(rng, rng.choice([1, 5, 40, 300])) for _ in range(60)), prose(rng, 20_000), "a", "a"]


@pytest.fixture(scope="module")
def expected_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_encoders_agree_with_the_library(texts, expected_ids):
    column = pa.array(texts, pa.string())
    ids, at = Encoder(tokenizer_file()).encode(column)
    assert {i: ids[at[i]: at[i + 1]].tolist() for i in range(len(texts))} == expected_ids
    assert {i: x.tolist() for i, x in enumerate(bpe.PairIndexEncoder(tokenizer_file()).encode(column))} == expected_ids


def test_byte_pairs_round_trip(spark, texts, expected_ids):
    rows = bpe.decode_documents(bpe.encode_documents(table(spark, texts))).collect()
    assert {r["doc_id"]: as_ids(r["ids"]) for r in rows} == expected_ids
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode_documents(table(spark, [])).count() == 0


def test_token_file_round_trip(spark, texts, expected_ids, tmp_path):
    path = str(tmp_path / "tokens")
    grammar.write_token_file(table(spark, texts), path, partitions=3)
    start, everything = 0, []
    for row in grammar.read_token_file(spark, path).orderBy("doc_id").collect():
        assert (row["start"], as_ids(row["ids"])) == (start, [*expected_ids[row["doc_id"]], 2])
        start += len(expected_ids[row["doc_id"]]) + 1
        everything += as_ids(row["ids"])
    for a, b in ((0, 1), (17, 20_000), (start - 3, start), (5, 5)):
        pieces = grammar.read_ids(spark, path, a, b).orderBy("start").collect()
        assert [x for p in pieces for x in as_ids(p["ids"])] == everything[a:b]
    grammar.write_token_file(table(spark, []), path + "-empty")
    assert grammar.read_token_file(spark, path + "-empty").count() == 0
    assert start == sum(len(x) + 1 for x in expected_ids.values())


def test_grammar_reads_any_range():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.choice([7, 8, 9], 3000), np.full(500, 7), np.tile([1, 2, 3, 4], 400)]).astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[[99, 3100, len(ids) - 1]] = True
    symbols, marks, rules = grammar.compress(ids, last, 100, 20)
    found = grammar.Grammar(100, rules)
    assert len(rules) and len(symbols) < len(ids) / 2 and marks.sum() == 3
    assert (found.expand(symbols) == ids).all()
    for a, b in ((0, 1), (95, 105), (3090, 3300), (len(ids) - 5, len(ids))):
        assert (grammar.read_range(100, rules, grammar.expansion_lengths(100, rules), symbols, a, b) == ids[a:b]).all()


def test_every_frequent_pair_is_replaced():
    # Among so many rare pairs, some share a slot with a frequent one.
    rng = np.random.default_rng(2)
    noise = rng.integers(1000, 50_000, 2_000_000).astype(np.uint32)
    ids = np.concatenate([np.tile(np.arange(200, dtype=np.uint32), 50), noise])
    symbols, _, rules = grammar.compress(ids, np.zeros(len(ids), bool), 60_000)
    assert (grammar.Grammar(60_000, rules).expand(symbols) == ids).all()
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    different = pairs[symbols[:-1] != symbols[1:]]
    assert np.unique(different, return_counts=True)[1].max() < grammar.MIN_COUNT


def peak_memory(work) -> int:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_frequent_pairs_take_little_memory():
    ids = np.random.default_rng(5).zipf(1.3, 1 << 21).clip(max=50_000).astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[999::1000] = True
    assert peak_memory(lambda: grammar.compress(ids, last, 50_001)) < 50 * len(ids)


def test_replacing_pairs_takes_little_memory():
    ids = (np.random.default_rng(5).zipf(1.3, 1_000_000) % 50_000).astype(np.uint32)
    assert peak_memory(lambda: grammar.compress(ids, np.zeros(len(ids), bool), 60_000)) < 70 * len(ids)


def test_encoding_takes_little_memory():
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(f"w{x}" for x in rng.integers(0, 3000, 1000)) for _ in range(500)])
    encoder = Encoder(tokenizer_file())
    n = len(encoder.encode(texts)[0])
    assert peak_memory(lambda: encoder.encode(texts)) < 20 * n


def test_packing_keeps_every_id_once(spark, texts, expected_ids):
    pieces = packing.pack_documents(table(spark, texts).coalesce(1), length=64).orderBy("sequence_id", "offset").collect()
    filled, docs = Counter(), defaultdict(dict)
    for p in pieces:
        assert p["offset"] == filled[p["sequence_id"]] and len(p["ids"]) == 4 * p["length"]
        filled[p["sequence_id"]] += p["length"]
        docs[p["doc_id"]][p["start"]] = as_ids(p["ids"])
        assert p["doc_tokens"] == len(expected_ids[p["doc_id"]]) + 1
    assert {i: [x for _, part in sorted(d.items()) for x in part] for i, d in docs.items()} == {i: [*x, 0] for i, x in expected_ids.items()}
    assert sum(n != 64 for n in filled.values()) <= 1 and max(filled.values()) == 64


def test_tightest_window():
    free = packing.OpenWindows(10)
    for window, room in ((1, 4), (2, 7), (3, 10)):
        free.add(window, room)
    assert [free.tightest(5), free.tightest(5), free.tightest(5), free.tightest(4), free.tightest(1)] == [(2, 7), (3, 10), None, (1, 4), None]


def test_winnowing_selects_rightmost_minimum():
    rng = random.Random(2)
    # Blocks of 16 windows, so that longer texts are put together from several.
    winnower = winnowing.Winnower(5, 8, 16)
    for text in ("", "a", "abcde", "aaaaaaaaaaaaaaaaaaaaaaaa", prose(rng, 60)):
        got = winnower.select(text).tolist()
        grams = [winnower.select(text[i: i + 5])[0][0] for i in range(max(1, len(text) - 4))] if text else []
        windows = [range(i, min(i + 8, len(grams))) for i in range(max(1, len(grams) - 7))] if grams else []
        assert sorted({(min(w, key=lambda i: (grams[i], -i))) for w in windows}) == [p for _, p in got]
        assert all(grams[p] == h for h, p in got)


def test_next_text_follows_the_ids(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 200)
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"t{i}") for i in ids] + [(None, "x")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["next_text"]) for r in winnowing.with_next_text(rows.repartition(5)).collect()}
    ids.sort()
    text = {i: "" if i % 7 == 0 else f"t{i}" for i in ids}
    assert got == {a: (text[a], text[b]) for a, b in zip(ids, ids[1:] + ids[:1])}
    assert winnowing.with_next_text(rows.limit(0)).count() == 0
    assert [tuple(r) for r in winnowing.with_next_text(rows.where("doc_id is null").select(F.lit(4).alias("doc_id"), "text")).collect()] == [(4, "x", "x")]


def test_edits_are_fingerprinted_and_compared(spark, texts):
    rng = random.Random(9)
    everything = [t or "" for t in texts] + [prose(rng, 30), "é" * 90_000 + prose(rng, 9_000)]
    winnower = winnowing.Winnower()

    def hashes(text):
        return {h for h, _ in winnower.select(text).tolist()}

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    found = {r["doc_id"]: r for r in winnowing.fingerprint_edits(table(spark, everything).repartition(3)).collect()}
    assert len(found) == len(everything)
    for i, text in enumerate(everything):
        following, half = everything[(i + 1) % len(everything)], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert winnowing.entries_of(row["fingerprint"]).tolist() == winnower.select(text).tolist()
        assert winnowing.entries_of(row["edited_fingerprint"]).tolist() == winnower.select(edited).tolist()
        assert row["near_edited"] == pytest.approx(alike(hashes(text), hashes(edited)))
        assert row["near_next"] == pytest.approx(alike(hashes(text), hashes(following)))
        if len(text) >= 120:
            assert row["near_edited"] > 0
    assert winnowing.fingerprint_edits(table(spark, [])).count() == 0


def test_secrets_below_encodings(spark):
    # All credentials here are made up for the test.
    secret = 'password = "hunter2hunter2"'
    wrapped = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(f"see {base64.b64encode(secret.encode()).decode()} there".encode()).decode()
    escaped = secret.replace("o", "%6F").replace("d", "\\u0064")
    for text, layers in ((f"é {secret} x", {""}), (f"a {wrapped} b", {"/base64/compressed"}), (f"a {twice} b", {"/base64/base64"}),
                         (f"ö {escaped} b", {"/url/unicode", "/unicode/url"})):
        found = [s for s in secrets.find_secrets(text) if s["kind"] == "assign"]
        assert len(found) == 1 and found[0]["layer"] in layers, (text, found)
        inner = text[found[0]["start"]: found[0]["end"]]
        assert inner in (secret[:-1], wrapped, twice, escaped[:-1])
    assert secrets.find_secrets("token:secret: abcdefghijk") == []
    assert [s["kind"] for s in secrets.find_secrets("AKIA" + "A" * 12 + " AKIAABC " + "0f" * 16)] == ["access", "hex"]
    bomb = base64.b64encode(zlib.compress(b"xy " * 30_000)).decode()
    rows = table(spark, [None, "", secret, f"{secret} {secret}", "plain", bomb])
    assert [len(r["spans"]) for r in secrets.scan_documents(rows).orderBy("doc_id").collect()] == [0, 0, 1, 2, 0, 0]
    redacted = [r[0] for r in rows.orderBy("doc_id").select(secrets.redacted(F.col("text"))).collect()]
    assert redacted == [None, "", '[secret]"', '[secret]" [secret]"', "plain", bomb]


def test_every_copy_of_an_encoded_secret_is_found(spark):
    # The credential is made up for the test.
    once = base64.b64encode(b"password = hunter2hunter2").decode()
    twice = base64.b64encode(f"see {once} there".encode()).decode()
    text = f"a {once} b {twice} c {once} d"
    assert [text[s["start"]: s["end"]] for s in secrets.find_secrets(text)] == [once, twice, once]
    assert table(spark, [text]).select(secrets.redacted(F.col("text"))).first()[0] == "a [secret] b [secret] c [secret] d"


@pytest.mark.parametrize("odd", ["\u00a0".encode(), b"\xef\xbb\xbf", "\u200b".encode(), b"\x00", b"\x1b", "é".encode("latin-1")])
def test_encoded_secrets_beside_unusual_characters(odd):
    # The credential is made up for the test.
    data = odd + b" password = hunter2hunter2"
    for layer in (data, gzip.compress(data)):
        run = base64.b64encode(layer).decode()
        assert [(s["start"], s["end"]) for s in secrets.find_secrets(f"a {run} b")] == [(2, 2 + len(run))]


def test_encoded_secrets_joined_to_other_text():
    # The credential is made up for the test.
    data = b"-- settings --\n" + b"password = hunter2hunter2" + bytes(range(256)) * 2
    for layer in (data, gzip.compress(data), bz2.compress(data), lzma.compress(data), zlib.compress(data), gzip.compress(gzip.compress(data))):
        run = base64.b64encode(layer).decode()
        wrapped = "\n".join(run[i: i + 76] for i in range(0, len(run), 76))
        for before in ("", "v1/", "data/", "x/", "a_"):
            for body in (run, wrapped, wrapped.replace("\n", "\r\n  ")):
                found = [s for s in secrets.find_secrets(f"é {before}{body}\nplain words") if s["kind"] == "assign"]
                assert [(s["start"], s["end"]) for s in found] == [(2, 2 + len(before + body))], (before, body, found)


def test_compressed_bombs_take_little_memory():
    # The credential is made up for the test.
    data = b"xy " * 7_000_000 + b"password = hunter2hunter2"
    text = base64.b64encode(zlib.compress(data, 9)).decode()
    tracemalloc.start()
    found = secrets.find_secrets(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("assign", 0, len(text))] and peak < 50_000_000


def near_copies(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", " \n", "Ba ke", "ba KE", "ba ke lo", "x"]
    for n in (4, 6, 7, 9, 14, 18, 25, 60, 200):
        base = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(n)] = rng.choice(WORDS)
            texts.append(" ".join(words[: n - rng.randrange(2)]))
    return texts


@pytest.mark.parametrize(("size", "part"), [(4, 85), (5, 80), (1, 60)])
def test_jaccard_groups(spark, size, part):
    texts = near_copies(random.Random(size))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= part * len(a | b):
                links[i] += 1
                links[j] += 1
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = set_join.similar_texts(table(spark, texts), size, part, block=500).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), group[i], links[i]) for i, s in enumerate(sets)]


def test_sets_near_the_last_size_class_have_keys():
    threshold = set_join.Threshold(80, 100)
    tops = threshold.classes(500)
    elements = np.unique(set_join.mix(np.arange(tops[-1] * 5 // 4, dtype=np.uint64)))
    small, large = (set_join.set_keys(x, threshold, list(tops)) for x in (elements[: tops[-1]], elements))
    assert any(np.isin(small[level], large[level]).any() for level in small.keys() & large.keys())


def test_jaccard_of_an_empty_table(spark):
    assert set_join.similar_texts(table(spark, [])).count() == 0


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (None, 3)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    group = {x: x for e in edges if None not in e for x in e}
    for a, b in [e for e in edges if None not in e] * 1:
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == group and got.count() == len(group)


def test_passages_with_small_changes(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    shared = [rng.choice(words) for _ in range(70)]
    changed = [*shared[:30], "new", *shared[31:]]

    def around(passage):
        return " ".join([rng.choice(words) for _ in range(40)] + passage + [rng.choice(words) for _ in range(40)])

    texts = [None, "", around([]), around(shared), around(shared), around(changed), around(shared[:30]), " ".join(shared), around([])]
    rows = table(spark, texts)
    found = passages.repeated_passages(rows)
    got = {r["doc_id"]: r for r in found.collect()}
    assert sorted(got) == [4, 5, 7] and {r["source_id"] for r in got.values()} == {3}
    for i, r in got.items():
        begin = 0 if i == 7 else 40
        assert r["start"] <= begin and r["end"] >= begin + 70 and r["end"] - r["start"] <= 74
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(rows, found).collect()}
    assert sorted(left) == [0, 1, 2, 3, 4, 5, 6, 8] and left[3] == texts[3] and left[0] is None
    assert 74 <= len(left[4].split()) <= 80
    assert passages.repeated_passages(table(spark, [])).count() == 0


def test_exact_passages_beside_a_rewritten_one(spark):
    first = [f"w{i}" for i in range(350)]
    second = [f"new{i}" if 100 <= i < 250 and i % 2 else w for i, w in enumerate(first)]
    found = passages.repeated_passages(table(spark, [" ".join(first), " ".join(second)])).orderBy("start").collect()
    assert [(r["start"], r["end"], r["source_start"], r["same"]) for r in found] == [(0, 101, 0, 101), (250, 350, 250, 100)]


@pytest.mark.parametrize("every", [5, 8, 10])
def test_passages_with_evenly_spread_changes(spark, every):
    rng = random.Random(every)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(60)] for _ in range(100)]
    changed = [[f"new{i}" if i % every == every // 2 else w for i, w in enumerate(t)] for t in texts]
    found = passages.repeated_passages(table(spark, [" ".join(t) for t in texts + changed])).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} == {(i + 100, i) for i in range(100)}


def test_chains_keep_the_order_of_both_texts():
    runs = np.array([[0, 100, 20], [25, 125, 20], [50, 10, 8], [60, 160, 20]])
    best = passages.chains(runs)[0]
    assert best[:, 0].tolist() == [0, 25, 60]


def test_top_matches(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(80)}
    rows = spark.createDataFrame([*vectors.items(), (90, None), (91, [1, None]), (None, [1])], "id long, vector array<long>")
    got = defaultdict(list)
    for r in top_matches.top_matches(rows.where("id % 10 = 0"), rows, 5, 16, 3).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["id"], r["score"]))
    want = {q: sorted(((i, int(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
            for q in vectors if q % 10 == 0}
    assert got == want
    assert top_matches.top_matches(rows.limit(0), rows).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)

    def text(toxic):
        words = [rng.choice(WORDS) for _ in range(60)]
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words[rng.randrange(60)] = "grumpf" + rng.choice(WORDS)  # an insult made up for the test
        return " ".join(words)

    toxic = [i % 4 == 0 for i in range(600)]
    docs = table(spark, [text(t) for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:400])] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) > 1
    graded = {r["doc_id"]: r for r in toxicity.grade_documents(docs, model).collect()}
    assert sum(graded[i]["toxic"] == toxic[i] for i in range(400, 600)) >= 196
    odd = toxicity.grade_documents(table(spark, ODD_TEXTS), model)
    assert odd.where("severity is null or toxic").count() == 0
    empty = toxicity.fit_severity(docs, labels.limit(0))
    assert toxicity.grade_documents(docs, empty).where("severity != 0").count() == 0


RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"))


def test_url_rules_reach_aliases(spark):
    # Pages and links are made up for the test.
    def link(target):
        return f'<link rel="canonical" href="{target}">'

    pages = [
        (1, "https://a.net/x", ""), (2, "http://a.org/x", link("https://www.a.net/x/")), (3, "http://b.org/", '<meta http-equiv=refresh content="0; url=http://a.org/x">'),
        (4, "http://c.org/", link("//EXAMPLE.net/en/1")), (5, "http://d.net/q", link("http://c.org")), (6, "http://e.org", link("/home")),
        (7, "http://Sub.Example.NET/en/1?x#y", None), (8, None, None), (9, "no address", "x"), (10, "http://a.org/x?utm_source=f#top", None), (11, "x://net", ""),
        (12, "http://a.org/x?page=2", ""), (13, "http://a.org/x.html", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_pages(rows, RULES).collect()}
    assert got == {
        1: ("a.net", "/x", "net/", "block"), 2: ("a.org", "/x", None, "block"), 3: ("b.org", "/", None, "block"), 4: ("c.org", "/", None, "block"),
        5: ("d.net", "/q", "net/", "block"), 6: ("e.org", "", None, "allow"), 7: ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("a.org", "/x", None, "block"), 11: ("net", "", None, "allow"),
        12: ("a.org", "/x", None, "allow"), 13: ("a.org", "/x.html", None, "allow")}
    redirects = spark.createDataFrame([("http://sub.example.net/en/1?x", "http://c.org/")], "source string, target string")
    freed = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(rows, RULES, redirects).collect()}
    assert freed[4] == "allow" and freed[5] == "block" and freed[2] == "block"
