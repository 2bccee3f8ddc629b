"""Training-data operators against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelhouse.llm import (
    class_model, decontamination, language, pieces, quality, repeated_bytes, repeated_words, simhash, url_rules, vectors)
from reelhouse.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, row string, score string, cuts string"


def _words(rng, n, first=0):
    return [f"w{rng.randrange(first, first + 4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repetition, and odd texts."""
    rng = random.Random(3)
    base = _words(rng, 400)
    near = base[:200] + ["changed"] + base[201:]
    texts = [base, base, near, _words(rng, 300) + base[100:190], _words(rng, 120), ["again"] * 300, ["again"] * 299 + ["end"]]
    texts = [" ".join(t) for t in texts] + ["", None, "   ", "é" * 900, "x", "x", "Word\nin THREE\tlines\x0b now"]
    out = [(i, t, "r", "s", "c") for i, t in enumerate(texts)]
    return [*out, out[4], (4, "another text under a used id", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(got, want):
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("crowded", [repeated_bytes.CROWDED, 1])
def test_repeated_bytes(documents, nothing, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED", crowded)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + 400] for _, b in texts for i in range(len(b) - 399))
    want = []
    for doc_id, b in texts:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((doc_id, len(b), int(gone.sum()), spans, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = repeated_bytes.remove_repeats(documents).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    _same([(*r[:4], bytes(r[4])) for r in got], want)
    assert repeated_bytes.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("crowded", [repeated_bytes.CROWDED, 1])
def test_later_copies_of_byte_passages(documents, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED", crowded)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    kept_by_id = {}
    for doc_id, b in texts:
        for i in range(len(b) - 149):
            kept_by_id.setdefault(b[i : i + 150], set()).add(doc_id)
    want = []
    for doc_id, b in texts:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 149):
            if min(kept_by_id[b[i : i + 150]]) < doc_id:
                gone[i : i + 150] = True
        want.append((doc_id, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = repeated_bytes.remove_repeats(documents, 150, keep_first=True).select("document.doc_id", "kept").collect()
    _same([(r[0], bytes(r[1])) for r in got], want)


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = np.tile(rng.integers(0, 4, rng.integers(1, 30)), rng.integers(1, 4))
        line = text.tolist()
        order = sorted(range(len(line)), key=lambda i: line[i:])
        assert suffix_array(text).tolist() == order
        shared = [0] + [next((k for k, (a, b) in enumerate(zip(line[i:], line[j:])) if a != b), min(len(line) - i, len(line) - j)) for i, j in zip(order, order[1:])]
        assert common_prefixes(text, np.array(order), 1000).tolist() == shared


def test_repeated_words(documents, nothing, rows):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, words in texts:
        gone = {k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc_id for k in range(i, i + 50)}
        want.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    _same(repeated_words.remove_repeats(documents).collect(), want)
    assert repeated_words.remove_repeats(nothing).count() == 0


def test_near_duplicates(documents, nothing, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))

    prints = [(r[0], fingerprint(r[1])) for r in rows]
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    want = [(i, p, min(j for j, q in prints if q in group[p])) for i, p in prints]
    got = simhash.near_duplicates(documents).collect()
    _same([(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in got], want)
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_contamination(spark, documents, nothing, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    passages = [(rows[0][1] or "").split()[50:70], "an item of five words".split(), ["x"], rows[3][1].split()[:10]]
    items = [(str(i), " ".join(p)) for i, p in enumerate(passages)] + [("9", None), ("8", "!!"), ("0", " ".join(passages[0]))]
    find = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    windows = {}
    for item_id, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item_id)
    want = []
    for r in rows:
        words, hit, ids = find(r[1]), set(), set()
        for window, found in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= found
        want.append((r[0], len(words), len(hit), tuple(sorted(ids))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_contamination(documents, benchmark).collect()
    _same([(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in got], want)
    assert decontamination.find_contamination(nothing, benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.find_contamination(documents, benchmark.limit(0)).collect()} == {0}


def test_pieces_round_trip_and_best_split(documents, rows):
    import os

    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    words = [" hello".encode(), " naïve漢字😀".encode(), " ▁\n".encode(), b"    ", b" " + b"ab" * 300]
    found, starts = model.split_words(words)
    for i, word in enumerate(words):
        assert found[starts[i] : starts[i + 1]].tolist() == model.split_word(word)
    got = pieces.tokenize(documents).collect()
    _same([(r["doc_id"], r["restored"]) for r in got], [(r[0], r[1]) for r in rows])


def test_perplexity_counts_and_gain(spark, nothing):
    rng = random.Random(5)
    sides = (["the", "a"], ["cat", "dog", "bird"], ["runs", "sleeps"])
    texts = [(i, " ".join(rng.choice(sides[k % 3]) for k in range(60)) + f" new{i}", i % 5 == 0) for i in range(200)] + [(900, None, True), (901, "", False)]
    got = {r["doc_id"]: r for r in class_model.perplexity(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    seen = Counter(w for _, t, held in texts if not held for w in [*(t or "").split(), "\n"])
    for doc_id, text, _ in texts:
        words = [*(text or "").split(), "\n"]
        r = got[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), seen.total())
        assert r["base_score"] == pytest.approx(sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words))
    held = [got[i] for i, _, h in texts if h and i < 900]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "th", "er"], "bb": ["que", "é", "oi", "la"], "cc": ["sch", "ü", "ei", "en"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40))
    known = spark.createDataFrame([(i, make(lang := "abc"[i % 3] * 2), lang) for i in range(300)] + [(999, "x", None)], "doc_id long, text string, lang string")
    model = language.train(known)
    new = [(i, make("abc"[i % 3] * 2)) for i in range(60)] + [(100, None), (101, ""), (102, "12 !"), (103, "Щ漢")]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert all(got[i]["lang_pred"] == "abc"[i % 3] * 2 and got[i]["accepted"] for i in range(60))
    assert {got[i]["lang_pred"] for i in (100, 101, 102)} == {"und"} and not got[103]["accepted"]
    assert language.train(known.limit(0)) is None
    assert language.identify(nothing, None).count() == 0


def test_rare_languages_are_learnt_from_large_tables(spark):
    common = [(i, "the other thing", "aa") for i in range(3000)]
    rare = [(5000 + i, f"щука {chr(0x0430 + i) * 3}", f"r{i:02}") for i in range(20)]
    model = language.train(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"), most=100)
    assert model.languages == ["aa", *(lang for _, _, lang in rare)]


def test_quality_on_held_out_texts(spark, documents):
    rng = random.Random(4)
    make = lambda good: " ".join(w if good else w + " ***" for w in _words(rng, 80))
    known = [(i, make(i % 4 > 0), int(i % 4 > 0)) for i in range(400)] + [(999, None, 1), (998, "x", None)]
    model = quality.train(spark.createDataFrame(known, "doc_id long, text string, quality int"))
    new = spark.createDataFrame([(i, make(i % 2)) for i in range(40)], "doc_id long, text string")
    assert all((r["score"] >= 0.3) == bool(r["doc_id"] % 2) for r in quality.score(new, model).collect())
    assert quality.passing(documents, model, 0.0).columns == documents.columns


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1", "http://example.com/en/", "http://example.com/de?x=/en/", "x.net/es/", None, "a://b.net/es/1#f", "a://net", "a://notexample.com/en/", "a://b.net/english"]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "b.net", "/en"), (None, "x", "/")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string")).collect()
    want = ["www.example.com/en/", "example.com/en/", "com/", None, None, "net/es/", None, "com/", "b.net/en"]
    _same([(r["page_id"], r["rule"], r["verdict"]) for r in got], [(i, w, "block" if w in ("example.com/en/", "net/es/", "b.net/en") else "allow") for i, w in enumerate(want)] * 2)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 32))
    values = centres[rng.integers(0, 20, 3000)] + 0.5 * rng.standard_normal((3000, 32))
    values[100:200] = values[100]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5020, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id long, embedding array<double>")
    got = vectors.nearest(table, table.where("vec_id % 20 = 0"), 20).collect()
    found, right = Counter(r["query_id"] for r in got), 0
    for q in range(0, 3000, 20):
        scores = (values * values[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        right += len({r["vec_id"] for r in got if r["query_id"] == q} & set(best))
    assert set(found.values()) == {20} and 5020 not in found
    assert right >= 0.9 * 150 * 20
