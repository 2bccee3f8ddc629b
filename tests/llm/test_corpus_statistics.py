"""Phrase mining, token counts and lexical search against brute-force versions, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import collocations, lexical_search, token_counts

#: Columns that share names with those the operators work with.
SCHEMA = "doc_id long, text string, lang string, key string, a string, n_tokens string, phrase string"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "k", "a", "n", "p") for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(9000)]
    texts = [" ".join(words[i * 30 : i * 30 + 30]) for i in range(300)]
    texts = [t.replace("w7 ", "W7, ").replace("w11 ", "w11\tnew york city ") for t in texts]
    out = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    odd = ["", None, "  ", "\x00 !!\n", "é" * 50, "again " * 3000, texts[0], texts[0] + " <|endoftext|> x"]
    out += [(500 + i, t, "en") for i, t in enumerate(odd)]
    return [*out, out[5], (7, "another text under a used id", None), (None, texts[3], "en")]


def _phrases(rows, least, most):
    counts, words = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").lower()):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    often = {k: a for k, a in counts.items() if a >= least}
    covered = {(lang, p[i : i + n]) for (lang, p), a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
               if 100 * a >= 80 * often[lang, p[i : i + n]]}
    scored = defaultdict(list)
    for (lang, p), a in often.items():
        if len(p) > 1 and (lang, p) not in covered:
            cuts = [(often[lang, p[:k]], often[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            scored[lang].append((-score, -a, " ".join(p), *cuts[k]))
    return [(lang, rank, p, -a, left, right, words[lang], -score) for lang, found in scored.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]


@pytest.mark.parametrize("sample, starts", [(6, 1 << 21), (10**9, 700)])
def test_collocations(spark, rows, monkeypatch, sample, starts):
    """Also where the sample proposes nothing, so that all longer phrases come from the expansion."""
    monkeypatch.setattr(collocations, "SAMPLE", sample)
    monkeypatch.setattr(collocations, "_STARTS", starts)
    got = collocations.collocations(_table(spark, rows), least=12, most=100).collect()
    want = _phrases(rows, 12, 100)
    assert len(want) > 50
    assert Counter(map(tuple, got)) == Counter(want)


def test_counting_and_hashing_hold_no_workers_at_once(spark, rows, monkeypatch):
    plans, hashes = [], collocations._phrase_hashes

    def watched(phrases, *without):
        plans.append(phrases._jdf.queryExecution().executedPlan().toString())
        return hashes(phrases, *without)

    monkeypatch.setattr(collocations, "_phrase_hashes", watched)
    assert collocations.frequent_phrases(_table(spark, rows), 12).count() > 0
    assert plans and not any("InArrow" in plan for plan in plans)


def test_no_texts(spark, rows, scratch_dir):
    nothing, some = _table(spark, []), _table(spark, rows[:3])
    items = some.selectExpr("doc_id as item_id", "text")
    assert collocations.collocations(nothing).count() == 0
    assert token_counts.count_tokens(nothing, _vocabulary("byte_bpe_50k.json"), f"{scratch_dir}/counts").count() == 0
    for documents, asked in ((nothing, items), (some, items.limit(0)), (some, items.selectExpr("item_id", "'!?' as text"))):
        assert lexical_search.search(documents, lexical_search.build_index(documents), asked).count() == 0


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, rows, scratch_dir, name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(_vocabulary(name))
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=_vocabulary(name))
        count = lambda text: len(processor.encode(text))
    cache, half = f"{scratch_dir}/counts", len(rows) // 2
    for part in (rows[:half], rows, rows):  # the last run finds everything in the cache
        got = token_counts.count_tokens(_table(spark, part), _vocabulary(name), cache).collect()
        assert Counter(map(tuple, got)) == Counter((i, len((t or "").encode()), count(t or "")) for i, t, _ in part)
    held = spark.read.parquet(cache)
    assert held.count() == held.select("content").distinct().count() == len({t or "" for _, t, _ in rows})


def test_other_tokenizers_do_not_share_counts(spark, rows, scratch_dir):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        token_counts.add_missing(_table(spark, rows[:20]), _vocabulary(name), scratch_dir + "/counts")
    assert spark.read.parquet(scratch_dir + "/counts").groupBy("tokenizer").count().count() == 2


def test_long_texts_are_counted_in_parts(spark, scratch_dir):
    text = "some words, and <|endoftext|> more  of 12 them\n" * 50_000
    table = _table(spark, [(1, text, "en"), (2, "x" * 3_000_000, "en")])
    got = dict(token_counts.count_tokens(table, _vocabulary("byte_bpe_50k.json"), scratch_dir + "/counts").select("doc_id", "n_tokens").collect())
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    assert len(token_counts._parts(text)) > 1
    assert got == {1: len(tokenizer.encode(text)), 2: len(tokenizer.encode("x" * 3_000_000))}


def _found(rows, items, k):
    terms = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())
    documents = [(i, Counter(terms(text))) for i, text, _ in rows if terms(text)]
    size, words = len(documents), sum(c.total() for _, c in documents)
    df = Counter(t for _, c in documents for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, held in documents:
            factor = 75 + 25 * held.total() * size // words
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * factor))
                        for t in terms(text))
            scored += [(-score, doc_id is None, doc_id)] if score else []
        scored = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored, 1)]
    return out


@pytest.mark.parametrize("item_bytes", [lexical_search.ITEM_BYTES, 300])
def test_lexical_search(spark, rows, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    items = [(str(i), rows[i * 11][1]) for i in range(12)] + [("a", "w1 w1 w2 nobody"), ("b", None), ("c", "again York é"), ("a", "w1 w1 w2 nobody"), (None, "w3")]
    documents = _table(spark, rows)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id string, text string, rank string")
    got = lexical_search.search(documents, lexical_search.build_index(documents), asked, 7).collect()
    assert Counter(map(tuple, got)) == Counter(_found(rows, items, 7))
