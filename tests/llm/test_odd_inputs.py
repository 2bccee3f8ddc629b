"""Empty tables, clashing columns and rules by brute force, on small rows made up for the tests."""

import itertools
import random
import re
from collections import Counter

import pytest

from reelhouse.llm import class_model, url_rules, vectors


def _judge(url, rules):
    """The longest rule that fits, by comparing every rule."""
    found = re.match(r"^.*?://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fitting = [(h, p, action) for action, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return (best[0] + best[1], best[2]) if best else (None, "allow")


def test_url_rules_by_brute_force(spark):
    rng = random.Random(8)
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "b.a.com", "/x/"), ("block", "net", "/x/"), ("block", "net", "/y/")]
    hosts = [".".join(p) for n in (1, 2, 3) for p in itertools.product(["a", "b", "com", "NET", "net"], repeat=n)]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/x/', '/y/1', '/x/?y', '?/x/', '#/x/', '/x/' * 500])}" for _ in range(600)] + [None, "", "a.com/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "action string, host string, path string")
    got = Counter((r["page_id"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table).collect())
    assert got == Counter((i, *_judge(u, rules)) for i, u in enumerate(urls))
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_no_rows(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert class_model.perplexity(texts).count() == 0
    few = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vectors.nearest(few, few).count() == 0


@pytest.mark.parametrize("own_share", [class_model.OWN_SHARE, 1.0])
def test_perplexity_of_long_texts_beside_clashing_columns(spark, monkeypatch, own_share):
    monkeypatch.setattr(class_model, "OWN_SHARE", own_share)  # 1.0: all words find their class in Spark
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choice(side) for _ in range(30) for side in (["the", "a"], ["cat", "dog"])), False, "w", 1) for i in range(50)]
    texts += [(900, "", False, None, None), (901, None, True, None, None), (902, "the cat " * 20_000, True, None, None)]
    clashing = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean, words string, n_tokens int")
    got = {r["doc_id"]: r for r in class_model.perplexity(clashing).collect()}
    assert len(got) == len(texts) and got[902]["n_tokens"] == 40_001 and got[902]["score"] > got[902]["base_score"]
