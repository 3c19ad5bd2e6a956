"""Ranked search against a plain version of its score; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from benefitlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10) -> set[tuple]:
    counted = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + (75 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in
                  enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcDEÉß9", k=rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "-", "\x00"]) for w in rng.choices(words, k=n))
    docs = [None, "", "...", "É é", text(30_000)] + [text(rng.randint(1, 90)) for _ in range(400)]
    docs += docs[10:30] * 2  # Equal scores.
    items = [text(rng.randint(1, 20)) for _ in range(25)] + [None, "", "unseen", docs[12], "é é é É"]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("postings, few", [(1_000_000, 1_000_000), (3000, 10)])
def test_search_matches_plain_scores(spark, texts, monkeypatch, postings, few):
    monkeypatch.setattr(lexical_search, "CHUNK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "FEW_TERMS", few)
    docs, items = texts
    named = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "doc_id long, text string, n int, terms string")
    found = lexical_search.search(named, spark.createDataFrame(items, "item_id int, text string"))
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items)


def test_strata_that_cannot_reach_the_results_are_not_visited():
    import numpy as np
    import pyarrow as pa

    n = 5000
    held = pa.table({"doc_id": np.arange(n), "m": 25 + np.arange(n) // 5,
                     "terms": [[7]] * n, "counts": pa.array([[1]] * n, pa.list_(pa.int32()))})
    strata = lexical_search.Strata(held)
    looked = []
    strata.ids = type("Seen", (), {"__getitem__": lambda _, at: looked.extend(at) or np.arange(n)[at]})()
    ids, scores = strata.best(np.array([7]), np.array([3]), 10)
    assert ids.tolist() == list(range(10)) and scores[0] == 3 * (10**9 // (1000 + 8 * 25))
    assert len(looked) < 100


def test_search_in_nothing(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs.limit(0), items.limit(0)).count() == 0
