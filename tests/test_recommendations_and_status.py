"""Recommended dictionaries against a plain computation; statuses learnt from text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from benefitlens.operators import recommendations, status_prediction
from benefitlens.operators.recommendations import recommend
from benefitlens.operators.status_prediction import predict_status

PROFILE = "profile_id long, company_type string, core_business string, objective string"


def _plain(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_requests_and_dictionaries_in_several_chunks(spark, monkeypatch):
    """Profiles that differ only in words that no dictionary holds make one request."""
    terms = spark.createDataFrame([(i, w, 1 + i % 3) for i in range(30) for w in ("a", "b", f"w{i % 7}")],
                                  "doc_id long, word string, tf long")
    profiles = spark.createDataFrame([(i, "a", f"w{i % 9}", f"unheard{i}") for i in range(90)], PROFILE)
    whole = recommend(profiles, terms).collect()
    monkeypatch.setattr(recommendations, "REQUESTS", 3)
    monkeypatch.setattr(recommendations, "DICTIONARIES", 8)
    monkeypatch.setattr(recommendations, "AT_ONCE", 2)
    stored, cut = [], recommendations.cut_lineage
    monkeypatch.setattr(recommendations, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    assert sorted(recommend(profiles, terms).collect()) == sorted(whole)
    assert len(whole) == 270
    assert [df.count() for df in stored if "request" in df.columns and "wording" not in df.columns] == [8]


ARTICLE = "article_id long, page_url string, title string, content string"
STATUS = "article_id long, case_status string"


def _predicted(spark, articles, statuses):
    found = predict_status(spark.createDataFrame(articles, ARTICLE), spark.createDataFrame(statuses, STATUS))
    return {r.article_id: r for r in found.collect()}


def test_status_is_learnt_from_other_pages(spark):
    """Made-up articles; one page has a wrong status, one is the only page of its kind."""
    rng = random.Random(9)
    noise = lambda: " ".join(rng.choices("court claims agency later district".split(), k=30))
    kinds = {"Arrest": "arrested", "Settlement": "settles", "Exclusion": "barred"}
    articles, statuses = [], []
    for i in range(90):
        status, word = list(kinds.items())[i % 3]
        articles.append((i, f"p{i}", None if i % 2 else f"{word} today", f"{noise()} {word} {noise()}"))
        statuses.append((i, status))
    articles += [(90, "wrong", "x", f"arrested {noise()}"), (91, "new", "settles", None),
                 (92, "empty", " ", None), (93, "alone", "zebra", "zebra"), (94, "alone", "zebra", "zebra")]
    statuses += [(90, "Exclusion"), (91, " "), (93, "Odd"), (94, "Odd")]
    got = _predicted(spark, articles, statuses)
    assert all(got[i].predicted_status == s and got[i].suspicious is False for i, s in statuses[:90])
    assert (got[90].predicted_status, got[90].suspicious) == ("Arrest", True)
    assert (got[91].predicted_status, got[91].suspicious) == ("Settlement", None)
    assert 92 not in got and got[93].predicted_status != "Odd" and got[94].predicted_status != "Odd"
    assert all(0 <= r.confidence <= 1 for r in got.values())


def test_status_with_and_without_copies_of_a_page(spark, monkeypatch):
    """Made-up articles. Copies without a status change no prediction; texts are stored once, not once a word."""
    stored, cut = [], status_prediction.cut_lineage
    monkeypatch.setattr(status_prediction, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    kinds = [("Arrest", "arrested"), ("Exclusion", "barred")]
    articles = [(i, f"p{i}", "today", f"{kinds[i % 2][1]} in court {i}") for i in range(60)]
    statuses = [(i, kinds[i % 2][0]) for i in range(60)]
    alone = _predicted(spark, articles, statuses)
    copies = [(100 + i, *articles[i][1:]) for i in range(0, 60, 3)]
    both = _predicted(spark, articles + copies, statuses)
    assert {i: both[i] for i in alone} == alone
    assert all(both[c[0]].predicted_status == alone[c[0] - 100].predicted_status for c in copies)
    assert [df.count() for df in stored] == [60, 80]


def test_nothing_to_learn_from(spark):
    got = _predicted(spark, [(1, "p", "a", "b"), (2, "p", "a", "b")], [(1, "Arrest"), (2, None)])
    assert [(r.predicted_status, r.confidence, r.suspicious) for r in got.values()] == [(None, None, None)] * 2
    assert _predicted(spark, [], []) == {}
