"""Grounding of records in their articles, and linked cases, against plain versions of the rules."""

from __future__ import annotations

import os
import re
import unicodedata

import pytest

from benefitlens.functions import unicode
from benefitlens.functions.states import REGION_NAMES
from benefitlens.operators import cases, grounding
from benefitlens.plans import extraction
from tests.conftest import data_root

RECORD = ("article_id long, page_url string, title string, content string, subject_name string, "
          "location_state string, violation_start_date date, violation_end_date date, resolution_date date, "
          "case_status string, settlement_amount double, restitution_amount double, error string")


def spelling(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "").lower().replace("’", "'"))


def names(text):
    parts = (p.strip() for p in unicodedata.normalize("NFC", text or "").split("; "))
    return [p for p in parts if p]


def plain_grounding(r):
    subjects = [spelling(p) for p in names(r.subject_name)]
    amounts = []
    for text in (r.title or "", r.content or ""):
        for m in re.finditer(r"\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:\s+(million|billion)\b)?", text, re.I):
            amounts.append(float(m[1].replace(",", "")) * {"m": 1e6, "b": 1e9}.get((m[2] or " ")[0].lower(), 1))
    stated = [None if a is None else any(round(abs(a - x), 6) < 1 for x in amounts)
              for a in (r.settlement_amount, r.restitution_amount)]
    named = all(s in spelling(r.title) or s in spelling(r.content) for s in subjects) if subjects else None
    return r.article_id, named, *stated


def plain_cases(records):
    def state(r):
        text = (r.location_state or "").strip()
        return REGION_NAMES.get(text.upper(), text).lower() or None

    def years(r):
        found = [d.year for d in (r.violation_start_date, r.violation_end_date) if d]
        return range(min(found), max(found) + 1) if found else range(0)

    case = {r.article_id: r.article_id for r in records}
    facts = [(r.article_id, r.page_url, state(r), years(r), {p.lower() for p in names(r.subject_name)})
             for r in records]
    for i, (a, page, place, when, who) in enumerate(facts):
        for b, page2, place2, when2, who2 in facts[:i]:
            overlap = when and when2 and when[0] <= when2[-1] and when2[0] <= when[-1]
            if case[a] != case[b] and (page == page2 or (place and place == place2 and who & who2 and overlap)):
                low, high = sorted((case[a], case[b]))
                case = {k: low if v == high else v for k, v in case.items()}
    found = set()
    for leader in set(case.values()):
        own = [r for r in records if case[r.article_id] == leader]
        dates = [r.resolution_date for r in own if r.resolution_date]
        last = max(own, key=lambda r: (r.resolution_date is not None, str(r.resolution_date), r.article_id))
        most = [max((x for x in (getattr(r, c) for r in own) if x is not None), default=None)
                for c in ("settlement_amount", "restitution_amount")]
        found.add((leader, len(own), min(dates, default=None), max(dates, default=None), last.case_status, *most))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_plain_rules(spark, folder):
    base = os.path.join(data_root(), folder)
    records = [r for r in extraction.extraction_records_frame(spark, base).collect() if r.error is None]
    found = {tuple(r) for r in extraction.extraction_grounding_check(spark, base).collect()}
    assert found == {plain_grounding(r) for r in records}
    assert {tuple(r) for r in extraction.enforcement_cases(spark, base).collect()} == plain_cases(records)


def test_amounts_in_words_and_split_names(spark):
    # Made up for the test: amounts and names as press releases write them.
    texts = {"paid $1.2 million, then $3,000.50.": [1.2e6, 3000.5], "$1,,2 $5 Billions $7 BILLION": [1, 5, 7e9],
             "$ 5 and US$12,345,678 million-dollar": [12345678e6], "$9million $.5 $1.": [9, 1], "none": []}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.a for r in df.select("t", grounding.stated_amounts("t").alias("a")).collect()}
    assert got == texts
    row = lambda i, title, content, who, s: (i, "u", title, content, who, None, None, None, None, None, s, None, None)
    records = spark.createDataFrame([
        row(1, "Dr. O’Neil\n and  CO", "José Ruiz paid $2 million", "dr. o'neil; José Ruiz ; ", 2000000.4),
        row(2, "Anna", "Bell", "Anna Bell", 1.0), row(3, None, None, " ; ", None)], RECORD)
    assert {tuple(r) for r in grounding.grounding(records).collect()} == {
        (1, True, True, None), (2, False, False, None), (3, None, None, None)}


def test_cases_link_through_others(spark):
    import datetime as dt

    # Made-up records: a chain of overlapping years, one page twice, and look-alikes that don't link.
    day = lambda y: dt.date(y, 1, 1) if y else None
    row = lambda i, page, who, state, low, high, end, money=None: (
        i, page, None, None, who, state, day(low), day(high), day(end), f"s{i}", money, None, None)
    rows = [row(9, "a", "Ann; Bo", "tx", 2010, 2012, 2015, 5.0), row(4, "b", "ANN", " Texas ", 2014, 2012, 2016),
            row(7, "c", "bo", "TX", 2013, None, None, 9.0), row(5, "c", None, None, None, None, 2011),
            row(1, "d", "Ann", "TX", 2016, 2017, 2018), row(2, "e", "Ann", "", 2010, 2012, 2018),
            row(3, "f", "Ann", "TX", None, None, 2018)]
    records = spark.createDataFrame(rows, RECORD)
    found = {tuple(r) for r in cases.enforcement_cases(records).collect()}
    assert found == plain_cases(records.collect())
    assert {(r[0], r[1]) for r in found} == {(4, 2), (5, 2), (1, 1), (2, 1), (3, 1)}


def test_long_chain_has_one_leader(spark):
    links = spark.range(300).selectExpr("id * 8 % 301 as a", "(id + 1) * 8 % 301 as b")
    assert {(r.item, r.leader) for r in cases.linked_groups(links).collect()} == {(i, 0) for i in range(301)}


def test_only_texts_that_may_change_are_normalised_in_python(spark, monkeypatch):
    sent = []
    normalise = unicode._nfc
    monkeypatch.setattr(unicode, "_nfc", lambda c: sent.append(c) or normalise(c))
    texts = ["plain", "Jos\u00e9 \u2019", "Jose\u0301", "\u212b", "\u1112\u1161", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", unicode.nfc("t").alias("t"))
    assert [r.t for r in df.sort("i").collect()] == [t and unicodedata.normalize("NFC", t) for t in texts]
    sizes = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(sent[0].alias("t"))
    assert sizes.where("t is not null").count() == 3
