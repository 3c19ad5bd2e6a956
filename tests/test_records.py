"""Per-article reply choice, records and enforcement analytics, checked against
brute-force Python over the whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import os
import unicodedata

import pytest

from benefitlens.functions import json_fields as J
from benefitlens.operators import extraction as XO
from benefitlens.plans import extraction as X
from tests import reply_rules as R
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    base = os.path.join(data_root(), request.param)
    arts = spark.read.parquet(f"{base}/enforcement_articles.parquet").collect()
    reps = {r.reply_id: r for r in spark.read.parquet(f"{base}/extraction_replies.parquet")
            .collect()}
    status = {k: R.status(r.reply_text) for k, r in reps.items()}
    by_article = collections.defaultdict(list)
    for k, r in reps.items():
        by_article[r.article_id].append(r)

    def choose(rs):
        return max(rs, key=lambda r: (status[r.reply_id] == "ok", r.requested_at, r.reply_id))

    chosen = {a: choose(rs) for a, rs in by_article.items()}
    art_ids = {a.article_id for a in arts}
    records = {}
    for a in arts:
        c = chosen.get(a.article_id)
        rec = {"article": a, "reply_id": c.reply_id if c else None}
        if c is None:
            rec["error"] = "no_reply"
        elif status[c.reply_id] != "ok":
            rec["error"] = status[c.reply_id]
        else:
            rec["error"] = None
            o = R.strict_object(R.span(c.reply_text))
            for f in J.TEXT_FIELDS:
                rec[f] = R.text_value(o.get(f), f in o)
            for f in J.AMOUNT_FIELDS:
                rec[f] = R.amount_value(o.get(f))
            for f in J.DATE_FIELDS:
                rec[f] = R.date_value(o.get(f))
            for f in J.LIST_FIELDS:
                rec[f] = R.list_value(o.get(f))
        records[a.article_id] = rec
    return dict(base=base, arts=arts, reps=reps, status=status, by_article=by_article,
                chosen=chosen, art_ids=art_ids, records=records)


def _ok(world):
    return [r for r in world["records"].values() if r["error"] is None]


def test_latest_reply_and_pending(spark, world):
    got = {r.article_id: (r.reply_id, r.status, r.attempts)
           for r in X.latest_reply_per_article(spark, world["base"]).collect()}
    want = {a: (c.reply_id, world["status"][c.reply_id], len(world["by_article"][a]))
            for a, c in world["chosen"].items()}
    assert got == want
    pend = {r.article_id: (r.attempts, r.last_status)
            for r in X.pending_articles(spark, world["base"]).collect()}
    want_p = {}
    for a in world["art_ids"]:
        rs = world["by_article"].get(a, [])
        if any(world["status"][r.reply_id] == "ok" for r in rs):
            continue
        last = max(rs, key=lambda r: (r.requested_at, r.reply_id)) if rs else None
        want_p[a] = (len(rs), world["status"][last.reply_id] if last else None)
    assert pend == want_p
    prev = [r.article_id for r in X.preview_articles(spark, world["base"], n=3).collect()]
    assert sorted(prev) == sorted(want_p)[:3]


def test_records_and_quarantine(spark, world):
    got = {r.article_id: r for r in X.extraction_records_frame(spark, world["base"]).collect()}
    assert set(got) == world["art_ids"]
    for a, want in world["records"].items():
        g = got[a]
        assert g.reply_id == want["reply_id"] and g.error == want["error"], a
        assert g.title == want["article"].title and g.page_url == want["article"].page_url
        if want["error"] is None:
            for f in (*J.TEXT_FIELDS, *J.DATE_FIELDS, *J.LIST_FIELDS):
                assert g[f] == want[f], (a, f)
            for f in J.AMOUNT_FIELDS:
                assert (g[f] is None) == (want[f] is None), (a, f)
    q = {r.article_id: (r.status, r.reply_text)
         for r in X.extraction_failures_quarantine(spark, world["base"]).collect()}
    want_q = {a: (world["status"][c.reply_id], c.reply_text) for a, c in world["chosen"].items()
              if a in world["art_ids"] and world["status"][c.reply_id] != "ok"}
    assert q == want_q


def _parts(name):
    out = []
    for p in unicodedata.normalize("NFC", name).split("; "):
        p = p.strip().lower()
        if p:
            out.append(p)
    return out


def test_record_analytics(spark, world):
    ok = _ok(world)
    b = world["base"]
    cs = collections.Counter(r["case_status"] for r in ok)
    got = {r.case_status: r.records for r in X.case_status_counts(spark, b).collect()}
    assert got == dict(cs)

    vt = collections.defaultdict(lambda: [set(), 0])
    for r in ok:
        for x in r["violation_types"] or []:
            if x is None:
                continue
            k = x.strip().lower()
            if k:
                vt[k][0].add(r["article"].article_id)
                vt[k][1] += 1
    got = {r.violation_type: (r.articles, r.mentions)
           for r in X.violation_type_counts(spark, b).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in vt.items()}
    top = [(r.rank, r.violation_type, r.articles_est)
           for r in X.violation_type_heavy_hitters_approx(spark, b).collect()]
    want = sorted(((len(v[0]), k) for k, v in vt.items()), key=lambda t: (-t[0], t[1]))[:10]
    assert sorted(top) == [(i + 1, k, n) for i, (n, k) in enumerate(want)]

    subj = collections.defaultdict(lambda: [set(), set(), []])
    names = set()
    for r in ok:
        if r["subject_name"] is None:
            continue
        for p in _parts(r["subject_name"]):
            names.add(p)
            subj[p][0].add(r["article"].page_url)
            subj[p][1].add(r["article"].article_id)
            if r["resolution_date"]:
                subj[p][2].append(r["resolution_date"])
    got = {r.subject_key: (r.pages, r.records) for r in X.subject_repeat_offenders(spark, b).collect()}
    assert got == {k: (len(v[0]), len(v[1])) for k, v in subj.items() if len(v[0]) >= 2}
    d = X.distinct_subjects_approx(spark, b).first()
    assert d.records == sum(1 for r in ok if r["subject_name"] is not None)
    assert abs(d.subjects - len(names)) <= 0.03 * len(names)

    prog = collections.defaultdict(lambda: [0, None, None])
    for r in ok:
        for p in {x.strip().lower() for x in (r["affected_programs"] or []) if x is not None}:
            if not p:
                continue
            prog[p][0] += 1
    got = {r.program: r.records for r in X.restitution_by_program(spark, b).collect()}
    assert got == {k: v[0] for k, v in prog.items()}

    tot = collections.Counter((r["location_state"], r["resolution_date"].year
                               if r["resolution_date"] else None) for r in ok)
    got = {(r.location_state, r.resolution_year): r.cases
           for r in X.enforcement_totals_by_state_year(spark, b).collect()}
    assert got == dict(tot)

    settled = sorted((r for r in ok if r["settlement_amount"] is not None),
                     key=lambda r: (-r["settlement_amount"], r["article"].article_id))[:20]
    got = [(r.rank, r.article_id) for r in X.top_settlements(spark, b).orderBy("rank").collect()]
    assert got == [(i + 1, r["article"].article_id) for i, r in enumerate(settled)]


def test_article_tables(spark, world):
    b = world["base"]
    arts = world["arts"]
    docs = {r.article_id: r.document for r in X.article_documents(spark, b).collect()}
    for a in arts:
        assert docs[a.article_id] == (f"article_id: {a.article_id}\n\n{a.title or ''}\n"
                                      f"{a.content or ''}\n")
    prompts = X.extraction_prompts(spark, b, system_prompt="S", user_template="<{document}>")
    for r in prompts.collect():
        assert r.system_prompt == "S" and r.user_prompt == f"<{docs[r.article_id]}>"
    stats = {r.article_id: r for r in X.article_text_stats(spark, b).collect()}
    for a in arts:
        s, c = stats[a.article_id], a.content
        if c is None:
            assert (s.chars, s.words, s.lines) == (None, None, None)
        else:
            assert s.chars == len(c) and s.words == len(c.split())
            assert s.lines == (c.count("\n") + 1 if c else 0)
    groups = collections.defaultdict(list)
    for a in arts:
        groups[a.page_url].append(a)
    got = {r.page_url: (tuple(r.article_ids), r.kept_article_id, r.same_content)
           for r in X.article_url_duplicates(spark, b).collect()}
    want = {u: (tuple(sorted(x.article_id for x in g)), min(x.article_id for x in g),
                len({x.content for x in g}) == 1) for u, g in groups.items() if len(g) > 1}
    assert got == want
    trend = collections.defaultdict(lambda: [0, set()])
    for a in arts:
        m = a.published_on.replace(day=1) if a.published_on else None
        trend[(m, a.agency)][0] += 1
        trend[(m, a.agency)][1].add(a.page_url)
    got = {(r.month, r.agency): (r.articles, r.pages)
           for r in X.enforcement_monthly_trend(spark, b).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in trend.items()}


def test_reply_tables(spark, world):
    b = world["base"]
    spans = {r.reply_id: r.span for r in X.reply_json_span(spark, b).collect()}
    assert spans == {k: R.span(r.reply_text) for k, r in world["reps"].items()}
    calls = collections.defaultdict(collections.Counter)
    for k, r in world["reps"].items():
        day = r.requested_at.astimezone(dt.timezone.utc).date() if r.requested_at.tzinfo \
            else r.requested_at.date()
        c = calls[(r.model, day)]
        c["calls"] += 1
        c[world["status"][k]] += 1
        c["truncated"] += r.stop_reason == "max_tokens"
    got = {(r.model, r.day): (r.calls, r.ok, r.call_failed, r.no_json, r.bad_json, r.truncated)
           for r in X.model_call_attempts(spark, b).collect()}
    assert got == {k: (c["calls"], c["ok"], c["call_failed"], c["no_json"], c["bad_json"],
                       c["truncated"]) for k, c in calls.items()}
    allowed = {"subject_type": {"Individual", "Organization"},
               "case_status": {"Settlement", "Criminal Charges", "Guilty Plea", "Sentencing",
                               "Indictment", "Arrest"}}
    want = set()
    for k, r in world["reps"].items():
        if world["status"][k] != "ok":
            continue
        o = R.strict_object(R.span(r.reply_text))
        for f, vals in allowed.items():
            v = R.text_value(o.get(f), f in o)
            if v is not None and v not in vals:
                want.add((k, f, v))
    got = {(r.reply_id, r.field, r.value) for r in X.extraction_enum_violations(spark, b).collect()}
    assert got == want


def test_combined_job_matches_separate_frames(spark, world):
    b = world["base"]
    stored, q = X.records_and_quarantine(spark, b)
    frame = X.extraction_records_frame(spark, b)
    assert stored.exceptAll(frame).count() == 0 and frame.exceptAll(stored).count() == 0
    want = XO.failures(spark.read.parquet(f"{b}/enforcement_articles.parquet"),
                       spark.read.parquet(f"{b}/extraction_replies.parquet"))
    assert sorted(map(tuple, q.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
