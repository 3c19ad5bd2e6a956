"""Each corpus operator against a plain version of its rule, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from benefitlens.llm import (
    language_id,
    main_text,
    neighbour_graph,
    quality_rules,
    repeated_passages,
    sequence_packing,
    source_mixing,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(60)
    texts = [None, "", " \n\t", "one", "One  two", "one two", text(3000), base, base, base.upper()]
    for _ in range(25):
        changed = base.split()
        for _ in range(rng.randint(0, 6)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [f"{text(40)}\n{passage}\n{text(30)}\n{passage if i % 3 else ''}" for i in range(12)]
    return texts + [text(rng.randint(1, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", float(i)) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double").cache()


def test_repeated_passages_match_all_windows(docs):
    data = {i: (t or "").encode() for i, t in enumerate(_texts())}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        runs = int(np.sum(gone[1:] & ~gone[:-1]) + gone[0])
        want[i] = (len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in
           repeated_passages.without_repeats(docs).collect()}
    assert got == want


def _words(rng: random.Random, n: int) -> list[str]:
    """Made-up words, hardly ever the same one twice."""
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def test_quality_counts(docs):
    for r in quality_rules.quality_ledger(docs).collect():
        text = _texts()[r.doc_id] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1
                 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_mix_meets_its_targets_and_repeats_itself(docs):
    first = source_mixing.copies_to_take(docs).drop("text").collect()
    assert sorted(first) == sorted(source_mixing.copies_to_take(docs).drop("text").collect())
    assert len(first) == len(_texts()) and max(r.copies for r in first) <= 3
    assert source_mixing.source_targets([10, 100, 100]) == [30.0, 120.0, 60.0]
    assert source_mixing.mixed_documents(docs).count() == sum(r.copies for r in first)


def test_best_fit_fills_without_gaps():
    lengths = random.Random(5).choices(range(1, 2049), k=3000)
    ends: dict[int, int] = {}
    for length, (sequence, offset) in zip(lengths, sequence_packing.best_fit(
            lengths, most_open=50), strict=True):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
    assert sequence_packing.cut(5000) == [(0, 904), (904, 2048), (2952, 2048)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_cover_every_token(docs):
    got = sequence_packing.pack(docs).collect()
    for i, text in enumerate(_texts()):
        pieces = sorted((r.start, r.length) for r in got if r.doc_id == i)
        assert sum(n for _, n in pieces) == 1 + len(
            sequence_packing.token_ids(text or "", os.environ["TOKENIZER_DIR"]))


def test_toxicity_and_language_tell_held_out_texts_apart():
    rng = random.Random(7)
    kinds = {"x": "the and ing tion".split(), "y": "der ung schön keit".split()}
    make = lambda k: "".join(rng.choice(kinds[k]) + " " * (rng.random() < .5) for _ in range(60))
    model = language_id.fit({k: [make(k) for _ in range(20)] for k in kinds})
    names, score = model.predict(pa.array([make("x"), make("y"), None, "12 !?"]))
    assert names == ["x", "y", "und", "und"] and (score >= 0).all() and (score <= 1).all()
    assert language_id.fit({}).predict(pa.array(["a"]))[0] == ["und"]

    bad = lambda: make("x") + " zzfoul " + make("x")
    model = toxicity.fit([f() for f in [bad, lambda: make("x")] * 80], [1, 0] * 80, 0.5)
    scores = model.scores(pa.array([bad(), make("x"), "", None]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_main_text_leaves_page_furniture_out():
    page = ("<head><title>t</title></head><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1>"
            "<p>First\n <b>line</b><br>goes on<div class='comments'>me too</div><p>End</article>"
            "<script>var a='</p>'</script><footer>(c)</footer>")
    assert main_text.main_text(page) == "A & B\nFirst line goes on\nEnd"
    plain = f"<div><a href=x>Home</a></div><p>{'word ' * 30}</p><p>short</p><div><a href=y>Next</a></div>"
    assert main_text.main_text(plain).splitlines()[0] == ("word " * 30).strip()
    assert main_text.main_text(None) == main_text.main_text("<p") == ""


def test_main_text_of_pages_without_optional_end_tags():
    text = ("word " * 30).strip()
    for page, want in (
            (f"<html><head><title>t</title><meta charset=utf-8><body><p>{text}", text),
            (f"<head><title>t</title>{text}<p>more", f"{text}\nmore"),
            (f"<ul><li class=share>Share<ul><li>x</li><li>y</ul><li>{text}</ul>", text),
            (f"<ul><li class=share>Share</ul><p>{text}", text),
            (f"<div><p class=notice>Notice<p>{text}</div>", text),
            (f"<div><p class=notice>Notice</div>{text}", text)):
        assert main_text.main_text(page) == want


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbour_graph.nearest(frame, frame.where("vec_id % 20 = 0"), top=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in got if r.query_id == query})
    assert len(got) == 200 and hits >= 180
