"""Learning from whole texts in many scripts, and mixes that meet their targets; texts are made up."""

from __future__ import annotations

import random

import pytest

from benefitlens.llm import language_id, source_mixing

ALPHABETS = {"latin": "abcdefghijklmnop", "greek": "αβγδεζηθικλμνξοπ", "cyrillic": "абвгдежзиклмнопр",
             "armenian": "աբգդեզէըթժիլխծկհ", "georgian": "აბგდევზთიკლმნოპჟ", "hebrew": "אבגדהוזחטיכלמנסע",
             "arabic": "ابتثجحخدذرزسشصضط", "devanagari": "कखगघचछजझटठडढतथदध", "thai": "กขคฆงจฉชซฌญฎฏฐฑฒ",
             "other latin": "abcdefghijklmnop"}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = {name: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(150)]
             for name, letters in ALPHABETS.items()}
    opening = "the same opening words " * 30
    rows = []
    for i in range(600):
        name = rng.choice(list(words))
        rows.append((i, opening + " ".join(rng.choices(words[name], k=700)) if i < 300
                     else " ".join(rng.choices(words[name], k=40)), name))
    return rows


def test_ten_languages_are_told_apart_though_texts_open_alike(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 300"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs.where("doc_id >= 300"), model).collect()}
    assert sum(found[i] == name for i, _, name in texts[300:]) >= 0.97 * len(found)


def test_pieces_reach_both_ends(spark):
    text = "".join(chr(0x4E00 + i) for i in range(5000))
    df = spark.createDataFrame([(text,), ("short",), (None,)], "t string")
    long, short, none = (r[0] for r in df.select(language_id.pieces_of("t", 4, 10)).collect())
    assert [text.index(p) for p in long.split("\n")] == [0, 1663, 3326, 4990]
    assert (short, none) == ("short", None)


def test_small_sources_with_long_documents_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, f"s{i % 3}", "w " * int(rng.paretovariate(1.1) * 8)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = source_mixing.copies_to_take(docs).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in mixed if r.source == source]
        sizes, target = sorted(r["size"] for r in own), own[0].target
        # Neighbours in size stand in for each other, so the widest gap between them limits the miss.
        gap = max(b - a for a, b in zip(sizes, sizes[1:]))
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= gap + 0.01 * target
