"""Hard negatives against a search of all rows; vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from benefitlens.llm import hard_negatives


def plain_negatives(rows, anchors) -> set[tuple]:
    clean = {}
    for i, vector, label in sorted((r for r in rows if None not in r), key=str):
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            clean.setdefault(i, (np.array([math.floor(256 * x) for x in vector], dtype=object), label))
    found = set()
    for a in anchors & clean.keys():
        ranked = sorted((-int(v @ clean[a][0]), i) for i, (v, _) in clean.items() if i != a)
        same = [(-s, i) for s, i in ranked if clean[i][1] == clean[a][1]][:5]
        for score, positive in same:
            fits = [(i, -s) for s, i in ranked if clean[i][1] != clean[a][1]
                    and 30 * score <= -100 * s <= 90 * score][:10]
            found |= {(a, positive, k, i, score, s) for k, (i, s) in enumerate(fits, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 8))
    vectors = middles[rng.integers(0, 12, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    vectors[100:400] = vectors[100]  # One vector makes up a fifth of all rows.
    vectors = vectors.astype(np.float32).tolist()
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows[7] = (7, None, 1)
    rows[20] = (20, vectors[20], None)
    rows[21] = (21, [None, *vectors[21][1:]], 1)
    rows[22] = (22, [math.nan, *vectors[22][1:]], 1)
    rows[23] = (23, [math.inf, *vectors[23][1:]], 1)
    rows[24] = (24, [], 1)
    rows[40] = (40, [0.0] * 8, 2)
    return [*rows, rows[30], rows[50], (None, vectors[0], 1), (9999, vectors[0], 77)]


@pytest.mark.parametrize("sample, cell, chunk", [(5000, 2500, 20_000), (300, 20, 50)])
def test_negatives_match_a_search_of_all_rows(spark, rows, monkeypatch, sample, cell, chunk):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    table = spark.createDataFrame([(*r, 1.0, 2) for r in rows],
                                  "vec_id long, embedding array<float>, label int, score double, chunk int")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id = 9999"))
    anchors = {r[0] for r in rows if r[0] is not None and (r[0] % 10 == 0 or r[0] == 9999)}
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, anchors)


def test_far_cells_are_not_visited():
    rng = np.random.default_rng(2)
    middles = 10 * rng.normal(size=(16, 8))
    rows = middles[rng.integers(0, 16, 4000)] + 0.1 * rng.normal(size=(4000, 8))
    halves = np.split(rows, 2, axis=1)
    books = [hard_negatives.centres_of(h, 16) for h in halves]
    near = [hard_negatives.nearest_centre(h, b) for h, b in zip(halves, books, strict=True)]
    radii = [np.array([d[c == i].max(initial=0) for i in range(16)]) for c, d in near]
    pairs = sorted(set(zip(*(c.tolist() for c, _ in near), strict=True)))
    cells = hard_negatives.Cells(books, radii, {p: (i, 1) for i, p in enumerate(pairs)})
    walked = 0
    for query in rows[:50]:
        scores = rows @ query
        low, high = np.sort(scores)[-300], np.sort(scores)[-100]
        visited = {i for i, _ in cells.on_the_way(query, low, high)}
        wanted = np.flatnonzero((scores >= low) & (scores <= high))
        assert {pairs.index((near[0][0][w], near[1][0][w])) for w in wanted} <= visited
        walked += len(visited)
    assert walked < 50 * len(pairs) / 2


def test_no_rows_or_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(rows, rows).count() == 0
    assert hard_negatives.hard_negatives(rows, rows.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows).count() == 0
