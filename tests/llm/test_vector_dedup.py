"""Near copies of vectors against a comparison of all pairs; vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from benefitlens.llm import vector_dedup


def plain_groups(vectors: dict[int, np.ndarray]) -> dict[int, tuple[int, int]]:
    """Number of links and smallest id that links lead to."""
    ids = sorted(vectors)
    rows = np.stack([vectors[i] for i in ids])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= 0.9
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return {i: (int(row.sum()) - 1, ids[c]) for i, row, c in zip(ids, linked, label, strict=True)}
        label = least


def made_up(width: int) -> list[list[float]]:
    rng = np.random.default_rng(9)
    alone = rng.normal(size=(500, width))
    base = rng.normal(size=width)
    tight = base + 0.05 * rng.normal(size=(400, width))
    pairs = alone[:60] + 0.1 * rng.normal(size=(60, width))
    wide = rng.normal(size=width) + 0.33 * rng.normal(size=(80, width))  # Only some of these link.
    steps = np.linspace(0, np.pi / 2, 12)[:, None]  # A chain whose ends are far apart.
    chain = np.cos(steps) * np.eye(width)[0] + np.sin(steps) * np.eye(width)[1]
    rows = np.vstack([alone, tight, pairs, wide, chain, 7 * alone[:5], np.repeat(alone[9:10], 30, axis=0)])
    return rng.permutation(rows).astype(np.float32).tolist()


@pytest.mark.parametrize("width", [24, 6])
def test_groups_match_all_pairs(spark, width):
    rows = [*enumerate(made_up(width))]
    odd = [(5000, None), (5001, []), (5002, [0.0] * width), (5003, [None] * width),
           (5004, [math.nan] * width), (5005, [math.inf] * width)]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in [*rows, *odd, rows[3], odd[0], (None, rows[0][1])]],
                                  "vec_id long, embedding array<float>, centre int, angle double")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_copies(table).collect()}
    wanted = plain_groups({i: np.array(v, float) for i, v in rows}) | {i: (0, i) for i, _ in odd}
    assert found.keys() == wanted.keys()
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    links = sum(n for n, _ in wanted.values())
    assert sum(n for n, _ in found.values()) >= 0.99 * links
    assert sum(found[i] == wanted[i] for i in wanted) >= 0.98 * len(wanted)


def test_vectors_of_a_tight_group_are_a_few_balls(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=24) + 0.05 * rng.normal(size=(2000, 24))).tolist()
    units = vector_dedup._unit_rows(spark.createDataFrame(
        [*enumerate(rows)], "vec_id long, embedding array<double>"))
    placed = vector_dedup.balls(units, 2000).toPandas()
    assert len(placed) == placed.vec_id.nunique() == 2000
    assert placed.centre.nunique() < 60
    assert placed.angle.max() <= vector_dedup.ANGLE / 2


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_copies(none).count() == 0
    one = spark.createDataFrame([(4, [1.0]), (5, None)], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in vector_dedup.near_copies(one).collect()} == {(4, 0, 4, True), (5, 0, 5, True)}
