"""Hard negatives against brute force on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.hard_negatives import hard_negatives, hilbert_places, store_blocks, whole_vectors

VECTOR = "vec_id long, label int, embedding array<float>, block string"


def vectors() -> list[tuple]:
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 6)) * 4
    rows = [(i, int(draw.integers(3)), (centres[i % 12] + draw.normal(size=6) * 0.3).tolist(), "x") for i in range(600)]
    rows += [(1000 + i, 1, rows[0][2], None) for i in range(300)]  # many copies of one vector
    odd = [(2000, None, [1.0] * 6, None), (2001, 1, None, None), (2002, 1, [1.0, None], None), (2003, 1, [math.nan] * 6, None),
           (2004, 1, [math.inf] * 6, None), (2005, 1, [1.5, 2.0], None), (2006, 2, [], None), (2007, 2, [0.0] * 6, None), (None, 1, [1.0], None)]
    return [*rows, *odd, rows[5], rows[100]]


def brute_force(rows: list[tuple]) -> set[tuple]:
    fine = {(i, label, tuple(math.floor(256 * x) for x in np.float32(v).astype(float))) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()}

    def score(a: tuple, b: tuple) -> int:
        return sum(x * y for x, y in zip(a[2], b[2], strict=False))
    found = set()
    for anchor in (row for row in fine if row[0] % 50 == 0):
        ranked = sorted((-score(anchor, row), row[0], row[1]) for row in fine if row[0] != anchor[0])
        for positive, partner, _ in [row for row in ranked if row[2] == anchor[1]][:5]:
            near = [row for row in ranked if row[2] != anchor[1] and 80 * -positive <= 100 * -row[0] <= 100 * -positive]
            found |= {(anchor[0], partner, rank, row[1], -positive, -row[0]) for rank, row in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    whole = whole_vectors(spark.createDataFrame(vectors(), VECTOR))
    found = hard_negatives(whole, whole.where("vec_id % 50 = 0"), block=50).collect()
    assert len(found) == len({tuple(row) for row in found}) and {tuple(row) for row in found} == brute_force(vectors())


def test_blocks_bound_their_vectors(spark):
    blocks = store_blocks(whole_vectors(spark.createDataFrame(vectors(), VECTOR)), block=50)
    assert len(blocks.low) > 10
    for row in blocks.rows.where(F.size("vector") == 6).collect():
        assert (blocks.low[row.block][:-1] <= row.vector).all() and (row.vector <= blocks.high[row.block][:-1]).all()
    spread = (blocks.high - blocks.low)[:, :-1]
    assert np.median(spread) < 256 * 4  # a random block would span all centres


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_without_vectors_or_anchors(spark):
    whole = whole_vectors(spark.createDataFrame(vectors(), VECTOR))
    assert hard_negatives(whole, whole.limit(0)).count() == hard_negatives(whole.limit(0), whole.limit(0)).count() == 0
