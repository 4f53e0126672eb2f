"""Hard negatives equal a search over all rows; the curve and the bounds keep their promises."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_hand(rows):
    """(anchor, positive, rank, negative, scores) of anchors with even vec_id, from all pairs."""
    known = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in known.items():
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        if a % 2 == 0:
            for p in [i for i in ranked if known[i][0] == label][:5]:
                fit = [i for i in ranked if known[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
                out += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fit[:3])]
    return sorted(out)


def mined(spark, rows):
    vectors = hn.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    return sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % 2 == 0).collect()))


def test_curve_visits_neighbours_in_turn():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hn.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_bounds_hold_for_every_vector():
    rng = np.random.default_rng(0)
    vectors, anchors = rng.integers(-99, 99, (50, 6)), rng.integers(-99, 99, (20, 6))
    low, high = hn.score_bounds(anchors, vectors.min(0, keepdims=True), vectors.max(0, keepdims=True))
    scores = anchors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()


def test_equals_all_pairs_over_many_blocks(spark, monkeypatch):
    for name, size in (("BLOCK_ROWS", 16), ("ANCHOR_ROWS", 20), ("ZONE_ROWS", 5), ("FILE_ROWS", 100)):
        monkeypatch.setattr(hn, name, size)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 10))
    # Made-up clusters with few distinct values, so that scores tie, and copies of one vector.
    rows = [(i, [float(x) for x in np.round(centres[i % 6] + rng.normal(0, 0.4, 10), 1)], int(rng.integers(0, 3)), None)
            for i in range(300)]
    rows += [(i, rows[0][1], i % 3, "copy") for i in range(300, 400)]
    found = mined(spark, rows)
    assert found == by_hand(rows) and len(found) > 500


@pytest.mark.parametrize("rows", [
    [],
    [(2, [1.0, 0.0], 1, None)],
    [(2, [1.0, 0.0], 1, None), (3, [1.0, 0.5], 1, None), (4, [0.9, 0.1], None, None), (5, None, 2, None),
     (6, [float("nan"), 1.0], 2, None), (7, [0.8, None], 2, None), (8, [float("inf"), 1.0], 2, None),
     (None, [0.8, 0.1], 2, None), (9, [0.8, 0.1], 2, None), (10, [-1.0, 0.0], 2, None), (12, [0.0, 0.0], 1, None)],
])
def test_odd_rows(spark, rows):
    assert mined(spark, rows) == by_hand(rows)


def test_repeated_rows_count_once(spark):
    rows = [(2, [1.0, 0.0], 1, None), (3, [1.0, 0.5], 1, None), (9, [0.8, 0.1], 2, None), (11, [0.7, 0.1], 2, None)]
    assert mined(spark, rows * 3) == by_hand(rows) != []
