"""The closest-row search against all pairs, and the privacy check on cases worked by hand and in SQL."""

from __future__ import annotations

import numpy as np
import pytest

from rarebalance import schemas
from rarebalance.operators import closest
from rarebalance.plans import common, privacy
from tests.oracle import assert_same_rows


def _points(seed: int, n: int) -> np.ndarray:
    """Made-up points on a coarse grid around twelve centres, with many ties and repeats."""
    draw = np.random.default_rng(seed)
    return np.round(draw.integers(0, 12, n)[:, None] * [40.0, -25.0, 10.0] + draw.normal(size=(n, 3)) * 2)


@pytest.mark.parametrize("others", [False, True])
def test_closest_rows_equal_those_of_all_pairs(spark, others):
    rows = _points(1, 700)
    asking = rows if others else _points(2, 400)
    frame = lambda points, name: spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], f"{name} long, x double, y double, z double")
    far = closest.distances(asking, rows)
    if others:
        np.fill_diagonal(far, np.inf)
    found = closest.closest_rows(frame(asking, "qid"), frame(rows, "nid"), ["x", "y", "z"], block_rows=30, others=others)
    got = {r.qid: (r.nid, r.distance) for r in found.collect()}
    assert got == {i: (int(d.argmin()), float(d.min())) for i, d in enumerate(far)}


def test_most_cells_are_passed_over():
    rows = _points(3, 600)
    pivots = rows[:24]
    to_pivots = closest.distances(rows, pivots)
    cell = to_pivots.argmin(axis=1)
    near = to_pivots[np.arange(len(rows)), cell]
    counts = np.bincount(cell, minlength=24)
    low, high = ([f(near[cell == c], initial=i) for c in range(24)] for f, i in ((np.min, np.inf), (np.max, 0)))
    cells = closest.Cells(pivots, counts, np.array(low), np.array(high))
    asking = _points(4, 200)
    all_far = closest.distances(asking, rows)
    to_pivots = closest.distances(asking, pivots)
    own = cells.own(to_pivots)
    best = np.array([d[cell == c].min() for d, c in zip(all_far, own)])
    visited = cells.worth_visiting(to_pivots, best)
    assert visited.sum() < 0.25 * visited.size
    winner = cell[all_far.argmin(axis=1)]
    closer = all_far.min(axis=1) < best
    assert visited[np.flatnonzero(closer), winner[closer]].all()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_privacy_check_matches_duckdb_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(privacy.synthetic_privacy_check(spark, data_dir), data_dir, privacy.SYNTHETIC_PRIVACY_CHECK_SQL)


def test_a_batch_of_real_rows_is_all_copies(spark, sf01):
    real = common.clean_finite(spark, sf01).filter(f"{schemas.LABEL} = 1")
    row = privacy.privacy_by_batch(real, real.selectExpr("7L AS batch_id", *schemas.FEATURES), block_rows=64).first()
    assert row.copies == row.too_close == row.rows == real.count()
    assert row.mean_distance == 0
