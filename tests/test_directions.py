"""Tests for finding the nearest centres to each vector."""

import numpy as np

from thawline.operators import directions


def test_single_nearest_centre_skips_ranking_and_breaks_ties_by_lowest_index(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    vectors, centres = (rng.integers(-1, 2, (n, 3)).astype(float) for n in (200, 30))
    ranked = directions.find_nearest_centres(vectors, centres, 2)
    monkeypatch.setattr(directions, "best_per_row", None)
    assert np.array_equal(
        directions.find_nearest_centres(vectors, centres, 1), ranked[:, :1]
    )
