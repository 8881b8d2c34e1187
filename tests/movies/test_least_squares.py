"""Test that a task never holds all of its users' least-squares systems in memory at once."""

from types import SimpleNamespace

import numpy as np

from reelsift.operators.movies.least_squares import TrialParams
from tests.support.usage import measure_peak_memory


def test_user_factors_are_solved_in_batches():
    users = np.arange(40_000)
    ratings = np.ones(len(users), np.float32)
    chunk = SimpleNamespace(
        users=users, movies=users % 7, folds=users % 3, ratings=ratings
    )
    trials = TrialParams(
        np.full(16, 5), np.full(16, 0.1), np.full(16, -1), implicit=False
    )
    movie_factors = np.ones((7, 16, 5), np.float32)
    results = []
    peak_bytes = measure_peak_memory(
        lambda: results.append(trials.user_factors(chunk, movie_factors, np.zeros(1)))
    )
    np.testing.assert_allclose(
        results[0], np.full((len(users), 16, 5), 1 / 5.1), rtol=1e-4
    )
    assert peak_bytes < 4 * results[0].nbytes
