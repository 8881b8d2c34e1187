"""Test that tiled similarities match a dense-matrix reference regardless of tile size."""

import numpy as np
import pyarrow as pa
import pytest

from reelsift.operators.movies.neighbors import (
    OVERSAMPLING,
    approximate_neighbors,
    nearest_neighbors,
    pair_similarities,
    sample_entries_dimsum,
)
from reelsift.operators.overlaps import TilingConfig, item_totals
from reelsift.operators.partitioning import PieceSizeLimits
from reelsift.plans.movies import sql
from reelsift.plans.movies.neighborhood import (
    movie_nearest_neighbors,
    movie_neighbors_approx,
)
from reelsift.plans.movies.refresh import NeighborStore, movie_neighbors_refresh
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import create_local_df
from reelsift.workspace import materialize
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support.crashes import crash_after_writing
from tests.support.tables import append_rows, timestamp_at

TILINGS = {
    "one tile": TilingConfig(),
    "many tiles": TilingConfig(7, PieceSizeLimits(10, 100)),
    "a user larger than a chunk": TilingConfig(16, PieceSizeLimits(10, 30)),
    "sharded tiles": TilingConfig(9, PieceSizeLimits(10, 60), entries_per_shard=120),
    "all of these": TilingConfig(3, PieceSizeLimits(10, 20), entries_per_shard=80),
}


@pytest.fixture(scope="module")
def matrix():
    """Return a user-by-movie rating matrix with NaN for missing ratings.

    Includes a heavy user, a very popular movie, tied similarities and isolated movies.
    """
    rng = np.random.default_rng(4)
    ratings = np.where(
        rng.random((90, 50)) < 0.05, rng.integers(0, 11, (90, 50)) / 2, np.nan
    )
    ratings[:, 3] = rng.integers(1, 11, 90) / 2
    ratings[:, 38:] = np.nan
    ratings[0, :48] = 4.0
    ratings[-1, :] = np.nan
    ratings[-1, 49], ratings[1, 48] = 5.0, 0.0
    return ratings


def matrix_to_pairs(spark, matrix):
    rows = [
        (user, movie, matrix[user, movie])
        for user, movie in np.argwhere(~np.isnan(matrix))
    ]
    return create_local_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )


def reference_cosines(matrix):
    filled = np.nan_to_num(matrix)
    norms = np.linalg.norm(filled, axis=0)
    return filled.T @ filled / np.outer(norms, norms).clip(min=1e-300)


def reference_neighbors(matrix):
    cosines = reference_cosines(matrix)
    rated_movies = np.flatnonzero(~np.isnan(matrix).all(axis=0)).tolist()
    rows = []
    for movie in rated_movies:
        candidates = sorted(
            (-round(cosines[movie, m], 9), m) for m in rated_movies if m != movie
        )
        for rank_no, (_, neighbor) in enumerate(candidates[:5], start=1):
            rows.append((movie, rank_no, neighbor, float(cosines[movie, neighbor])))
    return rows


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_pair_similarities(spark, matrix, tiling):
    is_rated = (~np.isnan(matrix)).astype(int)
    n_shared = is_rated.T @ is_rated
    cosines = reference_cosines(matrix)
    expected = [
        (a, b, n_shared[a, b], cosines[a, b])
        for a, b in np.argwhere(np.triu(n_shared, 1))
    ]
    assert_same_rows(
        to_sorted_rows(pair_similarities(matrix_to_pairs(spark, matrix), tiling)),
        expected,
    )


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_nearest_neighbors(spark, matrix, tiling):
    neighbors_df = nearest_neighbors(matrix_to_pairs(spark, matrix), tiling=tiling)
    assert_same_rows(to_sorted_rows(neighbors_df), reference_neighbors(matrix))


def test_fewer_movies_than_neighbors(spark):
    matrix = np.array([[1.0, np.nan], [np.nan, 2.0]])
    assert to_sorted_rows(nearest_neighbors(matrix_to_pairs(spark, matrix))) == [
        (0, 1, 1, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert (
        to_sorted_rows(
            nearest_neighbors(matrix_to_pairs(spark, matrix), pad_with_zeros=False)
        )
        == []
    )


def assert_neighbors_near_optimal(spark, is_rated):
    """Assert that approximate neighbours are near-optimal on synthetic ratings; return the pairs."""
    ratings = np.random.default_rng(11).integers(1, 11, is_rated.shape) / 2 * is_rated
    users, movies = np.nonzero(is_rated)
    columns = {"user_id": users, "movie_id": movies, "rating": ratings[users, movies]}
    pairs_df = materialize(spark.createDataFrame(pa.table(columns)))
    cosines = reference_cosines(ratings) * (1 - np.eye(ratings.shape[1]))
    neighbors = approximate_neighbors(pairs_df).toPandas()
    np.testing.assert_allclose(
        neighbors.similarity, cosines[neighbors.movie_id, neighbors.neighbor_id]
    )
    assert neighbors.similarity.sum() >= 0.9 * np.sort(cosines)[:, -5:].sum()
    return pairs_df


def test_approximate_neighbors_stay_accurate_with_few_heavy_users(spark):
    rng = np.random.default_rng(12)
    assert_neighbors_near_optimal(
        spark, rng.random((60, 3_000)) < rng.uniform(0.05, 0.8, 3_000)
    )


def test_sampling_skips_most_products_with_many_heavy_users(spark):
    rng = np.random.default_rng(13)
    likes_genre = (rng.random((4_000, 20)) < 0.5).repeat(15, axis=1)
    pairs_df = assert_neighbors_near_optimal(
        spark, rng.random((4_000, 300)) < 0.05 + 0.8 * likes_genre
    )
    totals_df = item_totals(pairs_df.toDF("owner", "item", "value"))
    entries_df = sample_entries_dimsum(pairs_df, totals_df, OVERSAMPLING).selectExpr(
        "owner", "boost > 0 AS drawn"
    )
    user_counts = entries_df.toPandas().groupby("owner").drawn.agg(["size", "sum"])
    n_products, n_computed = (user_counts * (user_counts - 1) / 2).sum()
    assert n_computed < 0.1 * n_products


def test_approximate_neighbors_are_close_to_exact(spark, medium_dir):
    pairs = to_sorted_rows(run_sql(sql.MOVIE_PAIR_SIMILARITY, medium_dir))
    exact_by_pair = {(a, b): similarity for a, b, _, similarity in pairs}
    optimal_total = sum(
        run_sql(sql.MOVIE_NEAREST_NEIGHBORS, medium_dir)["similarity"].to_pylist()
    )
    neighbors = movie_neighbors_approx(spark, medium_dir).collect()
    exact_similarities = [
        exact_by_pair[min(row[:2]), max(row[:2])] for row in neighbors
    ]
    errors = [
        round(exact, 9) - row.estimate
        for exact, row in zip(exact_similarities, neighbors)
    ]
    assert min(errors) > -1e-12 and max(errors) <= 0.04
    by_rank = sorted(neighbors, key=lambda row: (row.movie_id, row.rank_no))
    assert by_rank == sorted(by_rank, key=lambda row: (row.movie_id, -row.estimate))
    assert sum(exact_similarities) >= 0.97 * optimal_total


def test_incremental_updates_keep_stored_neighbors_exact(spark, matrix, tmp_path):
    store = NeighborStore(Outputs(spark, str(tmp_path / "output")))
    initial = matrix.copy()
    initial[:, 0], initial[:, 20] = np.nan, matrix[:, 20] / 2
    store.add_ratings(matrix_to_pairs(spark, initial))

    with crash_after_writing("pairs"):
        store.add_ratings(
            matrix_to_pairs(spark, np.where(np.arange(50) == 0, matrix, np.nan))
        )
    updated = np.fmax(matrix, initial)
    updated[5:9, 20] = 5.0
    for _ in range(2):
        store.add_ratings(matrix_to_pairs(spark, updated))
        assert_same_rows(
            to_sorted_rows(store.neighbors()), reference_neighbors(updated)
        )
        assert store.n_versions() == 3


def test_refresh_includes_late_and_null_timestamp_ratings(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    old_timestamp = timestamp_at(-1e10)
    append_rows(
        tmp_path,
        "ratings",
        [(1, 1, 4.0, old_timestamp), (1, 2, 3.0, None), (1, 3, 5.0, timestamp_at(0))],
    )
    initial = to_sorted_rows(movie_neighbors_refresh(spark, data_dir, output_dir))
    assert all(
        is_new == (3 in (movie, neighbor)) for movie, _, neighbor, _, is_new in initial
    )
    assert (
        to_sorted_rows(movie_neighbors_refresh(spark, data_dir, output_dir)) == initial
    )

    append_rows(tmp_path, "ratings", [(1, 4, 2.0, old_timestamp), (2, 5, 1.0, None)])
    refreshed = to_sorted_rows(
        movie_neighbors_refresh(spark, data_dir, output_dir).drop("is_new")
    )
    assert len(refreshed) == 20 and refreshed == to_sorted_rows(
        movie_nearest_neighbors(spark, data_dir)
    )
