"""Test that ALS iterations keep shuffle volume low."""

import numpy as np
import pyarrow as pa
import pytest

from reelsift.operators.movies import factorization
from reelsift.operators.movies.factorization import RatingMatrix
from reelsift.operators.movies.least_squares import Chunk, TrialParams
from reelsift.operators.partitioning import PieceSizeLimits
from tests.support.settings import parallelism
from tests.support.usage import measure_shuffle_writes


def test_rating_rows_are_shuffled_only_once(spark):
    columns = (
        "id div 10 AS user_id",
        "id % 30 AS movie_id",
        "double(id % 4 + 1) AS rating",
    )
    pairs_df = spark.range(20_000, numPartitions=2).selectExpr(*columns)
    n_rows, _ = measure_shuffle_writes(
        spark,
        lambda: RatingMatrix(pairs_df, True, PieceSizeLimits(10_000, 10_000)).fit(),
    )
    assert n_rows < 1.2 * 20_000


@pytest.mark.parametrize("n_chunks", [4, 50])
def test_extra_iterations_do_not_reshuffle_packed_ratings(spark, monkeypatch, n_chunks):
    columns = (
        "xxhash64(id div 2) AS user_id",
        "id % 6 AS movie_id",
        "double(id % 4 + 1) AS rating",
    )
    pairs_df = spark.range(100_000, numPartitions=2).selectExpr(*columns)
    matrix = RatingMatrix(pairs_df, True, PieceSizeLimits(100_000, 100_000 // n_chunks))

    def measure_shuffle_bytes(n_iterations):
        monkeypatch.setattr(factorization, "ALS_ITERATIONS", n_iterations)
        with parallelism(spark, 2):
            return measure_shuffle_writes(spark, matrix.fit)[1]

    assert measure_shuffle_bytes(3) < 1.15 * measure_shuffle_bytes(1)


def test_chunks_are_unpersisted_after_use(spark):
    pairs_df = spark.range(10).selectExpr(
        "id AS user_id", "id % 3 AS movie_id", "1.0D AS rating"
    )
    with RatingMatrix(pairs_df).stored_chunks(0) as chunks_df:
        assert chunks_df.storageLevel.useDisk
    assert not chunks_df.storageLevel.useDisk


@pytest.mark.parametrize("implicit", [False, True])
def test_condensed_systems_round_trip(implicit):
    rng = np.random.default_rng(2)
    row_ids = np.arange(200)
    columns = {
        "user_id": row_ids // 10,
        "movie_id": row_ids % 13,
        "seed": row_ids,
        "fold_no": row_ids % 3,
    }
    chunk = Chunk.of(pa.table(columns | {"rating": rng.integers(0, 11, 200) / 2}))
    trials = TrialParams(
        np.array([3, 5]), np.array([0.1, 0.01]), np.array([-1, 1]), implicit
    )
    user_factors = rng.random((20, 2, 5), np.float32) * (
        np.arange(5) < trials.ranks[:, None]
    )
    (systems,) = trials.systems(chunk, chunk.movies, chunk.users, user_factors)
    condensed = trials.condense(systems)
    assert condensed.size < 0.75 * systems.size
    np.testing.assert_allclose(trials.expand(condensed), systems, rtol=1e-6)
