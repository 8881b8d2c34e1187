"""Test that pair similarities minimise shuffled ratings and partial sums, and handle edge cases."""

import pytest

from reelsift.operators.movies.neighbors import pair_similarities
from reelsift.operators.overlaps import TilingConfig
from reelsift.operators.partitioning import PieceSizeLimits
from reelsift.sources.tables import create_local_df
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.settings import NO_BROADCAST_CONF, spark_settings
from tests.support.usage import measure_shuffle_writes

PAIRS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
TILINGS = {
    "one tile": TilingConfig(),
    "mostly empty shards": TilingConfig(2, PieceSizeLimits(1, 3), 2),
}


def test_ratings_are_shuffled_once_with_broadcast_disabled(spark):
    ratings_df = spark.range(50_000).selectExpr("id div 5", "id % 499", "4D")
    pairs_df = ratings_df.toDF("user_id", "movie_id", "rating")
    with spark_settings(spark, NO_BROADCAST_CONF):
        n_rows, _ = measure_shuffle_writes(spark, pair_similarities(pairs_df).toArrow)
    assert n_rows < 1.1 * 50_000


def test_partial_sums_are_shuffled_only_for_hot_movie_tiles(spark):
    dense_rows = [
        (user, movie, user + movie % 3) for user in range(3) for movie in range(400)
    ]
    hot_movie_rows = [(user, 0, 4.0) for user in range(3, 300)]
    edge_cases = [(0, None, 1.0), (None, 0, 1.0), (0, 0, 2.0), (1, 7, 2.0)]
    pairs_df = create_local_df(
        spark, dense_rows + hot_movie_rows + edge_cases, PAIRS_SCHEMA
    )
    rows = []
    tiling = TilingConfig(40, PieceSizeLimits(10, 500), entries_per_shard=600)
    n_shuffled, _ = measure_shuffle_writes(
        spark, lambda: rows.extend(to_sorted_rows(pair_similarities(pairs_df, tiling)))
    )
    assert_same_rows(rows, to_sorted_rows(pair_similarities(pairs_df)))
    assert n_shuffled < 0.6 * len(rows)


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_handles_nulls_duplicates_and_isolated_movies(spark, tiling):
    valid_rows = [(1, 10, 3.0), (1, 20, 2.0), (2, 10, 4.0), (2, 30, 0.0)]
    duplicates = [(3, 40, 1.0), (3, 40, 1.0)]
    edge_cases = [(1, None, 5.0), (4, 50, 5.0), (None, 60, 1.0), (None, 70, 2.0)]
    pairs_df = create_local_df(
        spark, valid_rows + duplicates + edge_cases, PAIRS_SCHEMA
    )
    expected = [(10, 20, 1, 0.6), (10, 30, 1, 0.0), (40, 40, 1, 0.5), (60, 70, 1, 1.0)]
    assert_same_rows(to_sorted_rows(pair_similarities(pairs_df, tiling)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 5.0)], [(1, 10, 5.0), (2, 20, 5.0)]])
def test_returns_empty_without_co_rated_movies(spark, rows):
    assert pair_similarities(create_local_df(spark, rows, PAIRS_SCHEMA)).collect() == []
