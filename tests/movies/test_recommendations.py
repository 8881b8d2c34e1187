"""Test that score aggregation bounds the users per task, with broadcast and shuffle joins."""

import pytest
from pyspark.sql import functions as F

from reelsift.operators.movies.item_cf import recommend_from_neighbors
from reelsift.sources.tables import create_local_df
from tests.support.settings import NO_BROADCAST_CONF, parallelism, spark_settings
from tests.support.usage import measure_shuffle_writes

PAIRS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEIGHBORS_SCHEMA = "movie_id bigint, rank_no int, neighbor_id bigint, similarity double"


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with spark_settings(spark, request.param):
        yield


def run_recommendations(spark, n_users):
    """Recommend for users who all rated the same ten movies, each with five unique neighbours."""
    pairs_df = spark.range(10 * n_users).selectExpr("id div 10", "id % 10", "4D")
    neighbors_df = spark.range(50).selectExpr(
        "id div 5", "int(id % 5 + 1)", "id + 10", "0.5D"
    )
    return recommend_from_neighbors(
        pairs_df.toDF("user_id", "movie_id", "rating"),
        neighbors_df.toDF("movie_id", "rank_no", "neighbor_id", "similarity"),
    )


def test_partition_size_stays_bounded_as_user_count_grows(spark, either_join):
    def max_users_per_partition(n_users):
        with parallelism(spark, 1):
            top_ranked_df = run_recommendations(spark, n_users).where("rank_no = 1")
            counts = [
                n
                for _, n in top_ranked_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        assert sum(counts) == n_users
        return max(counts)

    assert max_users_per_partition(24_000) < 1.2 * max_users_per_partition(8_000)


def test_shuffles_pairs_once_and_aggregates_scores_locally(spark):
    n_rows, _ = measure_shuffle_writes(
        spark, lambda: run_recommendations(spark, 2_000).toArrow()
    )
    assert n_rows < 1.05 * 20_000


def test_handles_nulls_duplicates_and_zeros(spark, either_join):
    edges = [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0.25),
        (1, 3, 4, 0.0),
        (2, 1, 3, 0.25),
        (2, 2, 1, 0.5),
    ]
    neighbors_df = create_local_df(spark, edges, NEIGHBORS_SCHEMA)
    duplicates = [(7, 1, 4.0), (7, 1, 4.0)]
    excluded_by_null_or_zero = [(8, 1, 2.0), (8, 2, None), (9, 1, 2.0), (9, 3, 0.0)]
    non_contributing = [(10, None, 5.0), (10, 99, 5.0), (11, 1, 0.0)]
    rows = [*duplicates, *excluded_by_null_or_zero, *non_contributing, (None, 2, 2.0)]
    recommendations_df = recommend_from_neighbors(
        create_local_df(spark, rows, PAIRS_SCHEMA), neighbors_df
    )
    assert recommendations_df.orderBy("user_id", "rank_no").collect() == [
        (None, 1, 1, 1.0),
        (None, 2, 3, 0.5),
        (7, 1, 2, 4.0),
        (7, 2, 3, 2.0),
        (8, 1, 3, 0.5),
        (9, 1, 2, 1.0),
    ]


def test_empty_pairs_or_neighbors_produce_no_recommendations(spark, either_join):
    for rows, edges in ([], [(1, 1, 2, 0.5)]), ([(7, 1, 4.0)], []):
        pairs_df = create_local_df(spark, rows, PAIRS_SCHEMA)
        neighbors_df = create_local_df(spark, edges, NEIGHBORS_SCHEMA)
        assert recommend_from_neighbors(pairs_df, neighbors_df).collect() == []
