"""Test that excluding rated movies shuffles about as much as repartitioning the raw pairs."""

from reelsift.operators.movies.factorization import AlsFactors
from reelsift.operators.movies.top_lists import recommend_top_k
from tests.support.usage import measure_shuffle_writes


def test_scattered_pairs_are_not_shuffled_as_single_element_arrays(spark):
    def make_factors_df(id_col, n_rows):
        ids_df = spark.range(n_rows, numPartitions=8)
        return ids_df.selectExpr(f"id AS {id_col}", "array(float(id + 1)) AS factors")

    def recommend():
        assert recommend_top_k(factors, 1, exclude=pairs_df).count() == 10_000

    factors = AlsFactors(
        make_factors_df("user_id", 10_000), make_factors_df("movie_id", 100)
    )
    columns = "id % 10000 AS user_id", "pmod(xxhash64(id), 100) AS movie_id"
    pairs_df = spark.range(300_000, numPartitions=30).selectExpr(*columns)
    _, baseline_bytes = measure_shuffle_writes(
        spark, pairs_df.repartition("user_id").toArrow
    )
    _, n_bytes = measure_shuffle_writes(spark, recommend)
    assert n_bytes < 1.15 * baseline_bytes
