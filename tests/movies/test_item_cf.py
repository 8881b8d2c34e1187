"""Test that neighbours a user has not rated are dropped before the aggregation shuffle."""

from reelsift.operators.movies.item_cf import predict_per_user
from reelsift.sources.tables import create_local_df
from tests.support.settings import spark_settings
from tests.support.usage import measure_shuffle_writes


def test_unrated_neighbors_are_not_shuffled_after_join(spark, many_slices):
    pairs_df = spark.range(1_000).selectExpr(
        "id AS user_id", "0L AS movie_id", "3D AS rating"
    )
    train_df = create_local_df(
        spark, [(7, 2, 4.0)], "user_id bigint, movie_id bigint, rating double"
    )
    columns = (
        "0L AS movie_id",
        "int(id) AS rank_no",
        "id AS neighbor_id",
        "0.5D AS similarity",
    )
    neighbors_df = spark.range(1, 6).selectExpr(*columns).hint("broadcast")
    rows = []
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions_df = predict_per_user(pairs_df, train_df, neighbors_df)
        n_shuffled, _ = measure_shuffle_writes(
            spark, lambda: rows.extend(predictions_df.collect())
        )
    expected = {user: (0, None) for user in range(1_000)} | {7: (1, 4.0)}
    assert {row.user_id: (row.n_used, row.prediction) for row in rows} == expected
    assert n_shuffled < 6_100
