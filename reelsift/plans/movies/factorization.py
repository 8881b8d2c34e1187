"""ALS matrix factorisation jobs for movie recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.concurrency import run_concurrently
from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.evaluation import (
    ranking_metrics_per_user,
    mean_ranking_metrics,
    positions_in_lists,
)
from reelsift.operators.movies.factorization import (
    ALS_PARAMS_SCHEMA,
    AlsFactors,
    RatingMatrix,
)
from reelsift.operators.movies.top_lists import recommend_top_k
from reelsift.plans.guards import handle_empty_training_set
from reelsift.plans.movies.inputs import load_pairs, load_split
from reelsift.sources.outputs import Outputs
from reelsift.workspace import materialize


@handle_empty_training_set("side string, entity_id bigint, factors array<float>")
def als_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit implicit-feedback ALS with five non-negative latent factors per user and movie.

    Writes ``user_factors`` and ``movie_factors``.
    """
    fitted_factors = RatingMatrix(load_pairs(spark, data_dir)).fit()
    factors = _write_factors(Outputs(spark, output_dir), fitted_factors)
    user_factors = factors.users.select(F.lit("user"), "*")
    movie_factors = factors.movies.select(F.lit("movie"), "*")
    return user_factors.union(movie_factors).toDF("side", "entity_id", "factors")


@handle_empty_training_set(
    "user_id bigint, n_movies int, movie_ids array<bigint>, scores array<float>"
)
def als_unseen_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the top 100 unrated movies for each user in the training set.

    Writes ``recommendations``.
    """
    train = load_split(spark, data_dir).train
    top_k = recommend_top_k(RatingMatrix(train).fit(), exclude=train)
    recommendations = top_k.select(
        "user_id", F.size("movie_ids").alias("n_movies"), "movie_ids", "scores"
    )
    return Outputs(spark, output_dir).table("recommendations", recommendations)


@handle_empty_training_set(
    "user_id bigint, movie_id bigint, rating double, prediction double"
)
def als_explicit_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit explicit-feedback ALS on the training set and predict the held-out ratings.

    Writes ``predictions``, excluding cold-start users and movies, and reports ``errors``.
    """
    split = load_split(spark, data_dir)
    factors = RatingMatrix(split.train, implicit=False).fit()
    return _write_predictions(Outputs(spark, output_dir), factors, split.held_out)


@handle_empty_training_set(
    f"{ALS_PARAMS_SCHEMA}, fold_rmses array<double>, mean_rmse double, is_best boolean"
)
def als_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the rank and regularisation of explicit-feedback ALS with cross-validation.

    Reports ``search``, and writes ``user_factors`` and ``movie_factors`` for the best parameters.
    """
    outputs = Outputs(spark, output_dir)
    search, factors = RatingMatrix(load_pairs(spark, data_dir), implicit=False).tune()
    _write_factors(outputs, factors)
    return outputs.report("search", search.to_table(spark, ALS_PARAMS_SCHEMA, "rmse"))


@handle_empty_training_set(
    "user_id bigint, n_actual bigint, top_movies array<bigint>, prefix_precision double"
)
def als_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_percent: int = 100,
) -> DataFrame:
    """Tune and run the implicit-feedback recommender, and evaluate each user's top 100.

    Writes ``predictions``, ``recommendations`` (rated movies included) and ``list_quality``, and
    reports ``search``, ``errors`` and ``ranking``.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir, sample_percent)
    search, factors = RatingMatrix(split.train).tune()
    recommendations, *_ = run_concurrently(
        spark,
        lambda: outputs.table("recommendations", recommend_top_k(factors)),
        lambda: outputs.report(
            "search", search.to_table(spark, ALS_PARAMS_SCHEMA, "rmse")
        ),
        lambda: _write_predictions(outputs, factors, split.held_out),
    )
    user_metrics = outputs.table(
        "list_quality",
        ranking_metrics_per_user(positions_in_lists(split, recommendations)),
    )
    outputs.report("ranking", mean_ranking_metrics(user_metrics))
    return recommendations.join(user_metrics, "user_id").select(
        "user_id",
        "n_actual",
        F.col("movie_ids").alias("top_movies"),
        "prefix_precision",
    )


def _write_factors(outputs: Outputs, factors: AlsFactors) -> AlsFactors:
    return AlsFactors(
        outputs.table("user_factors", factors.users),
        outputs.table("movie_factors", factors.movies),
    )


def _write_predictions(
    outputs: Outputs, factors: AlsFactors, held_out: DataFrame
) -> DataFrame:
    predictions = materialize(factors.predict(held_out))
    n_dropped = F.col("n_total") - F.col("n_scored")
    outputs.report(
        "errors", regression_metrics(predictions).withColumn("n_dropped", n_dropped)
    )
    return outputs.table(
        "predictions", predictions.where(F.col("prediction").isNotNull())
    )
