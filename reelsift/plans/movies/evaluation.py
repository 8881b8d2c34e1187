"""Baseline rating-error and ranking metrics, and a comparison of the three recommenders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.concurrency import map_concurrently
from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.content import fit_content_model
from reelsift.operators.movies.evaluation import (
    errors_by_genre,
    ranking_metrics_per_user,
    mean_ranking_metrics,
    top_k_popular,
    rank_by_popularity,
    positions_in_ranking,
    predict_movie_means,
)
from reelsift.operators.movies.factorization import AlsParams, RatingMatrix
from reelsift.operators.movies.item_cf import predict_per_user
from reelsift.operators.movies.neighbors import nearest_neighbors
from reelsift.plans.guards import awaiting_model, handle_empty_training_set
from reelsift.plans.movies.inputs import load_split
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize

COMPARISON_REG_PARAM = 0.01


def rating_errors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and per-genre error of a baseline that predicts each movie's mean rating."""
    predictions = predict_movie_means(load_split(spark, data_dir))
    return errors_by_genre(predictions, read_table(spark, data_dir, "movies"))


def ranking_precision_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top-100 popularity baseline against each user's held-out movies."""
    split = load_split(spark, data_dir)
    return ranking_metrics_per_user(
        positions_in_ranking(split, top_k_popular(split.train))
    )


def ranking_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity baseline's ranking metrics with and without already-rated movies."""
    split = load_split(spark, data_dir)
    popularity_ranks = rank_by_popularity(split.train)

    def summarize(variant: str, drop_seen: bool) -> DataFrame:
        user_metrics = ranking_metrics_per_user(
            positions_in_ranking(split, popularity_ranks, drop_seen)
        )
        return mean_ranking_metrics(user_metrics).select(
            F.lit(variant).alias("variant"), "*"
        )

    return summarize("keep_seen", drop_seen=False).union(
        summarize("drop_seen", drop_seen=True)
    )


@handle_empty_training_set(
    "model string, n_total bigint, n_scored bigint, mse double, rmse double"
)
def recommender_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_percent: int = 100,
) -> DataFrame:
    """Fit all three recommenders on the same split and compare their coverage and rating error.

    Writes ``<model>_predictions`` for each and reports ``comparison``. ALS treats ratings as
    implicit feedback, so it outputs preference scores roughly in [0, 1], not star ratings.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir, sample_percent)
    movies = read_table(spark, data_dir, "movies")

    def run_als() -> DataFrame:
        params = AlsParams(reg_param=COMPARISON_REG_PARAM)
        return RatingMatrix(split.train).fit(params).predict(split.held_out)

    def run_item_cf() -> DataFrame:
        neighbors = materialize(nearest_neighbors(split.train))
        return predict_per_user(split.held_out, split.train, neighbors)

    def run_content() -> DataFrame:
        model = fit_content_model(
            split.train, movies, [COMPARISON_REG_PARAM], n_folds=1
        )
        return model.predict(split.held_out, movies)

    recommenders = {"als": run_als, "item_cf": run_item_cf, "content": run_content}

    def evaluate(model_name: str) -> DataFrame:
        predictions = outputs.table(
            f"{model_name}_predictions", recommenders[model_name]()
        )
        return regression_metrics(predictions).select(
            F.lit(model_name).alias("model"), "*"
        )

    totals = split.held_out.agg(
        F.count("*").alias("n_total"), F.lit(0).alias("n_scored")
    )
    unscored = totals.where("n_total > 0").withColumn(
        "model", F.explode(F.lit([*recommenders]))
    )
    with awaiting_model(unscored):
        comparison = reduce(
            DataFrame.union, map_concurrently(spark, evaluate, recommenders)
        )
    return outputs.report("comparison", comparison)
