"""Movie similarity and item-based collaborative filtering jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.ranking import to_fixed_point
from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.item_cf import (
    predict_per_movie,
    predict_per_user,
    recommend_from_neighbors,
    with_neighbor_ratings,
)
from reelsift.operators.movies.neighbors import (
    approximate_neighbors,
    nearest_neighbors,
    pair_similarities,
)
from reelsift.operators.movies.ratings import PAIR_KEYS, with_movie_details
from reelsift.operators.tiles import COSINE_DECIMALS
from reelsift.plans.movies.inputs import load_pairs, load_split
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize


def movie_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each pair of movies with at least one rater in common."""
    return pair_similarities(load_pairs(spark, data_dir))


def movie_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each rated movie by cosine similarity."""
    return nearest_neighbors(load_pairs(spark, data_dir))


def movie_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours by downsampling the ratings of very active users."""
    neighbors = approximate_neighbors(load_pairs(spark, data_dir))
    # Use the same rounding as the ranking, so estimates never increase with rank or exceed 1.
    estimate = to_fixed_point("similarity", COSINE_DECIMALS) / 10**COSINE_DECIMALS
    return neighbors.select(
        "movie_id", "neighbor_id", "rank_no", estimate.alias("estimate")
    )


def item_cf_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each held-out rating to the user's training ratings of the movie's neighbours."""
    split = load_split(spark, data_dir)
    neighbors = materialize(nearest_neighbors(split.train))
    neighbor_ratings = with_neighbor_ratings(split.held_out, split.train, neighbors)
    return neighbor_ratings.where(F.col("neighbor_rating").isNotNull()).select(
        *PAIR_KEYS,
        "neighbor_id",
        "similarity",
        F.col("rating").alias("true_rating"),
        "neighbor_rating"
    )


def item_cf_user_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out rating from the user's own ratings of the movie's neighbours.

    Writes ``predictions`` and reports ``errors``.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir)
    neighbors = materialize(nearest_neighbors(split.train))
    user_predictions = predict_per_user(split.held_out, split.train, neighbors)
    predictions = outputs.table("predictions", user_predictions)
    outputs.report("errors", regression_metrics(predictions))
    return predictions


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user from the neighbours of the movies they rated."""
    pairs = load_pairs(spark, data_dir)
    recommendations = recommend_from_neighbors(
        pairs, materialize(nearest_neighbors(pairs))
    )
    enriched = with_movie_details(
        recommendations, read_table(spark, data_dir, "movies")
    )
    return enriched.select(*recommendations.columns, "title")


def item_cf_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_percent: int = 100,
) -> DataFrame:
    """Run item-based collaborative filtering, predicting one pooled rating per held-out movie.

    Writes ``neighbors`` and ``predictions``, and reports ``errors``.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir, sample_percent)
    neighbors = outputs.table("neighbors", nearest_neighbors(split.train))
    movie_predictions = predict_per_movie(split.held_out, split.train, neighbors)
    predictions = outputs.table("predictions", movie_predictions)
    outputs.report("errors", regression_metrics(predictions, label="true_rating"))
    return predictions
