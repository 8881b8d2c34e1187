"""Content-based recommender jobs that use only genre and title features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.content import (
    fit_content_model,
    inverse_document_frequencies,
    rated_movie_terms,
)
from reelsift.plans.guards import awaiting_model, handle_empty_training_set
from reelsift.plans.movies.inputs import load_pairs, load_split
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table

CONTENT_SPLIT_SEED = 1234
COLD_START_REG_PARAM = 0.1


def movie_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed TF-IDF features for every rated movie, counting each rating as a document.

    Features 0 to 19 are hash buckets for genre terms, and 20 to 39 for title terms.
    """
    ratings = read_table(spark, data_dir, "ratings").where(
        F.col("movie_id").isNotNull()
    )
    movie_terms = rated_movie_terms(ratings, read_table(spark, data_dir, "movies"))
    idf = F.lit(inverse_document_frequencies(movie_terms))
    term_counts = movie_terms.select(
        "movie_id", F.posexplode("term_counts").alias("feature_no", "n")
    )
    return term_counts.where("n > 0").select(
        "movie_id",
        "feature_no",
        F.col("n").cast("int").alias("term_count"),
        (F.col("n") * idf[F.col("feature_no")]).alias("weight"),
    )


@handle_empty_training_set("movie_id bigint, title string, prediction double")
def content_cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every unrated movie in the catalogue."""
    ratings = load_pairs(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    unrated = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    with awaiting_model(unrated.select("movie_id", "title")):
        model = fit_content_model(ratings, movies, [COLD_START_REG_PARAM], n_folds=1)
    return model.score_movies(unrated).select("movie_id", "title", "prediction")


@handle_empty_training_set(
    "user_id bigint, movie_id bigint, rating double, prediction double, reg_param double"
)
def content_regression_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_percent: int = 100,
) -> DataFrame:
    """Tune the content-based recommender and predict every held-out rating.

    Writes ``predictions``, and reports ``search`` and ``errors``.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir, sample_percent, CONTENT_SPLIT_SEED)
    movies = read_table(spark, data_dir, "movies")
    with awaiting_model(split.held_out.select("user_id", "movie_id", "rating")):
        model = fit_content_model(split.train, movies)
    outputs.report("search", model.search.to_table(spark, "reg_param double", "rmse"))

    (reg_param,) = model.search.best
    scored = model.predict(split.held_out, movies).withColumn(
        "reg_param", F.lit(reg_param)
    )
    predictions = outputs.table("predictions", scored)
    outputs.report("errors", regression_metrics(predictions))
    return predictions
