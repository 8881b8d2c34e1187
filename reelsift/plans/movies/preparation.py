"""Data preparation jobs that sample, split and reshape ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.movies.factorization import ALS_FOLDS
from reelsift.operators.movies.ratings import (
    PAIR_KEYS,
    rating_pairs,
    rating_vectors,
    sample_ratings,
    with_movie_details,
)
from reelsift.operators.tuning import with_folds
from reelsift.plans.movies.inputs import load_split
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table


def ratings_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take a deterministic 20% sample of the raw ratings for quick experiments.

    Writes the sample as ``ratings``, so other jobs can use the output directory as their
    ``data_dir``. Reports ``sample_size``.
    """
    outputs = Outputs(spark, output_dir)
    sample = outputs.table(
        "ratings", sample_ratings(read_table(spark, data_dir, "ratings"))
    )
    outputs.report("sample_size", sample.agg(F.count("*").alias("n_rows")))
    return sample


def ratings_split_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of the user-movie pairs and assign the rest to three cross-validation folds.

    Writes ``train`` and ``test``. The assignment depends only on ``user_id`` and ``movie_id``.
    """
    outputs = Outputs(spark, output_dir)
    split = load_split(spark, data_dir)
    train_with_folds = with_folds(
        split.train.withColumn("subset", F.lit("train")), PAIR_KEYS, ALS_FOLDS
    )
    train = outputs.table("train", train_with_folds)
    test = outputs.table("test", split.held_out.withColumn("subset", F.lit("test")))
    return train.unionByName(test, allowMissingColumns=True)


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie titles and genres to the raw ratings, keeping ratings with no matching movie."""
    ratings = read_table(spark, data_dir, "ratings").select(*PAIR_KEYS, "rating")
    return with_movie_details(ratings, read_table(spark, data_dir, "movies"))


def movie_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's sparse rating vector, split into rows of at most 1,000 raters."""
    return rating_vectors(rating_pairs(read_table(spark, data_dir, "ratings")))
