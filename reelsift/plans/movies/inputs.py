"""Input loaders for the movie jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.movies.ratings import (
    SPLIT_SEED,
    TrainTestSplit,
    rating_pairs,
    sample_ratings,
    split_pairs,
)
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one rating per user-movie pair and materialize the result for reuse."""
    return materialize(rating_pairs(read_table(spark, data_dir, "ratings")))


def load_split(
    spark: SparkSession,
    data_dir: str,
    sample_percent: int = 100,
    seed: int = SPLIT_SEED,
) -> TrainTestSplit:
    """Split user-movie pairs into training and held-out sets, optionally sampling for quick runs."""
    ratings = sample_ratings(read_table(spark, data_dir, "ratings"), sample_percent)
    return split_pairs(rating_pairs(ratings), seed)
