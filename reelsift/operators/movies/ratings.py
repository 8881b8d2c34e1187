"""Deduplicate raw ratings into pairs: one ``rating`` per ``user_id`` and ``movie_id``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import in_sample
from reelsift.operators.ordered import with_row_number
from reelsift.workspace import materialize

PAIR_KEYS = ["user_id", "movie_id"]

SAMPLE_PERCENT, SAMPLE_SEED = 20, 42
TRAIN_PERCENT, SPLIT_SEED = 80, 123
RATERS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class TrainTestSplit:
    """Pairs with a boolean ``trains`` column: true for training rows, false for held-out rows."""

    pairs: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.pairs.where("trains").drop("trains")

    @property
    def held_out(self) -> DataFrame:
        """The held-out evaluation set."""
        return self.pairs.where("NOT trains").drop("trains")


def sample_ratings(
    ratings: DataFrame, percent: int = SAMPLE_PERCENT, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample deterministically, keeping or dropping all rows of a user-movie pair together."""
    return (
        ratings
        if percent >= 100
        else ratings.where(in_sample(PAIR_KEYS, percent, seed))
    )


def is_complete_rating() -> Column:
    """Return whether ``user_id``, ``movie_id`` and ``rating`` are all non-null."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL")


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return the highest rating per user and movie, dropping incomplete rows."""
    return (
        ratings.where(is_complete_rating())
        .groupBy(PAIR_KEYS)
        .agg(F.max("rating").alias("rating"))
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking ties by highest rating.

    A null timestamp is treated as older than any other.
    """
    latest = ratings.groupBy(PAIR_KEYS).agg(
        F.max(F.struct("rated_at", "rating")).alias("latest")
    )
    return latest.select(*PAIR_KEYS, "latest.rating", "latest.rated_at")


def split_pairs(
    pairs: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> TrainTestSplit:
    """Split into train and test sets by pair key, so new ratings never reassign existing pairs."""
    return TrainTestSplit(
        materialize(
            pairs.withColumn("trains", in_sample(PAIR_KEYS, train_percent, seed))
        )
    )


def with_movie_details(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ``movies`` to add ``title``, ``genres`` and an ``is_listed`` match flag."""
    joined = df.join(movies.withColumn("is_listed", F.lit(True)), "movie_id", "left")
    return joined.select(
        *df.columns,
        "title",
        "genres",
        F.col("is_listed").isNotNull().alias("is_listed"),
    )


def rating_vectors(pairs: DataFrame, block_size: int = RATERS_PER_BLOCK) -> DataFrame:
    """Return each movie's raters in id order, ``block_size`` per row, with their count and norm."""
    numbered = with_row_number(pairs, ["movie_id"], ["user_id"], "rater_no")
    block_no = F.floor(F.col("rater_no") / block_size).alias("block_no")
    blocks = materialize(
        numbered.groupBy("movie_id", block_no).agg(
            F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("raters"),
            F.count("*").alias("n_in_block"),
            F.sum(F.col("rating") * F.col("rating")).alias("square_sum"),
        )
    )
    totals = blocks.groupBy("movie_id").agg(
        F.sum("n_in_block").alias("n_raters"), F.sqrt(F.sum("square_sum")).alias("norm")
    )
    vectors = blocks.join(materialize(totals), "movie_id")
    return vectors.select("movie_id", "block_no", "raters", "n_raters", "norm")
