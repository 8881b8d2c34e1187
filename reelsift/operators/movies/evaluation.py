"""Recommender evaluation on held-out pairs, with movie-mean and popularity baselines.

Ranking metrics are computed from a split's pairs plus a ``position`` column: the movie's 1-based
rank in that user's recommendations, or null if it is not recommended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.ranking import average_precision, prefix_precision
from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.ratings import TrainTestSplit
from reelsift.operators.movies.top_lists import DEFAULT_TOP_K
from reelsift.operators.ordered import with_row_number, with_preceding_sum
from reelsift.sources.tables import create_local_df
from reelsift.workspace import materialize


def predict_movie_means(split: TrainTestSplit) -> DataFrame:
    """Add the movie's mean training rating, if any, to each held-out pair as ``prediction``."""
    movie_means = split.train.groupBy("movie_id").agg(
        F.avg("rating").alias("prediction")
    )
    return split.held_out.join(materialize(movie_means), "movie_id", "left")


def errors_by_genre(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute regression metrics per genre (``scope`` 'genre') and overall (``scope`` 'all')."""
    genre_names = F.array_except(F.split("genres", r"\|"), F.lit([""]))
    movie_genres = movies.select("movie_id", F.explode(genre_names).alias("genre"))
    per_genre = regression_metrics(
        predictions.join(movie_genres, "movie_id"), by=["genre"]
    )
    overall = regression_metrics(predictions).select(F.lit("all"), F.lit(""), "*")
    return per_genre.select(F.lit("genre").alias("scope"), "*").union(overall)


def rank_by_popularity(train: DataFrame) -> DataFrame:
    """Assign each ``movie_id`` a 1-based ``rank_no``, by descending pair count and then id."""
    order_by = [F.desc("count"), "movie_id"]
    ranked = with_row_number(
        train.groupBy("movie_id").count(), [], order_by, "rank_no", start=1
    )
    return materialize(ranked.drop("count"))


def top_k_popular(train: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows of ``rank_by_popularity`` without ranking the other movies."""
    top_movies = (
        train.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").take(k)
    )
    rows = [(row.movie_id, rank_no) for rank_no, row in enumerate(top_movies, start=1)]
    return create_local_df(train.sparkSession, rows, "movie_id bigint, rank_no bigint")


def positions_in_ranking(
    split: TrainTestSplit,
    ranks: DataFrame,
    drop_seen: bool = False,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Add ``position`` when every user is recommended the top ``k`` of one global movie ranking.

    With ``drop_seen``, a user's training movies are excluded and lower-ranked movies move up.
    """
    ranked = split.pairs.join(ranks, "movie_id", "left")
    position = F.col("rank_no")
    if drop_seen:
        ranked = with_preceding_sum(
            ranked, ["user_id"], ["rank_no"], F.col("trains").cast("int"), "n_seen"
        )
        position -= F.col("n_seen")
    return _with_position(split, ranked, F.when(position <= k, position))


def positions_in_lists(split: TrainTestSplit, recommendations: DataFrame) -> DataFrame:
    """Add each held-out pair's ``position`` in its user's recommended ``movie_ids``."""
    held_out = split.pairs.where("NOT trains").join(recommendations, "user_id", "left")
    position = F.nullifzero(F.array_position("movie_ids", F.col("movie_id")))
    train = _with_position(split, split.pairs.where("trains"), F.lit(None))
    return _with_position(split, held_out, position).union(train)


def ranking_metrics_per_user(positions: DataFrame) -> DataFrame:
    """Compute held-out ranking metrics for each user with both training and held-out pairs.

    The columns are ``n_actual``, ``n_hits``, ``prefix_precision`` and ``average_precision``.
    """
    is_held_out = ~F.col("trains")
    user_stats = positions.groupBy("user_id").agg(
        F.bool_or("trains").alias("has_trained"),
        F.count_if(is_held_out).alias("n_actual"),
        F.sort_array(F.collect_list(F.when(is_held_out, F.col("position")))).alias(
            "hits"
        ),
    )
    hits, n_actual = F.col("hits"), F.col("n_actual")
    return user_stats.where(F.col("has_trained") & (n_actual > 0)).select(
        "user_id",
        "n_actual",
        F.size(hits).cast("bigint").alias("n_hits"),
        prefix_precision(hits, n_actual).alias("prefix_precision"),
        average_precision(hits, n_actual).alias("average_precision"),
    )


def mean_ranking_metrics(user_metrics: DataFrame) -> DataFrame:
    """Average the result of ``ranking_metrics_per_user`` over its ``n_users`` users."""
    return user_metrics.agg(
        F.count("*").alias("n_users"),
        F.avg("prefix_precision").alias("mean_prefix_precision"),
        F.avg("average_precision").alias("mean_average_precision"),
    )


def _with_position(split: TrainTestSplit, df: DataFrame, position: Column) -> DataFrame:
    return df.select(*split.pairs.columns, position.alias("position"))
