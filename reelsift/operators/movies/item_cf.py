"""Item-based collaborative filtering: predictions and recommendations from precomputed neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.ranking import to_fixed_point
from reelsift.operators.keyed import join_and_repartition
from reelsift.operators.movies.ratings import PAIR_KEYS
from reelsift.operators.ordered import top_k_per_group
from reelsift.operators.partitioning import PieceSizeLimits

N_RECOMMENDATIONS = 10
SCORE_DECIMALS = 6
VOTES_PER_TASK = PieceSizeLimits(10_000, 500_000)


def with_neighbor_ratings(
    pairs: DataFrame, train: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Join each pair to its movie's neighbors and add the user's ``neighbor_rating``, if any.

    A pair whose movie has no neighbors keeps one row.
    """
    neighbor_ratings = train.withColumnsRenamed(
        {"movie_id": "neighbor_id", "rating": "neighbor_rating"}
    )
    return pairs.join(neighbors, "movie_id", "left").join(
        neighbor_ratings, ["user_id", "neighbor_id"], "left"
    )


def predict_per_user(
    pairs: DataFrame, train: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Add the similarity-weighted mean of the user's ratings of the movie's neighbors.

    ``n_used`` counts the rated neighbors with positive similarity. If there are none,
    ``prediction`` is null.
    """
    similarity = F.col("similarity")
    neighbor_rating = F.col("neighbor_rating")
    is_used = (similarity > 0) & neighbor_rating.isNotNull()
    rated_neighbors = with_neighbor_ratings(pairs, train, neighbors).where(is_used)
    # Most neighbors are unrated, so shuffle one placeholder row per pair instead of those rows.
    by_pair = rated_neighbors.unionByName(pairs, allowMissingColumns=True).groupBy(
        *PAIR_KEYS, "rating"
    )
    return by_pair.agg(
        F.count(similarity).cast("int").alias("n_used"),
        (F.sum(similarity * neighbor_rating) / F.sum(similarity)).alias("prediction"),
    )


def predict_per_movie(
    pairs: DataFrame, train: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Compute one ``prediction`` per movie, aggregated over the users of its ``n_pairs`` pairs.

    Neighbors that a user did not rate count in the denominator, which biases predictions toward 0.
    ``true_rating`` is the rating from the user with the lowest id.
    """
    weighted_sum = F.sum(F.col("similarity") * F.col("neighbor_rating"))
    neighbor_ratings = with_neighbor_ratings(pairs, train, neighbors)
    return neighbor_ratings.groupBy("movie_id").agg(
        F.count_if(F.coalesce("rank_no", F.lit(1)) == 1).alias("n_pairs"),
        F.min_by("rating", "user_id").alias("true_rating"),
        F.try_divide(weighted_sum, F.sum("similarity")).alias("prediction"),
    )


def recommend_from_neighbors(
    pairs: DataFrame, neighbors: DataFrame, k: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``k`` unrated movies, with ``rank_no`` and ``score``.

    Each rating contributes a vote of rating times similarity to every neighbor of its movie. Few
    votes share a user and movie, so the aggregation state holds nearly all of them. Votes are
    therefore partitioned by user, then summed and ranked in bounded-size partitions. Even the most
    active user has only one score per movie. Both inputs are scanned more than once.
    """
    # A self-edge on each candidate adds -inf to its score, excluding it for users who rated it.
    exclusion_edges = neighbors.selectExpr(
        "neighbor_id AS movie_id", "neighbor_id", "true AS is_veto"
    )
    similarity_edges = neighbors.selectExpr(
        "movie_id", "neighbor_id", "similarity", "false AS is_veto"
    )
    edges = similarity_edges.unionByName(
        exclusion_edges.distinct(), allowMissingColumns=True
    )
    vote = F.when(F.col("is_veto"), float("-inf")).otherwise(
        F.col("rating") * F.col("similarity")
    )

    n_partitions = VOTES_PER_TASK.count(
        pairs.sparkSession, _max_vote_count(pairs, neighbors)
    )
    by_user = join_and_repartition(pairs, edges, "movie_id", "user_id", n_partitions)
    votes = by_user.select(
        "user_id", F.col("neighbor_id").alias("movie_id"), vote.alias("score")
    )
    scores = votes.groupBy(PAIR_KEYS).agg(F.sum("score").alias("score"))
    order_by = [to_fixed_point("score", SCORE_DECIMALS).desc(), "movie_id"]
    top_k = top_k_per_group(scores.where("score > 0"), ["user_id"], order_by, k)
    return top_k.select("user_id", "rank_no", "movie_id", "score")


def _max_vote_count(pairs: DataFrame, neighbors: DataFrame) -> int:
    """Return an upper bound on votes: each pair yields one per neighbor, plus one exclusion."""
    (max_neighbors,) = (
        neighbors.groupBy("movie_id").count().agg(F.zeroifnull(F.max("count"))).first()
    )
    return pairs.count() * (max_neighbors + 1)
