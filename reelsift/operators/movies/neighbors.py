"""Nearest-neighbour movies by cosine similarity of uncentred, non-negative ratings.

A neighbour table has the columns ``movie_id``, ``rank_no``, ``neighbor_id`` and ``similarity``.
These operators read ``pairs`` more than once, so it should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.ranking import to_fixed_point
from reelsift.operators.ordered import top_k_per_group
from reelsift.operators.overlaps import (
    TilingConfig,
    cosine_similarity,
    item_overlaps,
    item_totals,
)
from reelsift.operators.tiles import COSINE_DECIMALS
from reelsift.workspace import materialize

N_NEIGHBORS = 5
OVERSAMPLING = 200
ACTIVE_USER_RATINGS = 64

_EDGE_COLUMNS = ["movie_id", "neighbor_id", "similarity"]


def pair_similarities(
    pairs: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``n_shared`` raters and ``similarity`` for each co-rated ``movie_a`` < ``movie_b``."""
    entries = _pairs_to_entries(pairs)
    return item_overlaps(entries, item_totals(entries), tiling=tiling).select(
        F.col("item_a").alias("movie_a"),
        F.col("item_b").alias("movie_b"),
        "n_shared",
        cosine_similarity().alias("similarity"),
    )


def nearest_neighbors(
    pairs: DataFrame,
    k: int = N_NEIGHBORS,
    pad_with_zeros: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each rated movie, breaking ties by lowest id.

    With ``pad_with_zeros``, a movie with fewer than ``k`` co-rated movies is padded with the
    lowest remaining ids at similarity 0.
    """
    entries = _pairs_to_entries(pairs)
    totals = item_totals(entries)
    neighbors = _rank_neighbors(_candidate_edges(entries, totals, k, tiling), k)
    return _pad_and_rank(neighbors, totals, k) if pad_with_zeros else neighbors


def approximate_neighbors(
    pairs: DataFrame,
    k: int = N_NEIGHBORS,
    oversampling: int = OVERSAMPLING,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return approximate nearest neighbours, each with its exact similarity.

    The cost per user is quadratic in their rating count, so similarities are first estimated from
    ``sample_entries_dimsum`` to select ``2 * k`` candidates per movie. Only those estimates are
    then corrected to exact values.
    """
    totals = item_totals(_pairs_to_entries(pairs))
    entries = materialize(sample_entries_dimsum(pairs, totals, oversampling))
    sampled = entries.where("boost > 0").selectExpr(
        "owner", "item", "value * boost AS value"
    )
    edges = _candidate_edges(sampled, totals, 2 * k, tiling)
    candidates = materialize(_rank_neighbors(edges, 2 * k).select(_EDGE_COLUMNS))

    active_entries = entries.where("is_active").select(
        "owner", "item", F.struct("weight", "boost")
    )
    corrections = (
        candidates.join(active_entries.toDF("owner", "movie_id", "a"), "movie_id")
        .join(
            active_entries.toDF("owner", "neighbor_id", "b"), ["owner", "neighbor_id"]
        )
        .selectExpr(
            "movie_id", "neighbor_id", "a.weight * b.weight * (1 - a.boost * b.boost)"
        )
    )
    corrected = candidates.union(corrections).groupBy("movie_id", "neighbor_id")
    return _rank_neighbors(corrected.agg(F.sum("similarity").alias("similarity")), k)


def sample_entries_dimsum(
    pairs: DataFrame, totals: DataFrame, oversampling: int
) -> DataFrame:
    """Return entries with a ``boost``: the inverse sampling probability, or 0 if not sampled.

    Applies DIMSUM sampling (Zadeh and Carlsson, 2013) to active users' ratings. The probability
    scales with ``weight``, the rating divided by its movie's norm. Each movie pair then retains
    at most about ``oversampling`` products, however many active raters it shares, and its cosine
    estimate is unbiased with a variance of at most about ``1 / oversampling``.
    """
    active_users = (
        pairs.groupBy("user_id").count().where(F.col("count") >= ACTIVE_USER_RATINGS)
    )
    entries = _pairs_to_entries(
        pairs.join(materialize(active_users), "user_id", "left")
    ).join(totals, "item")
    is_active = F.col("count").isNotNull()
    weight = F.zeroifnull(F.try_divide("value", F.sqrt("square_sum")))
    probability = F.when(
        is_active, F.least(weight * oversampling**0.5, F.lit(1.0))
    ).otherwise(1.0)
    is_sampled = F.xxhash64("owner", "item") / 2.0**64 + 0.5 < probability
    boost = F.when(is_sampled, 1 / probability).otherwise(0.0)
    columns = {"is_active": is_active, "weight": weight, "boost": boost}
    return entries.withColumns(columns).select("owner", "item", "value", *columns)


def refresh_neighbors(
    neighbors: DataFrame,
    pairs: DataFrame,
    changed_pairs: DataFrame,
    k: int = N_NEIGHBORS,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Incrementally update ``neighbors`` to match ``nearest_neighbors(pairs)``.

    ``neighbors`` must be the padded table from before ``changed_pairs``. A movie is stale if its
    ratings or those of a neighbour changed. Other movies keep their neighbours unless a stale
    movie outranks them, so only similarities that involve a stale movie are recomputed, using
    only the users who rated one.
    """
    changed_movies = materialize(changed_pairs.select("movie_id").distinct())
    affected_edges = neighbors.join(
        changed_movies.toDF("neighbor_id"), "neighbor_id", "left_semi"
    )
    stale = materialize(
        changed_movies.union(affected_edges.select("movie_id")).distinct()
    )

    raters = materialize(
        pairs.join(stale, "movie_id", "left_semi").select("user_id").distinct()
    )
    rater_pairs = (
        pairs.join(raters, "user_id", "left_semi")
        .join(stale.withColumn("passive", F.lit(False)), "movie_id", "left")
        .fillna({"passive": True})
    )
    totals = item_totals(_pairs_to_entries(pairs))
    recomputed = _rank_neighbors(
        _candidate_edges(_pairs_to_entries(rater_pairs), totals, k, tiling), k
    )
    unchanged = neighbors.join(stale, "movie_id", "left_anti")
    return _pad_and_rank(recomputed.unionByName(unchanged), totals, k)


def _pairs_to_entries(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"user_id": "owner", "movie_id": "item", "rating": "value"}
    )


def _candidate_edges(
    entries: DataFrame, totals: DataFrame, k: int, tiling: TilingConfig
) -> DataFrame:
    directed_edges = [
        F.struct(
            F.col(movie_col).alias("movie_id"), F.col(neighbor_col).alias("neighbor_id")
        )
        for movie_col, neighbor_col in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    overlaps = item_overlaps(entries, totals, k, tiling)
    return overlaps.select(
        F.inline(F.array(directed_edges)), cosine_similarity().alias("similarity")
    )


def _rank_neighbors(edges: DataFrame, k: int) -> DataFrame:
    order_by = [to_fixed_point("similarity", COSINE_DECIMALS).desc(), "neighbor_id"]
    ranked = top_k_per_group(edges, ["movie_id"], order_by, k)
    return ranked.select("movie_id", "rank_no", "neighbor_id", "similarity")


def _pad_and_rank(edges: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Pad each movie's few edges with zero edges to the ``k`` + 1 lowest ids, then rank them."""
    lowest_ids = [row.item for row in totals.orderBy("item").take(k + 1)]
    zero_edges = totals.select(
        F.col("item").alias("movie_id"),
        F.explode(F.lit(lowest_ids).cast("array<bigint>")).alias("neighbor_id"),
        F.lit(0.0).alias("similarity"),
    )
    padded = edges.select(_EDGE_COLUMNS).union(
        zero_edges.where("movie_id != neighbor_id")
    )
    by_edge = padded.repartition("movie_id").groupBy("movie_id", "neighbor_id")
    return _rank_neighbors(by_edge.agg(F.max("similarity").alias("similarity")), k)
