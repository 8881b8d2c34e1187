"""Top-k recommendations from a matrix factorisation, without a user-movie cross join.

Each task multiplies batches of users by a broadcast block of movies, starting with the movies
that rank highest in any factor. Factors are non-negative, so the per-factor maxima of the unscored
movies give an upper bound on their scores, and most searches stop after a few hundred movies
(Fagin's threshold algorithm). Rated movies are masked before selection, so a user with thousands
of ratings still gets a full list. Results from multiple blocks are merged.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import hash_bucket
from reelsift.operators.movies.factorization import AlsFactors
from reelsift.operators.partitioning import block_count, repartition_small_scan
from reelsift.workspace import materialize

DEFAULT_TOP_K = 100
MOVIES_PER_BLOCK = 1_000_000

_SCORES_PER_BATCH = 1_000_000
_GROWTH_FACTOR = 8
_TOP_K_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float32()),
    }
)


def recommend_top_k(
    factors: AlsFactors,
    k: int = DEFAULT_TOP_K,
    exclude: DataFrame | None = None,
    movies_per_block: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` ``movie_ids`` and their ``scores`` per ``user_id``, highest score first.

    ``exclude`` holds the pairs that must not be recommended. A catalogue of more than
    ``movies_per_block`` movies is broadcast and searched one block at a time.
    """
    users = repartition_small_scan(factors.users)
    if exclude is not None:
        # Repartition first: in a large table each task has only a pair or two per user, so map-side
        # aggregation would sort the whole partition and shuffle more bytes than the raw pairs.
        by_user = (
            exclude.select("user_id", "movie_id")
            .repartition("user_id")
            .groupBy("user_id")
        )
        seen = by_user.agg(F.collect_list("movie_id").alias("seen"))
        users = users.join(seen, "user_id", "left")
    n_blocks = block_count(factors.movies.count(), movies_per_block)
    if n_blocks == 1:
        return _search_top_k(users, factors.movies, k)
    block_id = hash_bucket(["movie_id"], n_blocks)
    blocks = (factors.movies.where(block_id == i) for i in range(n_blocks))
    partial_top_k = [materialize(_search_top_k(users, movies, k)) for movies in blocks]
    return _merge_top_k(reduce(DataFrame.union, partial_top_k), k)


def _search_top_k(users: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    broadcast_movies = users.sparkSession.sparkContext.broadcast(
        _sort_by_best_factor_rank(movies.toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_for_block(
                pa.table(batch), broadcast_movies.value, k
            ).to_batches()

    return users.mapInArrow(
        search_partition, "user_id bigint, movie_ids array<bigint>, scores array<float>"
    )


def _sort_by_best_factor_rank(movies: pa.Table) -> pa.Table:
    """Sort movies by their best rank in any single factor."""
    if not movies:
        return movies
    movies = movies.sort_by("movie_id")
    factors = _to_matrix(movies["factors"].combine_chunks())
    best_rank = np.argsort(np.argsort(-factors, axis=0), axis=0).min(axis=1)
    return movies.take(np.argsort(best_rank, kind="stable")).combine_chunks()


def _merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    candidates = F.flatten(F.collect_list(F.arrays_zip("scores", "movie_ids")))
    top_k = F.slice(F.sort_array(candidates, asc=False), 1, k)
    merged = partial_top_k.groupBy("user_id").agg(top_k.alias("best"))
    return merged.select("user_id", "best.movie_ids", "best.scores")


def _top_k_for_block(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    if not users or not movies:
        return _TOP_K_SCHEMA.empty_table()
    factors = _to_matrix(movies["factors"].combine_chunks())
    results, n_candidates = [], _GROWTH_FACTOR * k
    while users:
        (candidates,) = movies.slice(0, n_candidates).to_batches()
        remaining_max = (
            factors[n_candidates:].max(axis=0) if n_candidates < len(movies) else None
        )
        pending = []
        for batch in users.to_batches(max(1, _SCORES_PER_BATCH // len(candidates))):
            top_k, kth_scores = _top_k_for_batch(
                batch, candidates, min(k, len(candidates))
            )
            upper_bound = (
                -np.inf
                if remaining_max is None
                else _to_matrix(batch["factors"]) @ remaining_max
            )
            results.append(top_k.filter(kth_scores >= upper_bound))
            pending.append(batch.filter(kth_scores < upper_bound))
        users = pa.Table.from_batches(pending).combine_chunks()
        n_candidates = _GROWTH_FACTOR * n_candidates
    return pa.Table.from_batches(results).combine_chunks()


def _top_k_for_batch(
    users: pa.RecordBatch, movies: pa.RecordBatch, k: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each user's top-k list and ``k``-th score, which is ``-inf`` for shorter lists."""
    # Sum in double precision so that scores do not depend on the user's position in the batch.
    scores_f64 = (
        _to_matrix(users["factors"]).astype(np.float64)
        @ _to_matrix(movies["factors"]).T
    )
    scores = scores_f64.astype(np.float32)
    if "seen" in users.schema.names:
        movie_idx = pc.index_in(users["seen"].flatten(), movies["movie_id"])
        user_idx = users["seen"].value_parent_indices().filter(movie_idx.is_valid())
        scores[user_idx.to_numpy(), movie_idx.drop_null().to_numpy()] = -np.inf

    rows = np.arange(len(users))[:, None]
    top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
    top_idx = top_idx[rows, np.argsort(-scores[rows, top_idx], axis=1)]
    top_scores = scores[rows, top_idx]
    is_allowed = top_scores > -np.inf
    offsets = np.append(0, np.cumsum(is_allowed.sum(axis=1))).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[is_allowed])
        for values in (movies["movie_id"].to_numpy()[top_idx], top_scores)
    ]
    return (
        pa.record_batch([users["user_id"], *list_arrays], schema=_TOP_K_SCHEMA),
        top_scores[:, -1],
    )


def _to_matrix(factors: pa.ListArray) -> np.ndarray:
    return factors.flatten().to_numpy().reshape(len(factors), -1)
