"""Non-negative matrix factorization of ratings by alternating least squares (ALS).

MLlib sends all ratings of a movie to one task. However, a movie's normal equations need only a few
sums over its ratings, which can be partially aggregated. Ratings are therefore partitioned into
chunks of users, each user having at most one rating per movie. In each iteration, a chunk receives
its movies' factors, solves for its user factors, and emits partial sums. All parameter sets and
folds of a grid search share the same iterations. Rating rows are shuffled only once, to be packed
by chunk. The chunks are then cached, and only the factors and partial sums are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.concurrency import map_concurrently
from reelsift.functions.sampling import hash_bucket
from reelsift.operators.arrays import serialize_arrays, deserialize_arrays
from reelsift.operators.movies.least_squares import Chunk, TrialParams
from reelsift.operators.movies.ratings import PAIR_KEYS
from reelsift.operators.partitioning import (
    PieceSizeLimits,
    group_by_piece,
    repartition_by_piece,
)
from reelsift.operators.tuning import NothingToLearn, GridSearchResult, with_folds
from reelsift.workspace import materialize


class AlsParams(NamedTuple):
    """ALS hyperparameters: the number of latent factors and the regularization parameter."""

    rank: int = 5
    reg_param: float = 0.1


ALS_GRID = tuple(AlsParams(*values) for values in product((3, 5), (0.01, 0.1)))
ALS_PARAMS_SCHEMA = "factor_rank int, reg_param double"
ALS_FOLDS = 3
ALS_ITERATIONS = 5
ALS_SEED = 123
PAIRS_PER_CHUNK = PieceSizeLimits(35_000, 2_000_000)

_NO_FOLD = -1
_MAX_MOVIE_GROUPS = 4_096
# Arrays are serialized as float32 bytes. A row with a null movie_id is shared by all movies.
_PER_MOVIE_SCHEMA = "movie_id bigint, numbers binary"
_PER_CHUNK_SCHEMA = "chunk bigint, movie_ids array<bigint>, packed binary"


@dataclass(frozen=True)
class AlsFactors:
    """A fitted model: ``factors`` by ``user_id``, and ``factors`` by ``movie_id``."""

    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null for a user or movie that the model has not seen."""
        joined = pairs.join(
            self.users.toDF("user_id", "of_user"), "user_id", "left"
        ).join(self.movies.toDF("movie_id", "of_movie"), "movie_id", "left")
        products = F.zip_with("of_user", "of_movie", lambda a, b: a.cast("double") * b)
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return joined.select(*pairs.columns, dot_product.alias("prediction"))


class RatingMatrix:
    """Materialized pairs to factorize. The chunks, and thus the fits, depend only on the data."""

    def __init__(
        self,
        pairs: DataFrame,
        implicit: bool = True,
        chunk_size: PieceSizeLimits = PAIRS_PER_CHUNK,
    ):
        n_pairs = pairs.count()
        if n_pairs == 0:
            raise NothingToLearn("there are no ratings to factorise")
        self.implicit = implicit
        self.n_chunks = chunk_size.fixed_count(n_pairs)
        self.pairs = pairs.select(*PAIR_KEYS, "rating")

    @contextmanager
    def stored_chunks(self, n_folds: int) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per ``chunk``: its ``movie_ids`` and ``packed`` ratings.

        Persisting keeps the partitioning by ``piece``. A checkpoint would lose it and force a
        shuffle in every iteration.
        """

        def pack_chunk(pairs: pa.Table) -> pa.Table:
            chunk = Chunk.of(pairs)
            chunk_id = pairs["piece"][0].as_py()
            movie_ids = chunk.movie_ids.astype(np.int64)
            packed = serialize_arrays(*chunk)
            return pa.table(
                {"chunk": [chunk_id], "movie_ids": [movie_ids], "packed": [packed]}
            )

        partitioned = repartition_by_piece(
            self.pairs, hash_bucket(["user_id"], self.n_chunks), self.n_chunks
        )
        seeded = partitioned.withColumn("seed", F.xxhash64("user_id", F.lit(ALS_SEED)))
        chunks = with_folds(seeded, PAIR_KEYS, max(n_folds, 1)).groupBy("piece")
        packed = repartition_by_piece(
            chunks.applyInArrow(pack_chunk, _PER_CHUNK_SCHEMA),
            F.col("chunk"),
            self.n_chunks,
        )
        cached = packed.sortWithinPartitions("piece").persist()
        try:
            yield cached
        finally:
            cached.unpersist()

    def fit(self, params: AlsParams = AlsParams()) -> AlsFactors:
        """Fit the model on all pairs."""
        with self.stored_chunks(n_folds=0) as chunks:
            return _CrossValidationFits(self, chunks, [params], n_folds=0).factors(
                params
            )

    def tune(
        self, param_grid: Sequence[AlsParams] = ALS_GRID, n_folds: int = ALS_FOLDS
    ) -> tuple[GridSearchResult, AlsFactors]:
        """Return each parameter set's RMSE per fold, and the best model fitted on all pairs.

        A fold's RMSE covers only the pairs whose user and movie also appear in another fold.
        """
        with self.stored_chunks(n_folds) as chunks:
            fits = _CrossValidationFits(self, chunks, param_grid, n_folds)
            search = fits.search()
            return search, fits.factors(search.best)


class _CrossValidationFits:
    """Movie factors for every parameter set, fitted with each fold held out and on all pairs."""

    def __init__(
        self,
        matrix: RatingMatrix,
        chunks: DataFrame,
        param_grid: Sequence[AlsParams],
        n_folds: int,
    ):
        self._matrix = matrix
        self._spark = matrix.pairs.sparkSession
        self._chunks = chunks.select("piece", "packed").groupBy("piece")
        self._rated = materialize(
            chunks.select("chunk", F.explode("movie_ids").alias("movie_id"))
        )
        self._names = list(product(param_grid, range(_NO_FOLD, n_folds)))
        trial_columns = zip(*[(*params, fold_no) for params, fold_no in self._names])
        self._trials = TrialParams(*map(np.array, trial_columns), matrix.implicit)
        self._movies, self._common = None, np.zeros(1)
        for _ in range(ALS_ITERATIONS):
            self._improve_movies()

    def search(self) -> GridSearchResult:
        trials = self._trials

        def compute_errors(
            chunk: Chunk, user_factors: np.ndarray, movie_factors: np.ndarray
        ) -> pa.Table:
            n_scored, sse = trials.held_out_errors(chunk, user_factors, movie_factors)
            return pa.table(
                {"trial": np.arange(len(sse)), "n": n_scored, "squares": sse}
            )

        chunk_errors = self._per_chunk(
            compute_errors, "trial bigint, n bigint, squares double"
        ).where("n > 0")
        rmses = chunk_errors.groupBy("trial").agg(F.sqrt(F.sum("squares") / F.sum("n")))
        fold_rmses = {params: [] for params, _ in self._names}
        for trial_idx, rmse in sorted(rmses.collect()):
            fold_rmses[self._names[trial_idx][0]].append(rmse)
        return GridSearchResult(fold_rmses)

    def factors(self, params: AlsParams) -> AlsFactors:
        shape = self._trials.shape
        trial_idx = self._names.index((params, _NO_FOLD))

        def to_factor_table(ids: np.ndarray, factors: np.ndarray) -> pa.Table:
            offsets = np.arange(len(ids) + 1, dtype=np.int32) * params.rank
            vectors = pa.ListArray.from_arrays(
                offsets, factors[:, trial_idx, : params.rank].ravel()
            )
            return pa.table({"id": ids, "factors": vectors})

        def unpack_movie_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from to_factor_table(
                    batch["movie_id"], _unpack_movie_rows(batch, shape)
                ).to_batches()

        schema = "id bigint, factors array<float>"
        users = self._per_chunk(
            lambda chunk, user_factors, _: to_factor_table(
                chunk.user_ids, user_factors
            ),
            schema,
        )
        movies = self._movies.where("movie_id IS NOT NULL").mapInArrow(
            unpack_movie_factors, schema
        )
        factor_dfs = [
            users.toDF("user_id", "factors"),
            movies.toDF("movie_id", "factors"),
        ]
        return AlsFactors(*map_concurrently(self._spark, materialize, factor_dfs))

    def _improve_movies(self) -> None:
        trials = self._trials
        n_groups = min(self._matrix.n_chunks, _MAX_MOVIE_GROUPS)
        condensed_shape = trials.condense(np.zeros(_system_shape(trials))).shape

        def build_partial_systems(
            chunk: Chunk, user_factors: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            system_batches = map(
                trials.condense,
                trials.systems(chunk, chunk.movies, chunk.users, user_factors),
            )
            common_system = trials.condense(trials.common_system(user_factors))
            return _pack_movie_rows(
                chunk.movie_ids, chain.from_iterable(system_batches), common_system
            )

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            movie_ids, systems, common_system = _sum_by_movie(batches, condensed_shape)
            factors = trials.solve(trials.expand(systems), trials.expand(common_system))
            yield from _pack_movie_rows(
                movie_ids, factors, trials.common_system(factors)
            ).to_batches()

        movie_group = F.array(hash_bucket(["movie_id"], n_groups))
        all_groups = F.sequence(F.lit(0), F.lit(n_groups - 1))
        groups = F.explode(
            F.when(F.col("movie_id").isNull(), all_groups).otherwise(movie_group)
        )
        partial_systems = self._per_chunk(
            build_partial_systems, _PER_MOVIE_SCHEMA
        ).withColumn("group", groups)
        solved = group_by_piece(partial_systems, F.col("group"), n_groups).applyInArrow(
            solve, _PER_MOVIE_SCHEMA
        )
        self._movies = materialize(solved)
        common_rows = self._movies.where("movie_id IS NULL").toArrow()
        self._common = _unpack_movie_rows(common_rows, _system_shape(trials)).sum(
            axis=0, dtype=np.float64
        )

    def _per_chunk(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Solve each chunk's user factors and apply ``func(chunk, user_factors, movie_factors)``."""
        trials = self._trials
        common_system = self._common
        n_chunks = self._matrix.n_chunks

        def process_chunk(chunk_table: pa.Table, movie_factors: np.ndarray) -> pa.Table:
            chunk = Chunk(*deserialize_arrays(chunk_table["packed"][0].as_py()))
            return func(
                chunk,
                trials.user_factors(chunk, movie_factors, common_system),
                movie_factors,
            )

        def process_without_factors(chunk_table: pa.Table) -> pa.Table:
            return process_chunk(chunk_table, np.zeros((0, *trials.shape), np.float32))

        def process_with_factors(
            chunk_table: pa.Table, factor_table: pa.Table
        ) -> pa.Table:
            return process_chunk(
                chunk_table,
                _unpack_movie_rows(factor_table.sort_by("movie_id"), trials.shape),
            )

        if self._movies is None:
            return self._chunks.applyInArrow(process_without_factors, schema)
        factors_by_chunk = group_by_piece(
            self._rated.join(self._movies, "movie_id"), F.col("chunk"), n_chunks
        )
        return self._chunks.cogroup(factors_by_chunk).applyInArrow(
            process_with_factors, schema
        )


def _system_shape(trials: TrialParams) -> tuple[int, int, int]:
    return *trials.shape, trials.shape[1] + 1


def _pack_movie_rows(
    movie_ids: np.ndarray, movie_arrays: Iterable[np.ndarray], common_system: np.ndarray
) -> pa.Table:
    serialized = [
        array.astype(np.float32).tobytes() for array in (*movie_arrays, common_system)
    ]
    return pa.table(
        {"movie_id": pa.array([*movie_ids, None], pa.int64()), "numbers": serialized}
    )


def _unpack_movie_rows(
    rows: pa.Table | pa.RecordBatch, shape: tuple[int, ...]
) -> np.ndarray:
    return np.frombuffer(b"".join(rows["numbers"].to_pylist()), np.float32).reshape(
        -1, *shape
    )


def _sum_by_movie(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the movie ids, the sum of each movie's rows, and the sum of the shared rows."""
    totals = {}
    for batch in batches:
        for movie_id, partial_sum in zip(
            batch["movie_id"].to_pylist(), _unpack_movie_rows(batch, shape)
        ):
            totals[movie_id] = totals.get(movie_id, np.float64(0)) + partial_sum
    common_system = totals.pop(None)
    return (
        np.array(list(totals)),
        np.array(list(totals.values())).reshape(-1, *shape),
        common_system,
    )
