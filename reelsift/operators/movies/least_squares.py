"""Per-task alternating least squares (ALS) computations on a bounded chunk of the ratings.

Several trials are fitted at once, so factors are indexed by id, trial and latent dimension.
Lower-rank trials are zero-padded, and ids unseen by a trial have NaN factors. The normal equations
for each id and trial form a rank x (rank + 1) augmented matrix, summed over the id's ratings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_EPSILON = 1e-9
_RATINGS_PER_SEGMENT = 8
_SYSTEMS_PER_BATCH = 8_192


class Chunk(NamedTuple):
    """All ratings for a subset of users, with users and movies indexed in id order."""

    user_ids: np.ndarray
    seeds: np.ndarray
    movie_ids: np.ndarray
    users: np.ndarray
    movies: np.ndarray
    folds: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, pairs: pa.Table) -> "Chunk":
        """Build a chunk from rating pairs, storing indices in the smallest dtype that fits."""
        pairs = pairs.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
        user_ids, first_idx, user_idx = np.unique(
            pairs["user_id"].to_numpy(), True, True
        )
        movie_ids, movie_idx = np.unique(
            pairs["movie_id"].to_numpy(), return_inverse=True
        )
        indices = user_idx, movie_idx, pairs["fold_no"].to_numpy()
        downcast = [
            values.astype(np.min_scalar_type(values.max())) for values in indices
        ]
        seeds = pairs["seed"].to_numpy()[first_idx]
        ratings = pairs["rating"].to_numpy()
        return cls(user_ids, seeds, movie_ids, *downcast, ratings.astype(np.float32))


@dataclass(frozen=True)
class TrialParams:
    """Per-trial rank, regularisation and held-out fold (-1 for none). The loss matches MLlib's."""

    ranks: np.ndarray
    reg_params: np.ndarray
    held_folds: np.ndarray
    implicit: bool

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of one id's factors: (number of trials, maximum rank)."""
        return len(self.ranks), int(self.ranks.max())

    def user_factors(
        self, chunk: Chunk, movie_factors: np.ndarray, gramian: np.ndarray
    ) -> np.ndarray:
        """Solve for user factors, or return seeded initial values if ``movie_factors`` is empty."""
        if len(movie_factors):
            batches = self.systems(chunk, chunk.users, chunk.movies, movie_factors)
            return np.concatenate([self.solve(systems, gramian) for systems in batches])
        multipliers = np.random.default_rng(0).integers(2**63, size=self.shape[1]) | 1
        initial = (chunk.seeds[:, None, None] * multipliers / 2.0**63).astype(
            np.float32
        )
        return initial * (np.arange(self.shape[1]) < self.ranks[:, None])

    def systems(
        self,
        chunk: Chunk,
        rows: np.ndarray,
        columns: np.ndarray,
        fixed_factors: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the chunk's contribution to each row's normal equations, given the column factors.

        Each row's ratings are split into padded, fixed-width segments, each a small matrix product.
        Systems are yielded in order and in batches, as they are several times the factors' size.
        """
        order = np.argsort(rows, kind="stable")
        counts = np.bincount(rows)
        ends = np.cumsum(counts)
        offsets = np.arange(len(rows)) - np.repeat(ends - counts, counts)
        starts = np.flatnonzero(offsets % _RATINGS_PER_SEGMENT == 0)
        fixed_factors = np.nan_to_num(fixed_factors)
        carry = 0
        for batch in self._steps(len(starts)):
            segment_rows = rows[order[starts[batch]]]
            positions = starts[batch, None] + np.arange(_RATINGS_PER_SEGMENT)
            rating_idx = order.take(positions, mode="clip")
            train_mask = chunk.folds[rating_idx][:, None] != self.held_folds[:, None]
            train_mask &= (positions < ends[segment_rows, None])[:, None]
            factors = fixed_factors[columns[rating_idx]].transpose(0, 2, 3, 1)
            partials = self._segment_systems(
                factors, chunk.ratings[rating_idx][:, None], train_mask
            )
            row_starts = np.flatnonzero(np.diff(segment_rows, prepend=-1))
            totals = np.add.reduceat(partials, row_starts)
            totals[0] += carry
            spans_next_batch = positions[-1, -1] + 1 < ends[segment_rows[-1]]
            carry = totals[-1] if spans_next_batch else 0
            yield totals[:-1] if spans_next_batch else totals

    def condense(self, systems: np.ndarray) -> np.ndarray:
        """Pack systems by dropping structural zeros and symmetric duplicates."""
        return systems[..., self._is_essential()]

    def expand(self, condensed: np.ndarray) -> np.ndarray:
        """Restore full systems from the output of ``condense``, or from sums of such outputs."""
        is_essential = self._is_essential()
        systems = np.zeros(
            (*condensed.shape[:-1], *is_essential.shape), condensed.dtype
        )
        systems[..., is_essential] = condensed
        if not self.implicit:
            rows, columns = np.triu_indices(self.shape[1], 1)
            systems[..., columns, rows] = systems[..., rows, columns]
        return systems

    def common_system(self, factors: np.ndarray) -> np.ndarray:
        """Return the Gramian term that these factors add to every system on the opposite side.

        With implicit feedback every user-movie pair counts once, rated or not. With explicit
        feedback the term is zero.
        """
        by_trial = (
            np.nan_to_num(factors).swapaxes(0, 1).astype(np.float64) * self.implicit
        )
        return np.pad(by_trial.swapaxes(1, 2) @ by_trial, ((0, 0), (0, 0), (0, 1)))

    def solve(self, systems: np.ndarray, gramian: np.ndarray) -> np.ndarray:
        """Solve fully aggregated systems for non-negative factors."""
        factors = np.full((len(systems), *self.shape), np.nan, np.float32)
        for batch in self._steps(len(systems)):
            is_seen = systems[batch, :, 0, 0] > 0
            augmented = (systems[batch] + gramian)[is_seen]
            factors[batch][is_seen] = solve_non_negative(
                augmented[..., :-1], augmented[..., -1]
            )
        return factors

    def held_out_errors(
        self, chunk: Chunk, user_factors: np.ndarray, movie_factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trial's count of scored held-out ratings and their sum of squared errors."""
        n_scored = np.zeros(len(self.ranks), np.int64)
        squared_errors = np.zeros(len(self.ranks))
        for trial, fold_no in enumerate(self.held_folds):
            in_fold = chunk.folds == fold_no
            products = (
                user_factors[chunk.users[in_fold], trial]
                * movie_factors[chunk.movies[in_fold], trial]
            )
            errors = products.sum(axis=1, dtype=np.float64) - chunk.ratings[in_fold]
            n_scored[trial], squared_errors[trial] = np.isfinite(
                errors
            ).sum(), np.nansum(errors**2)
        return n_scored, squared_errors

    def _is_essential(self) -> np.ndarray:
        max_rank = self.shape[1]
        ranks = self.ranks[:, None, None]
        rows, columns = np.indices((max_rank, max_rank + 1))
        is_used = (rows < ranks) & ((columns < ranks) | (columns == max_rank)) | (
            rows == columns
        )
        # Implicit systems keep both triangles, as weighted products round differently in each.
        return is_used if self.implicit else is_used & (rows <= columns)

    def _segment_systems(
        self, factors: np.ndarray, ratings: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        n_segments, n_trials, rank, width = factors.shape
        penalty_mask = train_mask & (ratings > 0) if self.implicit else train_mask
        weights, targets = (
            (ratings, 1 + ratings) if self.implicit else (np.float32(1), ratings)
        )
        factors = np.ascontiguousarray(factors)
        weighted = np.empty((n_segments, n_trials, rank + 1, width), np.float32)
        weighted[:, :, :rank] = factors * (weights * train_mask)[:, :, None]
        weighted[:, :, rank] = targets * penalty_mask
        systems = factors @ weighted.swapaxes(2, 3)
        penalties = self.reg_params * penalty_mask.sum(
            axis=2
        ) + _EPSILON * train_mask.any(axis=2)
        systems.reshape(n_segments, n_trials, -1)[:, :, :: rank + 2] += penalties[
            :, :, None
        ]
        return systems

    def _steps(self, n: int) -> list[slice]:
        batch_size = max(1, _SYSTEMS_PER_BATCH // len(self.ranks))
        return [slice(start, start + batch_size) for start in range(0, n, batch_size)]


def solve_non_negative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise ``x A x / 2 - b x`` over ``x >= 0`` for each positive definite ``A`` and its ``b``.

    Uses Murty's principal pivoting method: solve for the free variables, then move the first
    variable that violates the KKT conditions between the free and active sets.
    """
    n_problems, rank = rhs.shape
    solutions = np.zeros_like(rhs)
    is_free = np.ones(rhs.shape, bool)
    pending = np.arange(n_problems)
    for _ in range(2**rank):
        a = matrices[pending]
        b = rhs[pending]
        free = is_free[pending]
        reduced = np.where(free[:, :, None] & free[:, None, :], a, np.eye(rank))
        solutions[pending] = x = np.linalg.solve(reduced, (b * free)[:, :, None])[
            :, :, 0
        ]
        violates_kkt = np.where(free, x, np.einsum("nij,nj->ni", a, x) - b) < -_EPSILON
        unsolved = violates_kkt.any(axis=1)
        if not unsolved.any():
            break
        pending = pending[unsolved]
        is_free[pending, violates_kkt[unsolved].argmax(axis=1)] ^= True
    return solutions.clip(min=0)
