"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

The hash family is from Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal
LSH for Angular Distance", 2015.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np

N_AXES = 64
_N_ROTATIONS = 3
_VECTORS_PER_BUCKET = 1 / 512
_N_TRIAL_PAIRS = 4000
# Three Hadamard butterfly stages fused into one matrix. Its top-left blocks give fewer stages.
_HADAMARD_MATRIX = reduce(np.kron, [np.array([[1, 1], [1, -1]], np.float32)] * 3)


@dataclass(frozen=True)
class CrossPolytope:
    """LSH tables whose buckets combine one vertex per polytope, with dimensions set by ``axes``."""

    axes: tuple[int, ...]
    n_tables: int
    n_probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, cosine: float, recall: float) -> "CrossPolytope":
        """Build an index tuned to the target ``recall`` for pairs with similarity ``cosine``.

        The bucket count grows with ``n_vectors`` so that unrelated vectors rarely collide. The
        number of tables compensates for the lost recall, based on a single table's miss rate on
        simulated pairs.
        """
        n_buckets = max(n_vectors, 1) / _VECTORS_PER_BUCKET
        n_full_polytopes = int(math.log(n_buckets, 2 * N_AXES))
        last_axes = max(
            round(n_buckets / (2 * N_AXES) ** n_full_polytopes / 2), cls.n_probes
        )
        single_table = cls((N_AXES,) * n_full_polytopes + (last_axes,), n_tables=1)
        rng = np.random.default_rng(0)
        base, orthogonal = np.linalg.qr(
            rng.normal(size=(_N_TRIAL_PAIRS, 4 * N_AXES, 2))
        ).Q.T
        neighbors = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        left, right = (
            single_table.probes(vectors.T)[:, 0] for vectors in (base, neighbors)
        )
        n_missed = np.sum(
            ~(probes_home_bucket(left, right) | probes_home_bucket(right, left))
        )
        miss_rate = (n_missed + 1) / (_N_TRIAL_PAIRS + 2)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe: home bucket, then nearest ones.

        A key encodes the vector's dimensionality, the table index and the vertices. Unlike a hash
        of those values, it never merges two buckets, and its unused high bytes compress well.
        """
        n_vectors, n_dimensions = vectors.shape
        padded_dim = max(N_AXES, 1 << (n_dimensions - 1).bit_length())
        padded = np.zeros((padded_dim, n_vectors), np.float32)
        padded[:n_dimensions] = vectors.T
        table_keys = [
            self._probe(padded, table, n_dimensions) for table in range(self.n_tables)
        ]
        return np.stack(table_keys, axis=1).view(np.int64)

    def _probe(self, padded: np.ndarray, table: int, n_dimensions: int) -> np.ndarray:
        """Find the lowest-cost keys for one table by beam search, adding one hash at a time.

        A vertex's cost is the squared gap between its projection and the nearest vertex's.
        """
        rng = np.random.default_rng([self.seed, table, n_dimensions])
        n_vectors = padded.shape[1]
        keys = np.full((n_vectors, 1), n_dimensions * self.n_tables + table, np.uint64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for n_axes in self.axes:
            vertices, projections = _nearest_vertices(
                random_rotation(padded, rng)[:n_axes], self.n_probes
            )
            vertex_costs = (projections[:, :1] - projections) ** 2
            keys = (keys[:, :, None] * (2 * n_axes) + vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + vertex_costs[:, None]).reshape(n_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best_indices, axis=1)
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return keys


def probes_home_bucket(
    query_probes: np.ndarray, candidate_probes: np.ndarray
) -> np.ndarray:
    """Check, for each pair in one table, whether the query probes the candidate's home bucket."""
    return (query_probes == candidate_probes[:, :1]).any(axis=1)


def random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate column vectors with three rounds of random sign flips and fast Hadamard transforms."""
    dim = len(columns)
    for _ in range(_N_ROTATIONS):
        signs = rng.choice([-1, 1], (dim, 1)) / math.sqrt(dim)
        columns = _fast_hadamard(columns * signs.astype(np.float32))
    return columns


def _fast_hadamard(columns: np.ndarray) -> np.ndarray:
    dim, n_blocks = len(columns), 1
    while n_blocks < dim:
        radix = min(len(_HADAMARD_MATRIX), dim // n_blocks)
        columns = _HADAMARD_MATRIX[:radix, :radix] @ columns.reshape(
            n_blocks, radix, -1
        )
        n_blocks *= radix
    return columns.reshape(dim, -1)


def _nearest_vertices(columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's ``n`` nearest vertices (signed axes) and its projections onto them."""
    magnitudes = np.abs(columns.T, order="C")
    rows = np.arange(len(magnitudes))
    vertices = np.empty((len(rows), n), np.uint64)
    projections = np.empty((len(rows), n), np.float32)
    for rank in range(n):
        axes = magnitudes.argmax(axis=1)
        vertices[:, rank] = 2 * axes + (columns[axes, rows] < 0)
        projections[:, rank] = magnitudes[rows, axes]
        magnitudes[rows, axes] = -1
    return vertices, projections
