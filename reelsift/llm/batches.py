"""Helpers for processing Arrow data with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 2 << 20


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a string or array column in chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return F.arrow_udf(process_batches, return_type)


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or elements, without splitting a string or list.

    Each value counts as at least 256 toward the chunk size.
    """
    weights = np.maximum(np.diff(get_offsets(values)), 256)
    for start, end in pairwise(run_boundaries(np.cumsum(weights) // size)):
        yield values[start:end]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, then the final end offset, rebased to 0."""
    offsets = _raw_offsets(values).astype(np.int64)
    return offsets - offsets[0]


def get_data_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array."""
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, with ``offsets`` measured in elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_boundaries(keys: np.ndarray) -> list[int]:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    change_indices = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return [0, *change_indices.tolist(), len(keys)] if len(keys) else []


def key_values(batch: pa.RecordBatch, *key_cols: str) -> np.ndarray:
    """Combine numeric columns into a structured array with one comparable key per row."""
    return np.asarray(np.rec.fromarrays([batch[name].to_numpy() for name in key_cols]))


def iter_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. The input must be sorted by ``key_cols``.

    Unlike ``applyInArrow``, this opens no stream per group and lets a task's groups share state.
    """

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = key_values(batch, *key_cols)
            for start, end in pairwise(run_boundaries(keys)):
                yield keys.item(start), batch[start:end]

    for _, group_runs in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([rows for _, rows in group_runs])


def _raw_offsets(values: pa.Array) -> np.ndarray:
    dtype = np.int64 if str(values.type).startswith("large_") else np.int32
    return np.frombuffer(
        values.buffers()[1], dtype, len(values) + 1, values.offset * dtype().nbytes
    )
