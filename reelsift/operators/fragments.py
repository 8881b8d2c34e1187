"""Split wide rows into small binary fragments for transfer to a Python worker.

Spark sends thousands of rows per Arrow batch, so with wide rows a task's memory usage grows with
the table. Fragments are small enough that a full batch takes only a few megabytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

FRAGMENT_SCHEMA = "fragment_no bigint, fragment binary"

_FRAGMENT_BYTES = 512


def fragment_rows(keys: pa.RecordBatch, payloads: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize each ``payloads`` row into fragments, each paired with that row's ``keys``."""
    serialized_rows = [payloads.slice(i, 1).serialize() for i in range(len(payloads))]
    row_sizes = np.array([row.size for row in serialized_rows])
    fragment_counts = -(-row_sizes // _FRAGMENT_BYTES)
    row_idx = np.arange(len(serialized_rows)).repeat(fragment_counts)
    fragment_nos = (
        np.arange(len(row_idx))
        - (np.cumsum(fragment_counts) - fragment_counts)[row_idx]
    )
    starts = (np.cumsum(row_sizes) - row_sizes)[
        row_idx
    ] + fragment_nos * _FRAGMENT_BYTES
    offsets = pa.array(np.append(starts, row_sizes.sum()), pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(b"".join(serialized_rows))]
    fragments = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    fragment_keys = keys.take(row_idx).append_column(
        "fragment_no", pa.array(fragment_nos)
    )
    return fragment_keys.append_column("fragment", fragments)


def reassemble_rows(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row at a time from fragments sorted by unique ``key_cols`` and fragment number."""
    fragments = (
        fragment
        for batch in batches
        for fragment in zip(
            *[_to_pylist(batch[name]) for name in (*key_cols, "fragment")]
        )
    )
    for key, row_fragments in groupby(fragments, lambda fragment: fragment[:-1]):
        row = pa.ipc.read_record_batch(
            b"".join([fragment[-1] for fragment in row_fragments]), schema
        )
        yield pa.record_batch(
            [*([value] for value in key), *row.columns], [*key_cols, *schema.names]
        )


def _to_pylist(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()
