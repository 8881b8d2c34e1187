"""Serialize NumPy arrays to opaque binary values for Spark to store and shuffle."""

import io

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 8


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays, preserving their dtypes and shapes."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.tell().to_bytes(_SIZE_BYTES) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays``."""
    size = int.from_bytes(data[:_SIZE_BYTES])
    arrays = []
    buffer = io.BytesIO(pa.decompress(data[_SIZE_BYTES:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        arrays.append(np.load(buffer))
    return arrays


def serialize_records(records: np.ndarray) -> bytes:
    """Serialize records without their dtype, grouping bytes by position for better compression."""
    transposed = records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()
    return len(transposed).to_bytes(_SIZE_BYTES) + pa.compress(
        transposed, "zstd", asbytes=True
    )


def deserialize_records(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of ``serialize_records`` as records of ``dtype``."""
    buffer = pa.decompress(
        data[_SIZE_BYTES:], int.from_bytes(data[:_SIZE_BYTES]), "zstd"
    )
    return (
        np.frombuffer(buffer, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
