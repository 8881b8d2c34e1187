"""Decode, resize and score frames without a shuffle, in batch or streaming queries.

These operators replace the ``payload`` column and pass all others through. A frame that cannot be
decoded gets null results instead of failing the job.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelsift.operators.camera.models import INPUT_SIZE, ModelLoader
from reelsift.operators.camera.pictures import decode_thumbnail

Decoder = Callable[[object], np.ndarray]

_PIXELS_PER_BATCH = 2_000_000


class _DecodedBatch(NamedTuple):
    """A batch of frames, with the original sizes and model inputs of those that were decoded."""

    frames: pa.RecordBatch
    is_decoded: np.ndarray
    sizes: np.ndarray
    inputs: np.ndarray

    def with_results(self, **results: pa.Array) -> pa.RecordBatch:
        """Replace ``payload`` with result columns, given for decoded frames and null otherwise."""
        indices = pa.array(np.cumsum(self.is_decoded) - 1, mask=~self.is_decoded)
        frames = self.frames.drop_columns("payload")
        for name, values in results.items():
            frames = frames.append_column(name, values.take(indices))
        return frames


def preprocess_frames(
    frames_df: DataFrame,
    decoder: Decoder = decode_thumbnail,
    size: tuple[int, int] = INPUT_SIZE,
) -> DataFrame:
    """Add the original ``width`` and ``height``, and ``pixels`` in [0, 1] resized to ``size``."""

    def preprocess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode_in_batches(batches, decoder, size):
            heights, widths = (pa.array(lengths) for lengths in batch.sizes.T)
            pixels = _to_list_array(batch.inputs.astype(np.float32))
            yield batch.with_results(width=widths, height=heights, pixels=pixels)

    return frames_df.mapInArrow(
        preprocess,
        _output_schema(frames_df, "width int, height int, pixels array<float>"),
    )


def score_frames(
    frames_df: DataFrame, load_model: ModelLoader, decoder: Decoder = decode_thumbnail
) -> DataFrame:
    """Add ``tensor``, the flattened model output. Pixels never leave the Python worker."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in _decode_in_batches(batches, decoder, model.input_size):
            outputs = model.run(batch.inputs) if len(batch.inputs) else np.empty((0, 0))
            yield batch.with_results(tensor=_to_list_array(outputs.astype(np.float64)))

    return frames_df.mapInArrow(
        score, _output_schema(frames_df, "tensor array<double>")
    )


def _output_schema(frames_df: DataFrame, result_ddl: str) -> StructType:
    return StructType(
        [*frames_df.drop("payload").schema, *StructType.fromDDL(result_ddl)]
    )


def _decode_in_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder, size: tuple[int, int]
) -> Iterator[_DecodedBatch]:
    cached_sampling = lru_cache(maxsize=16)(_bilinear_sampling)
    batch_size = max(1, _PIXELS_PER_BATCH // (size[0] * size[1]))
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            frames = batch.slice(offset, batch_size)
            is_decoded = np.zeros(len(frames), bool)
            sizes = np.empty((len(frames), 2), np.int32)
            inputs = np.empty((len(frames), *size, 3))
            for row, payload in enumerate(frames["payload"].to_pylist()):
                image = _try_decode(decoder, payload)
                if image is not None:
                    indices, weights = cached_sampling(image.shape[:2], size)
                    inputs[row] = (image.reshape(-1, 3)[indices] * weights).sum(axis=0)
                    is_decoded[row], sizes[row] = True, image.shape[:2]
            yield _DecodedBatch(
                frames, is_decoded, sizes[is_decoded], inputs[is_decoded] / 255
            )


def _try_decode(decoder: Decoder, payload: object) -> np.ndarray | None:
    """Decode a payload; None if null or corrupt. Other errors, like a missing codec, fail the job."""
    try:
        return None if payload is None else decoder(payload)
    except (ValueError, OSError):
        return None


def _bilinear_sampling(
    source: tuple[int, int], target: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the four source indices and weights per target pixel, using half-pixel centers."""

    def get_neighbors(length: int, new_length: int) -> tuple[np.ndarray, np.ndarray]:
        centers = np.clip(
            (np.arange(new_length) + 0.5) * length / new_length - 0.5, 0, length - 1
        )
        low = np.floor(centers)
        bounds = np.array([low, np.ceil(centers)], np.int32)
        return bounds, np.array([1 - (centers - low), centers - low])

    (rows, row_weights), (columns, column_weights) = map(get_neighbors, source, target)
    indices = rows[:, None, :, None] * source[1] + columns[None, :, None, :]
    weights = row_weights[:, None, :, None] * column_weights[None, :, None, :]
    return indices.reshape(4, *target), weights.reshape(4, *target, 1)


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * int(
        np.prod(values.shape[1:])
    )
    return pa.ListArray.from_arrays(offsets, values.ravel())
