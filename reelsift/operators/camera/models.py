"""Detection model loaders. Each task calls a loader once to get its own ``Network``."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.files import copy_file
from reelsift.sources.tables import collect_bounded
from reelsift.workspace import new_scratch_path

INPUT_SIZE = (8, 8)
MAX_LINEAR_OUTPUTS = 10_000


class Network(NamedTuple):
    """A loaded model. ``run`` maps RGB images (NHWC, values in [0, 1]) to one output row each."""

    input_size: tuple[int, int]
    run: Callable[[np.ndarray], np.ndarray]


ModelLoader = Callable[[], Network]


def linear_model_loader(
    weights_df: DataFrame, input_size: tuple[int, int] = INPUT_SIZE
) -> ModelLoader:
    """Return a linear model loader from a table of ``bias`` and ``weights`` per ``output_no``."""
    rows = collect_bounded(weights_df, MAX_LINEAR_OUTPUTS, "outputs")
    rows.sort(key=lambda row: row.output_no)
    weights = np.array([row.weights for row in rows])
    biases = np.array([row.bias for row in rows])

    def run(images: np.ndarray) -> np.ndarray:
        # Multiply per image so that floating-point rounding never depends on the rest of the batch.
        return (weights @ images.reshape(len(images), -1, 1))[:, :, 0] + biases

    return lambda: Network(input_size, run)


def onnx_file_loader(spark: SparkSession, path: str) -> ModelLoader:
    """Return a loader for an ONNX model file. Requires ``onnxruntime`` on the executors.

    The model must accept fixed-size float images, channels-first or channels-last, with a batch
    size of 1 or a dynamic batch size. Its first output must be channels x anchors for each image.
    """
    # Spark distributes files by name, so copy the model to a unique name to avoid collisions.
    staged_path = f"{new_scratch_path(spark, 'model')}.onnx"
    copy_file(spark, path, staged_path)
    spark.sparkContext.addFile(staged_path)
    return lambda: _load_onnx(SparkFiles.get(staged_path.rpartition("/")[2]))


def onnx_table_loader(models_df: DataFrame) -> ModelLoader:
    """Return a loader for a table's single ``onnx_file``; see ``onnx_file_loader`` for requirements."""
    (row,) = collect_bounded(models_df, 1, "network")
    model_bytes = bytes(row.onnx_file)
    return lambda: _load_onnx(model_bytes)


def _load_onnx(path_or_bytes: str | bytes) -> Network:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    session = onnxruntime.InferenceSession(path_or_bytes, options)
    (model_input,) = session.get_inputs()
    batch_size, *shape = model_input.shape
    channels_first = shape[0] == 3

    def run(images: np.ndarray) -> np.ndarray:
        inputs = (images.transpose(0, 3, 1, 2) if channels_first else images).astype(
            np.float32
        )
        batches = inputs[:, None] if batch_size == 1 else [inputs]
        outputs = [session.run(None, {model_input.name: batch})[0] for batch in batches]
        return np.concatenate(outputs).reshape(len(images), -1)

    return Network(tuple(shape[1:] if channels_first else shape[:2]), run)
