"""Model loading and JPEG scoring helpers shared by the camera jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.messages import is_jpeg
from reelsift.operators.camera.inference import Decoder, score_frames
from reelsift.operators.camera.jpeg import is_oversized, jpeg_to_bitmap
from reelsift.operators.camera.models import (
    ModelLoader,
    onnx_file_loader,
    onnx_table_loader,
)
from reelsift.operators.camera.pictures import decode_bitmap
from reelsift.sources.tables import read_table

Scorer = Callable[[DataFrame], DataFrame]


def load_network(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> ModelLoader:
    """Return an ONNX model loader for ``model_path`` or, if unset, the ``detector_network`` table."""
    if model_path:
        return onnx_file_loader(spark, model_path)
    return onnx_table_loader(read_table(spark, data_dir, "detector_network"))


def build_jpeg_scorer(
    spark: SparkSession,
    model: ModelLoader,
    decoder: Decoder | None = None,
    flag_oversized: bool = False,
) -> Scorer:
    """Build a scorer that drops non-JPEG messages and replaces each payload with a ``tensor``.

    Without a custom ``decoder``, the model receives the full-size image. ``flag_oversized`` adds
    an ``is_oversized`` column to distinguish images too large to decode from corrupt ones.
    """
    image_col = F.col("payload") if decoder else jpeg_to_bitmap(spark, "payload")

    def score(frames: DataFrame) -> DataFrame:
        jpegs = frames.where(is_jpeg("payload")).withColumn("payload", image_col)
        if flag_oversized:
            jpegs = jpegs.withColumn("is_oversized", is_oversized("payload"))
        return score_frames(jpegs, model, decoder or decode_bitmap)

    return score
