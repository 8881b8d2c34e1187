"""Batch jobs for ingesting, throttling and running inference on recorded frames.

Frames are scored before deduplication to avoid shuffling the payloads of a large table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.clock import utc_day
from reelsift.functions.detections import CHANNELS, MIN_CONFIDENCE
from reelsift.functions.messages import is_jpeg
from reelsift.operators.camera.detection import select_detection
from reelsift.operators.camera.inference import Decoder, preprocess_frames, score_frames
from reelsift.operators.camera.models import ModelLoader, linear_model_loader
from reelsift.operators.camera.pictures import decode_thumbnail
from reelsift.operators.camera.throttle import throttle
from reelsift.operators.keyed import deduplicate_by_key
from reelsift.operators.partitioning import repartition_small_scan
from reelsift.plans.camera.inputs import build_jpeg_scorer, load_network
from reelsift.sources.files import exists
from reelsift.sources.loose_files import find_misnamed_frame_files
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize


def frame_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every camera message as 'accepted', 'empty' or 'not_jpeg'.

    Accepted frames are deduplicated and written to ``frames``, so the output directory can serve
    as the data directory of other batch or streaming jobs. If the input is a directory of frame
    files, images whose file names cannot be parsed into IDs are reported as ``stray_files``.
    """
    outputs = Outputs(spark, output_dir)
    frames = read_table(spark, data_dir, "frames")
    outputs.table(
        "frames", deduplicate_by_key(frames, "frame_id").where(is_jpeg("payload"))
    )
    if exists(spark, f"{data_dir}/frames"):
        outputs.report(
            "stray_files", find_misnamed_frame_files(spark, f"{data_dir}/frames")
        )

    n_bytes = F.octet_length("payload").cast("bigint")
    status = (
        F.when(is_jpeg("payload"), "accepted")
        .when(n_bytes > 0, "not_jpeg")
        .otherwise("empty")
    )
    by_frame = frames.groupBy(
        "frame_id",
        "camera_id",
        n_bytes.alias("n_bytes"),
        utc_day("received_at").alias("received_day"),
        status.alias("status"),
    )
    return by_frame.agg(F.count("*").alias("n_copies")).select(
        "frame_id", "camera_id", "n_copies", "n_bytes", "received_day", "status"
    )


def frame_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle each camera to at most 10 fps and count the frames dropped after each kept frame."""
    return throttle(read_table(spark, data_dir, "frames")).drop("gap_ms")


def frame_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize JPEG thumbnails to 8 x 8 and normalize them to [0, 1], marking failures as 'error'."""
    preprocessed = preprocess_frames(_read_jpegs(spark, data_dir).drop("camera_id"))
    status = F.when(F.col("pixels").isNull(), "error").otherwise("ok")
    return preprocessed.dropDuplicates(["frame_id"]).select(
        "frame_id", status.alias("status"), "width", "height", "pixels"
    )


def frame_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelLoader | None = None,
    decoder: Decoder = decode_thumbnail,
) -> DataFrame:
    """Score every decodable JPEG frame, by default with the model in ``detector_weights``.

    Writes ``tensors`` and reports ``undecodable``.
    """
    outputs = Outputs(spark, output_dir)
    model = model or linear_model_loader(
        read_table(spark, data_dir, "detector_weights")
    )
    scored = score_frames(
        _read_jpegs(spark, data_dir).drop("camera_id"), model, decoder
    )
    scored = materialize(scored.dropDuplicates(["frame_id"]))
    outputs.report(
        "undecodable", scored.agg(F.count_if(F.isnull("tensor")).alias("n_frames"))
    )
    return outputs.table("tensors", scored.where(F.col("tensor").isNotNull()))


def frame_network_detection_job(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
    layout: str = "corners",
    pick: str = "first",
    threshold: float = MIN_CONFIDENCE,
    channels: int = CHANNELS,
    model: ModelLoader | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Run a neural detector on full-size images and return at most one detection per frame.

    Writes ``detections``, where truncated or undecodable frames have status 'error'. The detector
    is, in order of precedence, ``model``, the ONNX file at ``model_path``, or the
    ``detector_network`` table. Payloads are decoded with ``decoder`` if given, otherwise with the
    JVM's JPEG codec, in which case images over 2^26 pixels are skipped and marked 'oversized'.
    """
    model = model or load_network(spark, data_dir, model_path)
    scorer = build_jpeg_scorer(spark, model, decoder, flag_oversized=True)
    scored = scorer(_read_jpegs(spark, data_dir))
    selected = select_detection(scored, layout, pick, threshold, channels)
    status = F.when(F.col("is_oversized"), "oversized").otherwise(F.col("status"))
    detections = selected.select(
        "frame_id", "camera_id", status.alias("status"), "detection.*"
    )
    return Outputs(spark, output_dir).table(
        "detections", detections.dropDuplicates(["frame_id"])
    )


def _read_jpegs(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = read_table(spark, data_dir, "frames")
    jpegs = frames.where(is_jpeg("payload")).select("frame_id", "camera_id", "payload")
    return repartition_small_scan(jpegs)
