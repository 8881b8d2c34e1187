"""Streaming jobs for the camera application: frame throttling, detection, and both combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.detections import CHANNELS, MIN_CONFIDENCE, first_detection
from reelsift.functions.messages import encode_reply
from reelsift.operators.camera.detection import (
    TENSOR_LAYOUTS,
    to_overlays,
    select_detection,
)
from reelsift.operators.camera.models import linear_model_loader, onnx_file_loader
from reelsift.operators.camera.pictures import decode_thumbnail
from reelsift.operators.camera.thresholds import (
    COUNT_SCHEMA,
    THRESHOLD_PERCENTS,
    count_boxes_by_threshold,
    frame_counts,
    summed_counts,
)
from reelsift.operators.camera.throttle import throttle_by_arrival
from reelsift.operators.keyed import (
    deduplicate_by_key,
    materialize_lookup,
    prefilter_by_keys,
)
from reelsift.operators.partitioning import repartition_small_scan
from reelsift.plans.camera.inputs import Scorer, build_jpeg_scorer, load_network
from reelsift.sources.outputs import Outputs
from reelsift.sources.schemas import SCHEMAS
from reelsift.sources.tables import read_table, stream_table
from reelsift.streaming.batches import Arrivals, run_batches
from reelsift.workspace import materialize

_DETECTIONS_SCHEMA = (
    "frame_id bigint, camera_id bigint, status string, "
    "ymin double, xmin double, ymax double, xmax double, confidence double, class_id bigint"
)
_REPLIES_SCHEMA = "frame_id bigint, camera_id bigint, reply_text string"
_OVERLAYS_SCHEMA = (
    "frame_id bigint, camera_id bigint, confidence double, "
    "x double, y double, width double, height double, class_name string, link_url string"
)


class FrameThrottler:
    """Rate-limits a frame stream, tracking the ``sent_at`` of each camera's last kept frame.

    Deduplication needs no extra state: a duplicate is never far enough past that timestamp to be
    kept.
    """

    def __init__(self, outputs: Outputs, job_name: str):
        self._marks = outputs.stored(
            f"last_kept/{job_name}",
            "camera_id bigint, sent_at timestamp",
            lambda df: df.groupBy("camera_id").agg(F.max("sent_at").alias("sent_at")),
        )

    def kept(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Throttle a micro-batch and update the per-camera state.

        Returns each kept frame's ``frame_id`` and the ``gap_ms`` since the previous kept frame.
        """
        throttled_df = materialize(
            throttle_by_arrival(batch_df, self._marks.read(before=batch_id))
        )
        self._marks.write(batch_id, throttled_df)
        return throttled_df.select("frame_id", "gap_ms")


def frame_detection_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
    full_pictures: bool = False,
    layout: str = "corners",
    pick: str = "first",
    threshold: float = MIN_CONFIDENCE,
    channels: int = CHANNELS,
) -> DataFrame:
    """Emit one reply per JPEG frame, with its first detection above ``threshold`` or ``None``.

    Writes ``detections``, where undecodable frames have status 'error', and ``replies`` as JSON
    Lines. ``model_path`` points to an ONNX model to use instead of ``detector_weights``. If
    ``full_pictures`` is set, the full JPEGs are decoded; otherwise their thumbnails are used.
    """
    outputs = Outputs(spark, output_dir)
    detections_table = outputs.stored("detections", _DETECTIONS_SCHEMA)
    replies_table = outputs.stored("replies", _REPLIES_SCHEMA, format="json")
    deduplicator = Arrivals(outputs, "detections", "frame_id", "received_at")
    scorer = _load_scorer(spark, data_dir, model_path, full_pictures)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        detections_df = select_detection(
            scorer(repartition_small_scan(batch_df)), layout, pick, threshold, channels
        )
        new_frames_df = deduplicator.first_seen(detections_df, batch_id)
        decoded_df = new_frames_df.where("status != 'error'")
        replies_table.write(
            batch_id,
            decoded_df.withColumn("reply_text", encode_reply(F.col("detection"))),
        )
        detections_table.write(batch_id, new_frames_df.select("*", "detection.*"))

    return run_batches(
        stream_table(spark, data_dir, "frames"), process_batch, detections_table, every
    )


def detection_threshold_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
    layout: str = "corners",
    threshold: float = MIN_CONFIDENCE,
    channels: int = CHANNELS,
) -> DataFrame:
    """Score frames with the neural detector and count detections at thresholds from 10% to 90%.

    Writes per-camera ``threshold_counts``, and ``replies`` as JSON Lines, each with the first
    detection above ``threshold`` or ``None``. Truncated and undecodable images are skipped.
    Images over 2^26 pixels are not scored; every occurrence is recorded in ``oversized_frames``.
    ``model_path`` points to an ONNX model to use instead of ``detector_network``.
    """
    outputs = Outputs(spark, output_dir)
    counts_table = outputs.stored("threshold_counts", COUNT_SCHEMA, summed_counts)
    replies_table = outputs.stored("replies", _REPLIES_SCHEMA, format="json")
    deduplicator = Arrivals(outputs, "threshold_counts", "frame_id", "received_at")
    oversized_table = outputs.stored(
        "oversized_frames", "frame_id bigint, camera_id bigint, received_at timestamp"
    )
    scorer = build_jpeg_scorer(
        spark, load_network(spark, data_dir, model_path), flag_oversized=True
    )
    min_threshold = min(threshold, min(THRESHOLD_PERCENTS) / 100)
    candidate_boxes = TENSOR_LAYOUTS[layout](F.col("tensor"), min_threshold, channels)
    reply_detection = first_detection(
        F.filter("found", lambda box: box["confidence"] > threshold)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer(repartition_small_scan(batch_df)).where(
            "tensor IS NOT NULL OR is_oversized"
        )
        results_df = scored_df.withColumn(
            "found", F.coalesce(candidate_boxes, F.array())
        ).select(
            "frame_id",
            "camera_id",
            "received_at",
            encode_reply(reply_detection).alias("reply_text"),
            count_boxes_by_threshold(F.col("found")).alias("boxes_by_threshold"),
            "is_oversized",
        )
        results_df = materialize(results_df)
        oversized_table.write(batch_id, results_df.where("is_oversized"))
        decoded_df = results_df.where("NOT is_oversized").drop("is_oversized")
        new_frames_df = deduplicator.first_seen(decoded_df, batch_id)
        replies_table.write(batch_id, new_frames_df)
        counts_table.write(batch_id, frame_counts(new_frames_df))

    return run_batches(
        stream_table(spark, data_dir, "frames"), process_batch, counts_table, every
    )


def frame_throttle_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Throttle each camera to at most ten frames per second, processing frames in arrival order.

    Writes ``kept_frames``, including payloads.
    """
    outputs = Outputs(spark, output_dir)
    kept_frames_table = outputs.stored(
        "kept_frames", f"{SCHEMAS['frames']}, gap_ms double"
    )
    throttler = FrameThrottler(outputs, "kept_frames")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gaps_df = materialize_lookup(throttler.kept(batch_df, batch_id))
        kept_frames_table.write(
            batch_id, deduplicate_by_key(batch_df, "frame_id").join(gaps_df, "frame_id")
        )

    frames_df = stream_table(spark, data_dir, "frames", whole_backlog=True)
    return run_batches(frames_df, process_batch, kept_frames_table, every).drop(
        "received_at", "payload"
    )


def camera_to_overlay_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
    full_pictures: bool = False,
    layout: str = "corners",
    pick: str = "first",
    threshold: float = MIN_CONFIDENCE,
    channels: int = CHANNELS,
) -> DataFrame:
    """Throttle frames, detect objects in the kept frames, and return bounding boxes in pixels.

    Writes ``overlays``. The model and decoder are selected as in ``frame_detection_stream_job``.
    """
    outputs = Outputs(spark, output_dir)
    overlays_table = outputs.stored("overlays", _OVERLAYS_SCHEMA)
    throttler = FrameThrottler(outputs, "overlays")
    scorer = _load_scorer(spark, data_dir, model_path, full_pictures)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        throttled_df = throttler.kept(batch_df, batch_id)
        # Avoid shuffling payloads, at the cost of also scoring dropped frames in very large batches.
        scored_df = scorer(
            prefilter_by_keys(
                repartition_small_scan(batch_df), throttled_df, "frame_id"
            )
        )
        detections_df = materialize(
            select_detection(scored_df, layout, pick, threshold, channels)
        )
        detected_df = (
            detections_df.where("status = 'detected'")
            .distinct()
            .join(throttled_df, "frame_id")
        )
        cameras_df = read_table(spark, data_dir, "cameras")
        classes_df = read_table(spark, data_dir, "object_classes")
        overlays_table.write(batch_id, to_overlays(detected_df, cameras_df, classes_df))

    frames_df = stream_table(spark, data_dir, "frames", whole_backlog=True)
    return run_batches(frames_df, process_batch, overlays_table, every)


def _load_scorer(
    spark: SparkSession, data_dir: str, model_path: str | None, full_pictures: bool
) -> Scorer:
    if model_path:
        model_loader = onnx_file_loader(spark, model_path)
    else:
        model_loader = linear_model_loader(
            read_table(spark, data_dir, "detector_weights")
        )
    return build_jpeg_scorer(
        spark, model_loader, None if full_pictures else decode_thumbnail
    )
