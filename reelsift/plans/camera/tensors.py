"""Jobs that decode the detector's logged output tensors.

Tensors are reduced to detections before deduplication, so they are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.detections import BOX_FIELDS, corner_detections
from reelsift.functions.messages import encode_reply
from reelsift.operators.camera.detection import select_detection, with_class_details
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table


def confident_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bounding boxes with confidence above 0.5, including overlapping ones."""
    tensors = read_table(spark, data_dir, "frame_tensors")
    return tensors.select(
        "frame_id", F.inline(corner_detections(F.col("tensor")))
    ).distinct()


def detection_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a reply for each tensor: its first confident detection as JSON, or the text ``None``.

    Writes ``replies`` as JSON Lines. Missing or truncated tensors get status 'error' and no reply.
    """
    selected = select_detection(_read_tensors(spark, data_dir)).distinct()
    reply_text = F.when(F.col("status") != "error", encode_reply(F.col("detection")))
    replies = selected.select(
        "frame_id",
        "status",
        "detection.anchor_no",
        "detection.class_id",
        "detection.confidence",
        reply_text.alias("reply_text"),
    )
    return Outputs(spark, output_dir).table("replies", replies, format="json")


def best_detection_center_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's highest-confidence box, decoding tensors as center, size and class scores."""
    selected = select_detection(
        _read_tensors(spark, data_dir), layout="centers", pick="best"
    )
    # Drop nulls with a generator: a filter would be pushed down and decode each tensor twice.
    detections = selected.select(
        "frame_id", F.inline(F.array_compact(F.array("detection")))
    )
    return detections.select(
        "frame_id", "anchor_no", "class_id", "confidence", *BOX_FIELDS
    ).distinct()


def class_sightings_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detection counts, max confidence and first/last seen times by camera and class."""
    by_frame_class = confident_detections(spark, data_dir).groupBy(
        "frame_id", "class_id"
    )
    frame_stats = by_frame_class.agg(
        F.count("*").alias("n_boxes"), F.max("confidence").alias("confidence")
    )
    frames = read_table(spark, data_dir, "frames").select(
        "frame_id", "camera_id", "received_at"
    )
    aggregations = {
        "n_detections": F.sum("n_boxes"),
        "n_frames": F.count("*"),
        "max_confidence": F.max("confidence"),
        "first_seen_at": F.min("received_at"),
        "last_seen_at": F.max("received_at"),
    }
    camera_stats = (
        frame_stats.join(frames.dropDuplicates(["frame_id"]), "frame_id")
        .groupBy("camera_id", "class_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    enriched = with_class_details(
        camera_stats, read_table(spark, data_dir, "object_classes")
    )
    return enriched.select("camera_id", "class_id", "class_name", *aggregations)


def _read_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_tensors").select("frame_id", "tensor")
