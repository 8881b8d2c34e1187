"""Extract detections from tensors and replies, and convert them to camera display overlays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.detections import (
    CHANNELS,
    MIN_CONFIDENCE,
    center_detections,
    corner_detections,
    detection_status,
    first_detection,
    most_confident,
)
from reelsift.functions.messages import NO_DETECTION, parse_reply

TENSOR_LAYOUTS = {"corners": corner_detections, "centers": center_detections}
SELECTION_STRATEGIES = {"first": first_detection, "best": most_confident}


def select_detection(
    tensors_df: DataFrame,
    layout: str = "corners",
    pick: str = "first",
    threshold: float = MIN_CONFIDENCE,
    channels: int = CHANNELS,
) -> DataFrame:
    """Replace ``tensor`` with ``status`` and at most one ``detection``."""
    detections_df = tensors_df.withColumn(
        "found", TENSOR_LAYOUTS[layout](F.col("tensor"), threshold, channels)
    )
    return detections_df.select(
        *tensors_df.drop("tensor").columns,
        detection_status(F.col("found")).alias("status"),
        SELECTION_STRATEGIES[pick](F.col("found")).alias("detection"),
    )


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Parse ``reply_text`` into ``detection`` and ``status`` ('detected', 'none' or 'invalid')."""
    status = (
        F.when(F.col("detection").isNotNull(), "detected")
        .when(F.col("reply_text") == NO_DETECTION, "none")
        .otherwise("invalid")
    )
    return replies_df.withColumn("detection", parse_reply("reply_text")).withColumn(
        "status", status
    )


def with_class_details(df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add the ``class_name`` and ``link_url`` of each ``class_id``; null for an unknown class."""
    joined_df = df.join(
        classes_df.withColumnRenamed("class_no", "class_id"), "class_id", "left"
    )
    return joined_df.select(*df.columns, "class_name", "link_url")


def to_overlays(
    df: DataFrame, cameras_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Replace ``detection`` with its class, confidence and bounding box in display pixels.

    The box is neither clipped nor rounded. Coordinates and sizes are null if the corresponding
    display dimension is unknown.
    """
    box = F.col("detection")
    width = F.col("canvas_width")
    height = F.col("canvas_height")
    scaled_df = df.join(cameras_df, "camera_id", "left").select(
        *df.drop("detection").columns,
        "detection.class_id",
        "detection.confidence",
        (box["xmin"] * width).alias("x"),
        (box["ymin"] * height).alias("y"),
        ((box["xmax"] - box["xmin"]) * width).alias("width"),
        ((box["ymax"] - box["ymin"]) * height).alias("height"),
    )
    return with_class_details(scaled_df, classes_df)
