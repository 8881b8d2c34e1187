"""Jobs that reconstruct camera display overlays from detection replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.camera.detection import to_overlays, parse_replies
from reelsift.operators.camera.spells import find_class_episodes
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize


def reply_overlay_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each reply to a bounding box in display pixels, with its class name and info link.

    Writes ``overlays``, and ``invalid_replies`` with their raw text.
    """
    outputs = Outputs(spark, output_dir)
    replies = read_table(spark, data_dir, "replies").select(
        "reply_id", "camera_id", "reply_text"
    )
    parsed = materialize(parse_replies(replies.distinct()))
    outputs.table(
        "invalid_replies", parsed.where("status = 'invalid'").select(replies.columns)
    )
    cameras = read_table(spark, data_dir, "cameras")
    classes = read_table(spark, data_dir, "object_classes")
    return outputs.table(
        "overlays", to_overlays(parsed.drop("reply_text"), cameras, classes)
    )


def overlay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each camera's consecutive same-class replies into episodes, ignoring invalid replies."""
    replies = parse_replies(read_table(spark, data_dir, "replies")).select(
        "reply_id",
        "camera_id",
        "replied_at",
        "detection.class_id",
        "detection.confidence",
        (F.col("status") != "invalid").alias("is_valid"),
    )
    return find_class_episodes(
        replies.dropDuplicates(["reply_id"]).where("is_valid").drop("is_valid")
    )
