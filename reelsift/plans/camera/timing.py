"""Inference time and reply latency metrics for the camera pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.clock import millis_between, utc_day
from reelsift.functions.messages import is_jpeg
from reelsift.sources.tables import read_table

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def frame_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply count, round-trip time and inference time of each JPEG frame."""
    frames = read_table(spark, data_dir, "frames").where(is_jpeg("payload"))
    send_times = frames.select("frame_id", "camera_id", "sent_at").dropDuplicates(
        ["frame_id"]
    )
    replies = read_table(spark, data_dir, "replies").select(
        "reply_id", "frame_id", "replied_at"
    )
    reply_stats = (
        replies.distinct()
        .groupBy("frame_id")
        .agg(F.count("*").alias("n_replies"), F.min("replied_at").alias("replied_at"))
    )
    inference_times = _read_inference_times(spark, data_dir)
    joined = send_times.join(reply_stats, "frame_id", "left").join(
        inference_times, "frame_id", "left"
    )
    return joined.select(
        "frame_id",
        "camera_id",
        F.zeroifnull("n_replies").alias("n_replies"),
        millis_between("sent_at", "replied_at").alias("round_trip_ms"),
        "inference_ms",
    )


def first_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each camera's first frame to its first reply."""
    frames = read_table(spark, data_dir, "frames")
    replies = read_table(spark, data_dir, "replies")
    first_frames = frames.groupBy("camera_id").agg(
        F.min("sent_at").alias("first_sent_at")
    )
    first_replies = replies.groupBy("camera_id").agg(
        F.min("replied_at").alias("first_replied_at")
    )
    cameras = read_table(spark, data_dir, "cameras")
    joined = first_frames.join(first_replies, "camera_id", "left").join(
        cameras, "camera_id", "left"
    )
    return joined.select(
        "camera_id",
        "platform",
        "first_sent_at",
        "first_replied_at",
        millis_between("first_sent_at", "first_replied_at").alias("latency_ms"),
    )


def inference_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum inference time per day."""
    quantiles = list(PERCENTILES.values())
    estimates = F.percentile_approx("inference_ms", quantiles, PERCENTILE_ACCURACY)
    by_day = _read_inference_times(spark, data_dir).groupBy("started_day")
    return by_day.agg(
        F.count("*").alias("n_frames"),
        *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        F.max("inference_ms").alias("max_ms"),
    )


def _read_inference_times(spark: SparkSession, data_dir: str) -> DataFrame:
    finished = read_table(spark, data_dir, "frame_tensors").where(
        "finished_at IS NOT NULL"
    )
    inference_times = finished.select(
        "frame_id",
        utc_day("started_at").alias("started_day"),
        millis_between("started_at", "finished_at").alias("inference_ms"),
    )
    return inference_times.dropDuplicates(["frame_id"])
