"""Monitoring streams for the camera application: reply latency, hourly detections and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.clock import MICROS_PER_MILLI, MICROS_PER_SECOND, utc_hour
from reelsift.functions.messages import is_jpeg
from reelsift.operators.camera.detection import parse_replies, with_class_details
from reelsift.operators.camera.spells import (
    SESSION_SCHEMA,
    merge_sessions,
    aggregate_partial_sessions,
)
from reelsift.sources.outputs import Outputs
from reelsift.sources.stored_table import keep_all
from reelsift.sources.tables import read_table, stream_table
from reelsift.streaming.batches import Arrivals, run_batches, touched_times

REPLY_TIMEOUT_US = 30 * MICROS_PER_SECOND

_EVENTS_SCHEMA = "frame_id bigint, camera_id bigint, time_us bigint, is_reply boolean"
_LATENCIES_SCHEMA = "frame_id bigint, camera_id bigint, latency_ms double"
_CAMERA_COUNTS_SCHEMA = "hour_us bigint, class_id bigint, camera_id bigint, n_detections bigint, confidence double"
_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, class_id bigint, n_detections bigint, n_cameras bigint, "
    "mean_confidence double"
)


def frame_latency_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each JPEG frame to its earliest reply within 30 seconds, regardless of arrival order.

    Writes ``latencies``. A frame has status 'timed_out' until a matching reply arrives.
    """
    outputs = Outputs(spark, output_dir)
    events_table = outputs.stored("frame_events", _EVENTS_SCHEMA, keep_all)
    latencies_table = outputs.stored(
        "latencies", _LATENCIES_SCHEMA, _min_latency_per_frame
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = events_table.write(batch_id, batch_df.distinct())
        updates_df = _compute_latencies(new_df, new_df)
        if batch_id > 0:
            time_filter = touched_times(new_df, "time_us", REPLY_TIMEOUT_US)
            history_df = events_table.read(before=batch_id).where(time_filter)
            updates_df = updates_df.union(_compute_latencies(new_df, history_df)).union(
                _compute_latencies(history_df, new_df)
            )
        new_frames_df = new_df.where("NOT is_reply").select("frame_id", "camera_id")
        latencies_table.write(
            batch_id, updates_df.unionByName(new_frames_df, allowMissingColumns=True)
        )

    frames_df = stream_table(spark, data_dir, "frames").where(is_jpeg("payload"))
    replies_df = stream_table(spark, data_dir, "replies")
    frame_events_df = frames_df.select(
        "frame_id", "camera_id", F.unix_micros("sent_at"), F.lit(False)
    )
    reply_events_df = replies_df.select(
        "frame_id", F.lit(None), F.unix_micros("replied_at"), F.lit(True)
    )
    events_df = frame_events_df.union(reply_events_df).toDF(
        "frame_id", "camera_id", "time_us", "is_reply"
    )
    result_df = run_batches(
        events_df.dropna(subset=["frame_id", "time_us"]),
        process_batch,
        latencies_table,
        every,
    )
    status = F.when(F.col("latency_ms").isNull(), "timed_out").otherwise("answered")
    return result_df.select(
        "frame_id", "camera_id", status.alias("status"), "latency_ms"
    )


def class_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count detections and distinct cameras in the replies, per hour and class.

    Writes ``hourly_counts`` and its per-camera breakdown, ``hourly_camera_counts``. Late replies
    update both.
    """
    outputs = Outputs(spark, output_dir)
    camera_counts_table = outputs.stored(
        "hourly_camera_counts", _CAMERA_COUNTS_SCHEMA, _merge_camera_counts
    )
    hourly_table = outputs.stored(
        "hourly_counts", _HOURLY_COUNTS_SCHEMA, _get_latest_hourly_stats
    )
    deduplicator = Arrivals(outputs, "hourly_counts", "reply_id", "replied_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        detections_df = deduplicator.first_seen(
            batch_df.where("class_id IS NOT NULL"), batch_id
        )
        increments_df = detections_df.withColumns(
            {"hour_us": F.unix_micros(utc_hour("replied_at")), "n_detections": F.lit(1)}
        )
        hour_filter = touched_times(
            camera_counts_table.write(batch_id, increments_df), "hour_us"
        )
        affected_df = camera_counts_table.read(before=batch_id + 1).where(hour_filter)
        hourly_table.write(batch_id, _aggregate_hourly_stats(affected_df))

    replies_df = parse_replies(stream_table(spark, data_dir, "replies")).select(
        "reply_id",
        "camera_id",
        "replied_at",
        "detection.class_id",
        "detection.confidence",
    )
    counts_df = run_batches(replies_df, process_batch, hourly_table, every)
    return with_class_details(
        counts_df, read_table(spark, data_dir, "object_classes")
    ).select(
        "hour_start",
        "class_id",
        "class_name",
        "n_detections",
        "n_cameras",
        "mean_confidence",
    )


def camera_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each camera's messages with a 30-second inactivity gap and compute message rates.

    Writes ``sessions``. A late message may extend a session or merge two sessions.
    """
    outputs = Outputs(spark, output_dir)
    sessions_table = outputs.stored("sessions", SESSION_SCHEMA, merge_sessions)
    deduplicator = Arrivals(outputs, "sessions", "frame_id", "received_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.write(
            batch_id,
            aggregate_partial_sessions(deduplicator.first_seen(batch_df, batch_id)),
        )

    frames_df = stream_table(spark, data_dir, "frames").where("sent_at IS NOT NULL")
    messages_df = frames_df.withColumn("is_jpeg", is_jpeg("payload")).drop("payload")
    duration_seconds = (
        F.unix_micros("ended_at") - F.unix_micros("started_at")
    ) / MICROS_PER_SECOND
    rate = F.try_divide(F.col("n_messages") - 1, duration_seconds)
    return run_batches(messages_df, process_batch, sessions_table, every).withColumn(
        "messages_per_second", rate
    )


def _compute_latencies(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join frame events in ``left_df`` to reply events in ``right_df`` within the reply timeout.

    Returns the latency of each matching pair.
    """
    replies_df = right_df.where("is_reply").select(
        "frame_id", F.col("time_us").alias("reply_us")
    )
    latency_us = F.col("reply_us") - F.col("time_us")
    matched_df = left_df.where("NOT is_reply").join(replies_df, "frame_id")
    return matched_df.where(latency_us.between(0, REPLY_TIMEOUT_US)).select(
        "frame_id", "camera_id", (latency_us / MICROS_PER_MILLI).alias("latency_ms")
    )


def _min_latency_per_frame(latencies: DataFrame) -> DataFrame:
    return latencies.groupBy("frame_id", "camera_id").agg(
        F.min("latency_ms").alias("latency_ms")
    )


def _merge_camera_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_us", "class_id", "camera_id").agg(
        F.sum("n_detections").alias("n_detections"),
        F.sum("confidence").alias("confidence"),
    )


def _aggregate_hourly_stats(camera_counts_df: DataFrame) -> DataFrame:
    return camera_counts_df.groupBy(
        F.timestamp_micros("hour_us").alias("hour_start"), "class_id"
    ).agg(
        F.sum("n_detections").alias("n_detections"),
        F.count("*").alias("n_cameras"),
        (F.sum("confidence") / F.sum("n_detections")).alias("mean_confidence"),
    )


def _get_latest_hourly_stats(hourly: DataFrame) -> DataFrame:
    """Return the latest statistics for each hour and class.

    Counts only increase, so the row with the most detections is the latest.
    """
    latest_stats = F.max(
        F.struct("n_detections", "n_cameras", "mean_confidence")
    ).alias("figures")
    latest_df = hourly.groupBy("hour_start", "class_id").agg(latest_stats)
    return latest_df.select("hour_start", "class_id", "figures.*")
