"""Sessionize camera frames and find episodes of consecutive detections of the same class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.clock import MICROS_PER_SECOND
from reelsift.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    is_single_slice,
    with_preceding_max,
)

SESSION_GAP_SECONDS = 30
SESSION_SCHEMA = "camera_id bigint, started_at timestamp, ended_at timestamp, n_messages bigint, n_jpeg bigint"


def aggregate_partial_sessions(
    messages_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate deduplicated messages with ``sent_at`` and ``is_jpeg`` per camera and time bucket.

    Each bucket is as long as the session gap, so it never spans two sessions. A camera produces
    at most a few thousand partial sessions per day, regardless of message volume.
    """
    time_bucket = F.floor(F.unix_seconds("sent_at") / gap_seconds).alias("stretch")
    partial_sessions_df = messages_df.groupBy("camera_id", time_bucket).agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("n_messages"),
        F.count_if("is_jpeg").alias("n_jpeg"),
    )
    return partial_sessions_df.drop("stretch")


def merge_sessions(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a camera's partial or full sessions that overlap or are at most ``gap_seconds`` apart."""
    partition_cols = ["camera_id"]
    order_cols = ["started_at", "ended_at"]
    pieces = with_preceding_max(
        pieces, partition_cols, order_cols, F.col("ended_at"), "reached"
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros("reached")
    new_session_start = F.when(
        gap_micros > gap_seconds * MICROS_PER_SECOND, F.col("started_at")
    )
    # Among rows with the same start time, the one that opens a session must sort first.
    order_cols = ["started_at", F.desc_nulls_last("own_start")]
    with_starts_df = with_preceding_max(
        pieces.withColumn("own_start", new_session_start),
        partition_cols,
        order_cols,
        F.col("own_start"),
        "last_start",
    )
    sessions_df = with_starts_df.groupBy(
        "camera_id", F.coalesce("own_start", "last_start").alias("key")
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_jpeg").alias("n_jpeg"),
    )
    return sessions_df.drop("key")


def find_class_episodes(replies_df: DataFrame) -> DataFrame:
    """Find maximal runs of one ``class_id`` in each camera's deduplicated replies, by time and id.

    A null class marks a reply with no detection, which ends a run but is not an episode itself.
    ``ended_at`` is the time of the reply that ends the run. Runs are computed within range slices,
    and only those that touch a slice boundary are then merged per camera.
    """
    sliced_df = assign_range_slices(replies_df, ["camera_id", "replied_at", "reply_id"])
    initial_runs_df = sliced_df.select(
        F.col("reply_id").alias("first_reply_id"),
        "camera_id",
        "class_id",
        F.col("replied_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(1).alias("n_replies"),
        F.col("confidence").alias("max_confidence"),
        SLICE_COL,
    )
    columns = initial_runs_df.drop(SLICE_COL).columns
    runs_df = _merge_runs(initial_runs_df, [SLICE_COL, "camera_id"])
    if not is_single_slice(sliced_df):
        is_boundary = (F.col("run_no") == 1) | F.col("ended_at").isNull()
        boundary_runs_df = _merge_runs(
            runs_df.where(is_boundary).select(columns), ["camera_id"]
        )
        runs_df = (
            runs_df.where(~is_boundary)
            .select(columns)
            .union(boundary_runs_df.select(columns))
        )
    return runs_df.where(F.col("class_id").isNotNull()).select(columns)


def _merge_runs(runs_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge each open run with the next if their classes match, or close it when the next starts."""
    window = Window.partitionBy(*partition_cols).orderBy("started_at", "first_reply_id")
    previous = F.lag(F.struct("class_id", "ended_at")).over(window)
    is_continuation = (
        F.col("previous").isNotNull()
        & F.col("previous.ended_at").isNull()
        & F.col("previous.class_id").eqNullSafe(F.col("class_id"))
    )
    numbered_df = runs_df.withColumn("previous", previous).withColumn(
        "run_no", F.count_if(~is_continuation).over(window)
    )
    merged_df = numbered_df.groupBy(*partition_cols, "run_no", "class_id").agg(
        F.max(F.when(~is_continuation, F.col("first_reply_id"))).alias(
            "first_reply_id"
        ),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_replies").alias("n_replies"),
        F.max("max_confidence").alias("max_confidence"),
    )
    next_start = F.lead("started_at").over(window)
    return merged_df.withColumn("ended_at", F.coalesce("ended_at", next_start))
