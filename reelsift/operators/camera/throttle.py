"""Throttle each camera's frames by enforcing a minimum gap since its last kept frame.

Each decision depends on the previous one, but a busy camera's frames must not all go to a single
task, so frames are range-partitioned into time-ordered slices. A slice's first kept frame must be
within one gap of its start, or be the next frame after that, and each candidate determines the
slice's last kept frame. Chaining these small transition tables gives every slice's initial
``mark`` (the timestamp of the previous kept frame), so all slices can be throttled in parallel.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.clock import MICROS_PER_MILLI
from reelsift.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    is_single_slice,
    with_preceding_max,
)

MIN_GAP_MS = 100

_SORT_COLUMNS = ["camera_id", "sent_us", "frame_id"]


def throttle(frames: DataFrame, min_gap_ms: int = MIN_GAP_MS) -> DataFrame:
    """Deduplicate and throttle each camera's frames, ordered by ``sent_at``, then frame id.

    ``gap_ms`` is the time since the previous kept frame, and ``n_dropped`` counts the frames
    dropped before the next kept one. Frames with a null ``sent_at`` are ignored.
    """
    if min_gap_ms <= 0:
        raise ValueError("min_gap_ms must be positive")
    min_gap_us = min_gap_ms * MICROS_PER_MILLI
    timestamped = frames.withColumn("sent_us", F.unix_micros("sent_at")).where(
        "sent_at IS NOT NULL"
    )
    sliced = assign_range_slices(
        timestamped.select(_SORT_COLUMNS).distinct(), _SORT_COLUMNS
    )
    if is_single_slice(sliced):
        with_marks = sliced.withColumn("mark", F.lit(None).cast("bigint"))
    else:
        # Only a slice's first camera can have an initial mark, so this broadcasts at most one row per slice.
        with_marks = sliced.join(
            F.broadcast(_initial_slice_marks(sliced, min_gap_us)),
            [SLICE_COL, "camera_id"],
            "left",
        )

    throttled = with_marks.groupBy(SLICE_COL).applyInArrow(
        lambda table: _throttle_slice(_sort_frames(table), min_gap_us),
        "camera_id bigint, sent_us bigint, frame_id bigint, gap_us bigint, n_dropped bigint",
    )
    kept_frames = throttled.groupBy(
        "camera_id", F.timestamp_micros("sent_us").alias("sent_at")
    ).agg(
        F.max("frame_id").alias("frame_id"),
        (F.max("gap_us") / MICROS_PER_MILLI).alias("gap_ms"),
        F.sum("n_dropped").alias("n_dropped"),
    )
    return kept_frames.select("frame_id", "camera_id", "sent_at", "gap_ms", "n_dropped")


def throttle_by_arrival(
    frames: DataFrame, last_kept: DataFrame, min_gap_ms: int = MIN_GAP_MS
) -> DataFrame:
    """Throttle frames ordered by ``received_at``, then frame id, and add their ``gap_ms``.

    ``last_kept`` holds the ``sent_at`` of each ``camera_id``'s last kept frame before this batch.
    A frame sent no later than an earlier arrival can never be kept. The remaining frames arrive
    in event-time order, so they are passed to ``throttle``.
    """
    arrivals = frames.select("frame_id", "camera_id", "sent_at", "received_at")
    active_state = last_kept.join(
        arrivals.select("camera_id").distinct(), "camera_id", "left_semi"
    )
    # Each state row acts as a frame with a null id that arrived before all others.
    events = arrivals.distinct().unionByName(active_state, allowMissingColumns=True)
    events = with_preceding_max(
        events, ["camera_id"], ["received_at", "frame_id"], F.col("sent_at"), "newest"
    )
    kept_frames = throttle(
        events.where("newest IS NULL OR sent_at > newest"), min_gap_ms
    )
    return kept_frames.where("frame_id IS NOT NULL").drop("n_dropped")


def _initial_slice_marks(sliced: DataFrame, min_gap_us: int) -> DataFrame:
    transitions = sliced.groupBy(SLICE_COL).applyInArrow(
        lambda table: _slice_transitions(_sort_frames(table), min_gap_us),
        f"{SLICE_COL} bigint, camera_id bigint, first_kept bigint, last_kept bigint",
    )
    return transitions.groupBy("camera_id").applyInArrow(
        lambda table: _chain_transitions(table, min_gap_us),
        f"{SLICE_COL} bigint, camera_id bigint, mark bigint",
    )


def _sort_frames(table: pa.Table) -> pa.Table:
    return table.sort_by([(column, "ascending") for column in _SORT_COLUMNS])


def _slice_transitions(table: pa.Table, min_gap_us: int) -> pa.Table:
    """Map candidate first kept frames to last kept frames for the slice's first and last camera."""
    transitions = []
    for camera_id in {table["camera_id"][0].as_py(), table["camera_id"][-1].as_py()}:
        frames = table.filter(pc.equal(table["camera_id"], camera_id))
        timestamps = frames["sent_us"].to_numpy()
        next_idx = np.searchsorted(timestamps, timestamps + min_gap_us)
        last_idx = np.where(
            next_idx < len(timestamps), next_idx, np.arange(len(timestamps))
        )
        for _ in range(len(timestamps).bit_length()):
            last_idx = last_idx[last_idx]
        # Among candidates with the same last kept frame, only the latest is needed.
        first_idx = np.flatnonzero(np.diff(last_idx[: next_idx[0] + 1], append=-1))
        transitions.append(
            frames.select([SLICE_COL, "camera_id"])
            .take(first_idx)
            .append_column("first_kept", pa.array(timestamps[first_idx]))
            .append_column("last_kept", pa.array(timestamps[last_idx[first_idx]]))
        )
    return pa.concat_tables(transitions)


def _chain_transitions(transitions: pa.Table, min_gap_us: int) -> pa.Table:
    """Compute one camera's initial ``mark`` for each of its slices after the first."""
    transitions = transitions.sort_by(
        [(SLICE_COL, "ascending"), ("first_kept", "ascending")]
    )
    slice_starts = np.flatnonzero(np.diff(transitions[SLICE_COL].to_numpy())) + 1
    first_kept_by_slice = np.split(transitions["first_kept"].to_numpy(), slice_starts)
    last_kept_by_slice = np.split(transitions["last_kept"].to_numpy(), slice_starts)
    marks = [last_kept_by_slice[0][0]]
    for first_kept, last_kept in zip(first_kept_by_slice[1:], last_kept_by_slice[1:]):
        idx = np.searchsorted(first_kept, marks[-1] + min_gap_us)
        marks.append(last_kept[idx] if idx < len(last_kept) else marks[-1])
    slice_keys = transitions.select([SLICE_COL, "camera_id"]).take(slice_starts)
    return slice_keys.append_column("mark", pa.array(marks[:-1], pa.int64()))


def _throttle_slice(table: pa.Table, min_gap_us: int) -> pa.Table:
    """Return the kept frames, plus a row counting the frames dropped due to the initial ``mark``."""
    camera_ids = table["camera_id"].to_numpy()
    timestamps = table["sent_us"].to_numpy()
    frame_ids = table["frame_id"].combine_chunks()
    mark = table["mark"][0].as_py()
    if mark is not None:
        camera_ids = np.append(camera_ids[0], camera_ids)
        timestamps = np.append(mark, timestamps)
        frame_ids = pa.concat_arrays([pa.nulls(1, pa.int64()), frame_ids])

    # Start each camera one gap after the previous one on a shared timeline, so one scan covers all.
    deltas = np.where(
        camera_ids[1:] == camera_ids[:-1],
        np.minimum(np.diff(timestamps), min_gap_us),
        min_gap_us,
    )
    timeline = np.append(0, np.cumsum(deltas))
    next_idx = np.searchsorted(timeline, timeline + min_gap_us).tolist()
    visited_idx = [0]
    while visited_idx[-1] < len(next_idx):
        visited_idx.append(next_idx[visited_idx[-1]])

    kept_idx = np.array(visited_idx[:-1])
    is_first = np.append(True, camera_ids[kept_idx[1:]] != camera_ids[kept_idx[:-1]])
    return pa.table(
        {
            "camera_id": camera_ids[kept_idx],
            "sent_us": timestamps[kept_idx],
            "frame_id": frame_ids.take(kept_idx),
            "gap_us": pa.array(np.diff(timestamps[kept_idx], prepend=0), mask=is_first),
            "n_dropped": np.diff(visited_idx) - 1,
        }
    )
