"""Tests that streaming results are independent of batch boundaries, late data, restarts and replays."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from reelsift.plans.camera.frames import frame_intake
from reelsift.sources.tables import BATCH_BYTES_SETTING
from reelsift.streaming import detection, ratings, sql
from tests.support.compare import assert_matches_sql, to_sorted_rows
from tests.support.onnx_file import build_linear_detector
from tests.support.settings import spark_settings
from tests.support.tables import append_rows, timestamp_at, read_rows, thumbnail_payload

ORDER_SENSITIVE_JOBS = (
    detection.frame_throttle_stream_job,
    detection.camera_to_overlay_job,
)


def split_into_three_batches(rows: pa.Table, in_arrival_order: bool) -> list[pa.Table]:
    if in_arrival_order:
        rows = rows.sort_by([("received_at", "ascending"), ("frame_id", "ascending")])
    else:
        rows = rows.take(np.random.default_rng(2).permutation(len(rows)))
    return [rows.take(indices) for indices in np.array_split(np.arange(len(rows)), 3)]


def test_detection_stream_writes_one_reply_per_decoded_frame(spark, odd_dir, tmp_path):
    frame_intake(spark, odd_dir, str(tmp_path))
    append_rows(tmp_path, "detector_weights", read_rows(odd_dir, "detector_weights"))
    result = detection.frame_detection_stream_job(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert_matches_sql(result, sql.FRAME_DETECTIONS, odd_dir)

    files = (tmp_path / "output/replies").glob("batch=*/*.json")
    replies = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    decoded_frames = {
        row.frame_id: row for row in result.where("status != 'error'").collect()
    }
    assert sorted(reply["frame_id"] for reply in replies) == sorted(decoded_frames)
    for reply in replies:
        frame = decoded_frames[reply["frame_id"]]
        if frame.status == "none":
            assert reply["reply_text"] == "None"
        else:
            box = [frame.ymin, frame.xmin, frame.ymax, frame.xmax]
            expected = dict(
                bounding_box=box, class_id=frame.class_id, confidence=frame.confidence
            )
            assert json.loads(reply["reply_text"]) == expected


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"current_ratings/_checkpoint/commits/{batch_id}"
        ).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    data_dir = str(tmp_path)
    append_rows(tmp_path, "ratings", [(1, 1, 2.0, timestamp_at(5))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ratings.ratings_upsert_stream, spark, data_dir, data_dir, "1 second"
        )
        try:
            wait_for_batch(0)
            new_rows = [
                (1, 1, 5.0, timestamp_at(0)),
                (2, 1, 3.0, None),
                (3, 1, None, None),
            ]
            append_rows(tmp_path, "ratings", new_rows)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_rows(future.result()) == [
        (1, 1, 2.0, timestamp_at(5)),
        (2, 1, 3.0, None),
    ]
    assert spark.read.parquet(f"{data_dir}/rejected_ratings").first().user_id == 3


def test_detection_stream_scores_frame_files_with_onnx_model(spark, tmp_path):
    # The model has a single anchor whose confidence is the mean image brightness.
    weights = np.outer(np.arange(8) == 4, np.full(12, 1 / 12))
    model_path = tmp_path / "model.onnx"
    model_path.write_bytes(
        build_linear_detector(weights, np.zeros(8), ("batch", 2, 2, 3))
    )
    (tmp_path / "frames/7").mkdir(parents=True)
    for frame_id, brightness in ((1, 200), (2, 50)):
        image = np.full((4, 4, 3), brightness)
        (tmp_path / f"frames/7/{frame_id}.jpg").write_bytes(thumbnail_payload(image))
        result = detection.frame_detection_stream_job(
            spark, str(tmp_path), str(tmp_path / "output"), model_path=str(model_path)
        )
    assert [row[:3] for row in to_sorted_rows(result)] == [
        (1, 7, "detected"),
        (2, 7, "none"),
    ]


def test_frame_files_produce_overlays_and_invalid_filenames_are_skipped(
    spark, small_dir, tmp_path
):
    for name in ("cameras", "object_classes", "detector_weights"):
        append_rows(tmp_path, name, read_rows(small_dir, name))
    (tmp_path / "frames/7").mkdir(parents=True)
    for name, seconds in (("1", 0), ("2", 0.05), ("3", 1), ("snap", 2)):
        file = tmp_path / f"frames/7/{name}.jpg"
        file.write_bytes(thumbnail_payload(np.full((4, 4, 3), 99)))
        os.utime(file, (timestamp_at(1000 * seconds).timestamp(),) * 2)
    overlays = detection.camera_to_overlay_job(spark, str(tmp_path), threshold=-1e9)
    assert to_sorted_rows(overlays.select("frame_id", "camera_id")) == [(1, 7), (3, 7)]
    assert frame_intake(spark, str(tmp_path), str(tmp_path / "output")).count() == 3
    ((rejected_path,),) = to_sorted_rows(read_rows(tmp_path / "output", "stray_files"))
    assert rejected_path.endswith("7/snap.jpg")


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    for user_id in range(3):
        append_rows(tmp_path, "ratings", [(user_id, 1, 2.0, timestamp_at(0))])
    with spark_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            ratings.ratings_upsert_stream(spark, str(tmp_path), str(tmp_path)).count()
            == 3
        )
    assert len(list(tmp_path.glob("current_ratings/batch=*"))) == 3
