"""Tests for batch and streaming inference on full frames with the stored detector network."""

import json

import numpy as np
import pytest

from reelsift.operators.camera.jpeg import jpeg_to_bitmap
from reelsift.operators.camera.pictures import decode_bitmap
from reelsift.plans.camera.frames import frame_network_detection_job
from reelsift.plans.camera.inputs import build_jpeg_scorer, load_network
from reelsift.sources.tables import create_local_df, read_table
from reelsift.streaming.detection import detection_threshold_stream_job
from tests.support.compare import to_sorted_rows
from tests.support.crashes import crash_after_writing
from tests.support.tables import append_rows, read_rows


@pytest.fixture(scope="module")
def confidences(spark, small_dir):
    """Anchor confidences for each decodable frame, keyed by (camera_id, frame_id)."""
    scorer = build_jpeg_scorer(spark, load_network(spark, small_dir, None))
    scored_rows = (
        scorer(read_table(spark, small_dir, "frames")).dropna(subset="tensor").collect()
    )
    return {
        (row.camera_id, row.frame_id): np.reshape(row.tensor, (8, -1))[4]
        for row in scored_rows
    }


def first_above_threshold(confidences, threshold):
    above_threshold = {
        frame_id: values[values > threshold]
        for (_, frame_id), values in confidences.items()
    }
    return {
        frame_id: values[0] if len(values) else None
        for frame_id, values in above_threshold.items()
    }


def test_jpeg_decoding_matches_image_source_and_returns_null_if_corrupt(
    spark, small_dir, tmp_path
):
    payloads = read_rows(small_dir, "frames")["payload"].drop_null().to_pylist()
    jpeg = max(
        (payload for payload in payloads if payload.endswith(b"\xff\xd9")), key=len
    )
    (tmp_path / "frame.jpg").write_bytes(jpeg)
    image = spark.read.format("image").load(str(tmp_path)).first().image
    # All but the first payload are corrupted on purpose.
    rows = [(jpeg,), (jpeg[:-40],), (jpeg[:30],), (b"",), (None,)]
    bitmaps_df = create_local_df(spark, rows, "payload binary").select(
        jpeg_to_bitmap(spark, "payload")
    )
    valid, *corrupt = [bitmap for (bitmap,) in bitmaps_df.collect()]
    assert (
        decode_bitmap(valid)[:, :, ::-1].tobytes() == image.data
        and corrupt == [None] * 4
    )


def test_detection_returns_first_anchor_above_threshold(spark, small_dir, confidences):
    detections_df = frame_network_detection_job(spark, small_dir)
    assert {row.status for row in detections_df.collect()} == {
        "detected",
        "none",
        "error",
    }
    decoded_df = detections_df.where("status != 'error'").select(
        "frame_id", "confidence"
    )
    assert dict(decoded_df.collect()) == pytest.approx(
        first_above_threshold(confidences, 0.5)
    )


def test_distinguishes_oversized_from_corrupt_images(spark, small_dir, tmp_path):
    payloads = read_rows(small_dir, "frames")["payload"].drop_null().to_pylist()
    jpeg = max(
        (payload for payload in payloads if payload.endswith(b"\xff\xd9")), key=len
    )
    # Synthetic inputs: a header that declares 10,000 x 10,000 pixels, and a truncated image.
    size_offset = jpeg.rindex(b"\xff\xc0") + 5
    oversized_jpeg = (
        jpeg[:size_offset] + (10_000).to_bytes(2) * 2 + jpeg[size_offset + 4 :]
    )
    (tmp_path / "frames/7").mkdir(parents=True)
    for frame_id, payload in enumerate([oversized_jpeg, jpeg[:-40], jpeg]):
        (tmp_path / f"frames/7/{frame_id}.jpg").write_bytes(payload)
    append_rows(tmp_path, "detector_network", read_rows(small_dir, "detector_network"))
    status_df = frame_network_detection_job(spark, str(tmp_path)).select(
        "frame_id", "status"
    )
    assert to_sorted_rows(status_df)[:2] == [(0, "oversized"), (1, "error")]

    counts_df = detection_threshold_stream_job(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    oversized_df = spark.read.parquet(f"{tmp_path}/output/oversized_frames")
    assert to_sorted_rows(oversized_df.select("frame_id", "camera_id")) == [(0, 7)]
    assert {row.n_frames for row in counts_df.collect()} == {1}


def test_threshold_counts_are_correct_after_duplicates_and_crash(
    spark, small_dir, confidences, tmp_path
):
    def run_stream():
        return detection_threshold_stream_job(
            spark, str(tmp_path), output_dir, threshold=0.7
        )

    frames = read_rows(small_dir, "frames")
    output_dir = str(tmp_path / "output")
    append_rows(tmp_path, "detector_network", read_rows(small_dir, "detector_network"))
    append_rows(tmp_path, "frames", frames[80:])
    with crash_after_writing("replies"):
        run_stream()
    append_rows(tmp_path, "frames", frames[:120])

    expected = []
    for camera_id in {camera_id for camera_id, _ in confidences}:
        camera_scores = np.array(
            [values for key, values in confidences.items() if key[0] == camera_id]
        )
        for percent in range(10, 100, 10):
            is_above = camera_scores > percent / 100
            expected.append(
                (
                    camera_id,
                    percent,
                    len(camera_scores),
                    is_above.any(axis=1).sum(),
                    is_above.sum(),
                )
            )
    assert to_sorted_rows(run_stream()) == sorted(expected)

    replies = (
        spark.read.json(f"{output_dir}/replies")
        .select("frame_id", "reply_text")
        .collect()
    )
    actual = {
        frame_id: None if text == "None" else json.loads(text)["confidence"]
        for frame_id, text in replies
    }
    assert len(replies) == len(actual) and actual == pytest.approx(
        first_above_threshold(confidences, 0.7)
    )
