"""Tests for frame inference with pluggable decoders and models, including corrupt frames."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from reelsift.operators.camera.inference import score_frames
from reelsift.operators.camera.models import (
    Network,
    linear_model_loader,
    onnx_file_loader,
)
from reelsift.operators.camera.pictures import decode_thumbnail
from reelsift.plans.camera.frames import frame_model_scores, frame_network_detection_job
from reelsift.sources.tables import create_local_df, read_table
from tests.support.onnx_file import build_linear_detector
from tests.support.tables import append_rows, timestamp_at, read_rows, thumbnail_payload


def make_frames_df(spark, payloads):
    return create_local_df(
        spark, list(enumerate(payloads)), "frame_id bigint, payload binary"
    )


@pytest.mark.parametrize("shape", [("batch", 4, 6, 3), (1, 3, 4, 6)])
def test_supports_nhwc_and_nchw_onnx_models(spark, tmp_path, shape):
    rng = np.random.default_rng(8)
    images = rng.integers(0, 256, (20, 4, 6, 3))
    weights = rng.random((16, 72))
    biases = rng.random(16)
    (tmp_path / "model.onnx").write_bytes(build_linear_detector(weights, biases, shape))
    frames_df = make_frames_df(
        spark, [*map(thumbnail_payload, images), b"\xff\xd8", None]
    )
    tensors = dict(
        score_frames(
            frames_df, onnx_file_loader(spark, str(tmp_path / "model.onnx"))
        ).collect()
    )

    inputs = images if shape[-1] == 3 else images.transpose(0, 3, 1, 2)
    expected = inputs.reshape(20, -1) / 255 @ weights.T + biases
    np.testing.assert_allclose(
        [tensors[frame_id] for frame_id in range(20)], expected, rtol=1e-5
    )
    assert tensors[20] is None and tensors[21] is None


def test_decodes_full_images_from_jpeg_files(spark, small_dir, tmp_path):
    payloads = read_rows(small_dir, "frames")["payload"].drop_null().to_pylist()
    jpegs = [jpeg for jpeg in payloads if jpeg.endswith(b"\xff\xd9") and jpeg[18]][:12]
    (tmp_path / "frames/7").mkdir(parents=True)
    # The last file is intentionally corrupt.
    for frame_id, payload in enumerate([*jpegs, b"\xff\xd8 made up"]):
        (tmp_path / f"frames/7/{frame_id}.jpg").write_bytes(payload)
    # Use a single anchor whose first three box coordinates are the image's mean RGB values.
    weights = np.vstack(
        [np.tile(np.eye(3), 96 * 96) / 96**2, np.zeros((5, 96 * 96 * 3))]
    )
    model_bytes = build_linear_detector(
        weights, np.array([0, 0, 0, 1, 0.9, 2, 0, 0]), (1, 96, 96, 3)
    )
    (tmp_path / "model.onnx").write_bytes(model_bytes)

    detections_df = frame_network_detection_job(
        spark, str(tmp_path), str(tmp_path / "model.onnx")
    )
    *decoded_rows, corrupt_row = sorted(detections_df.collect())
    assert (corrupt_row.camera_id, corrupt_row.status) == (7, "error")
    assert {(row.status, row.class_id) for row in decoded_rows} == {("detected", 2)}
    mean_colors = [decode_thumbnail(jpeg).mean(axis=(0, 1)) / 255 for jpeg in jpegs]
    box_coords = [(row.ymin, row.xmin, row.ymax) for row in decoded_rows]
    np.testing.assert_allclose(box_coords, mean_colors, atol=0.02)


def test_supports_custom_decoder_and_model(spark, tmp_path):
    def decode(payload):
        return np.frombuffer(payload[2:], np.uint8).reshape(1, 1, 3)

    def load_model():
        return Network((2, 2), lambda images: images.sum(axis=(1, 2)))

    payloads = [b"\xff\xd8\x00\x33\xff", b"\xff\xd8\x00", b"ping"]
    frames = [
        (frame_id, 1, None, timestamp_at(0), payload)
        for frame_id, payload in enumerate(payloads)
    ]
    append_rows(tmp_path, "frames", frames)
    (row,) = frame_model_scores(
        spark, str(tmp_path), str(tmp_path), load_model, decode
    ).collect()
    assert row.tensor == pytest.approx([0, 0.8, 4])
    assert read_rows(tmp_path, "undecodable").to_pylist() == [{"n_frames": 1}]

    def load_detector():
        return Network((1, 1), lambda images: np.tile(images[:, 0, 0, 2:], 8))

    detections_df = frame_network_detection_job(
        spark, str(tmp_path), model=load_detector, decoder=decode
    )
    assert [row.status for row in sorted(detections_df.collect())] == [
        "detected",
        "error",
    ]


def test_frame_scores_are_independent_of_batching(spark, small_dir):
    model_loader = linear_model_loader(read_table(spark, small_dir, "detector_weights"))
    images = np.random.default_rng(9).integers(0, 256, (37, 9, 12, 3))
    payloads = [*map(thumbnail_payload, images)]
    unbatched_tensor = (
        score_frames(make_frames_df(spark, payloads[-1:]), model_loader).first().tensor
    )
    assert (
        dict(
            score_frames(
                make_frames_df(spark, payloads).coalesce(1), model_loader
            ).collect()
        )[36]
        == unbatched_tensor
    )


def test_missing_codec_fails_job(spark, small_dir):
    def decode(payload):
        raise ImportError("no codec")

    model_loader = linear_model_loader(read_table(spark, small_dir, "detector_weights"))
    with pytest.raises(PythonException, match="no codec"):
        score_frames(
            make_frames_df(spark, [b"\xff\xd8"]), model_loader, decode
        ).collect()
