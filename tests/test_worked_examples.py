"""Small test cases with hand-computed expected results. All rows and replies are synthetic."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.functions.detections import corner_detections
from reelsift.functions.messages import encode_reply, is_jpeg
from reelsift.operators.camera.detection import select_detection
from reelsift.operators.camera.spells import SESSION_SCHEMA, merge_sessions
from reelsift.operators.camera.throttle import throttle
from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.item_cf import predict_per_movie, predict_per_user
from reelsift.operators.movies.neighbors import nearest_neighbors
from reelsift.operators.tagging.families import count_tag_pairs
from reelsift.operators.tagging.tags import count_histogram
from reelsift.plans.camera.overlays import overlay_episodes, reply_overlay_job
from reelsift.sources.tables import create_local_df
from reelsift.streaming.monitoring import class_counts_stream
from reelsift.workspace import materialize
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import append_rows, timestamp_at

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
ANCHORS = [
    [0, 0, 1, 1, 0.5, 0, 0, 0],
    [0.25, 0.125, 0.75, 0.5, 0.625, 2.75, 0, 0],
    [0, 0, 0.5, 0.5, 0.875, 1, 0, 0],
]
REPLY_JSON = '{"bounding_box":[0.25,0.125,0.75,0.5],"class_id":2,"confidence":0.625}'


def test_item_cf_computes_neighbors_and_predictions(spark):
    ratings = [
        (1, 10, 3),
        (2, 10, 4),
        (1, 20, 4),
        (3, 20, 3),
        (2, 30, 3),
        (3, 30, 4),
        (4, 40, 5),
    ]
    train_df = create_local_df(spark, ratings, RATINGS_SCHEMA)
    test_df = create_local_df(
        spark, [(3, 10, 4), (4, 10, 2), (1, 40, 3), (1, 50, 1)], RATINGS_SCHEMA
    )
    neighbors = materialize(nearest_neighbors(train_df))
    expected = [(10, 1, 20, 0.48), (10, 2, 30, 0.48), (10, 3, 40, 0)]
    expected += [(40, 1, 10, 0), (40, 2, 20, 0), (40, 3, 30, 0)]
    assert_same_rows(to_sorted_rows(neighbors.where("movie_id IN (10, 40)")), expected)

    user_predictions = predict_per_user(test_df, train_df, neighbors)
    assert_same_rows(
        to_sorted_rows(regression_metrics(user_predictions)), [(4, 1, 0.25, 0.5)]
    )
    assert user_predictions.where("user_id = 3").first().prediction == pytest.approx(
        3.5
    )
    movie_predictions = predict_per_movie(test_df, train_df, neighbors).select(
        "movie_id", "prediction"
    )
    assert_same_rows(
        to_sorted_rows(movie_predictions), [(10, 1.75), (40, None), (50, None)]
    )


def test_decodes_and_selects_detections_from_three_anchor_tensor(spark):
    tensor_df = create_local_df(
        spark, [(np.transpose(ANCHORS).ravel(),)], "tensor array<double>"
    )
    detections = tensor_df.select(F.inline(corner_detections(F.col("tensor"))))
    assert to_sorted_rows(detections.select("anchor_no", "class_id")) == [
        (1, 2),
        (2, 1),
    ]

    def get_reply(**options) -> str:
        return (
            select_detection(tensor_df, **options)
            .select(encode_reply(F.col("detection")))
            .first()[0]
        )

    assert (get_reply(), get_reply(threshold=0.9)) == (REPLY_JSON, "None")
    assert json.loads(get_reply(pick="best"))["confidence"] == 0.875


def test_frames_are_filtered_and_throttled(spark):
    payloads = [(b"\xff\xd8\xff",), (b"\x89\x50",), (b"\xff",), (b"",), (None,)]
    messages = create_local_df(spark, payloads, "payload binary")
    assert to_sorted_rows(messages.where(is_jpeg("payload"))) == payloads[:1]
    frame_rows = [
        (millis, 1, timestamp_at(millis)) for millis in (0, 60, 120, 180, 210, 220)
    ]
    frames = create_local_df(
        spark, frame_rows, "frame_id bigint, camera_id bigint, sent_at timestamp"
    )
    assert to_sorted_rows(throttle(frames).select("frame_id")) == [(0,), (120,), (220,)]


def test_reply_with_trailing_characters_is_invalid_in_batch_and_streaming(
    spark, tmp_path
):
    other_reply = REPLY_JSON.replace('"class_id":2', '"class_id":1')
    texts = [
        REPLY_JSON,
        other_reply + "]",
        other_reply + "] junk",
        other_reply + "][",
        REPLY_JSON,
        "None",
    ]
    append_rows(
        tmp_path,
        "replies",
        [(i, i, 7, timestamp_at(i), text) for i, text in enumerate(texts)],
    )
    append_rows(tmp_path, "cameras", [(7, "ios", 640, 480)])
    append_rows(tmp_path, "object_classes", [("cup", 2, "https://example.org/cup")])

    overlays = reply_overlay_job(spark, str(tmp_path)).orderBy("reply_id").collect()
    assert [row.status for row in overlays] == [
        "detected",
        *["invalid"] * 3,
        "detected",
        "none",
    ]
    box = overlays[0]
    assert (box.x, box.y, box.width, box.height, box.class_name) == (
        80,
        120,
        240,
        240,
        "cup",
    )
    episodes = overlay_episodes(spark, str(tmp_path)).select(
        "class_id", "n_replies", "ended_at"
    )
    assert to_sorted_rows(episodes) == [(2, 2, timestamp_at(5))]
    counts = class_counts_stream(spark, str(tmp_path)).select(
        "class_id", "n_detections"
    )
    assert to_sorted_rows(counts) == [(2, 2)]


def test_sessions_merge_across_slices(spark, many_slices):
    intervals_sec = [
        (0, 100),
        (10, 11),
        (50, 50),
        (130, 131),
        (162, 162),
        (162, 162),
        (162, 170),
    ]
    sessions = [
        (1, timestamp_at(1000 * start), timestamp_at(1000 * end), 2, 1)
        for start, end in intervals_sec
    ]
    merged = merge_sessions(
        create_local_df(
            spark,
            [*sessions, (2, timestamp_at(0), timestamp_at(0), 1, 0)],
            SESSION_SCHEMA,
        )
    )
    assert to_sorted_rows(merged) == [
        (1, timestamp_at(0), timestamp_at(131_000), 8, 4),
        (1, timestamp_at(162_000), timestamp_at(170_000), 6, 3),
        (2, timestamp_at(0), timestamp_at(0), 1, 0),
    ]


def test_count_histogram_uses_equal_width_bins(spark):
    counts = create_local_df(spark, [(n,) for n in (1, 1, 3, 4, 13)], "n_rows bigint")
    expected = [(0, 1, 4, 3), (1, 4, 7, 1), (2, 7, 10, 0), (3, 10, 13, 1)]
    assert to_sorted_rows(count_histogram(counts, n_bins=4)) == expected


def test_salting_skewed_question_preserves_all_tag_pairs(spark):
    rows = [
        *((1, tag) for tag in "abcdefg"),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        (3, None),
    ]
    pairs = to_sorted_rows(
        count_tag_pairs(
            create_local_df(spark, rows, "question_id bigint, tag string"), 2
        )
    )
    assert len(pairs) == 21 and pairs[:2] == [("a", "b", 2, 3, 2), ("a", "c", 1, 3, 1)]
