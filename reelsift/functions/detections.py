"""Decode detections from a detector's flattened, channel-major output tensor.

A tensor of ``channels * A`` values holds channel ``c`` of anchor ``a`` at ``c * A + a``. Anchors
are filtered within the row, so a tensor is never exploded or shuffled. A detection is a struct of
``anchor_no``, ``ymin``, ``xmin``, ``ymax``, ``xmax``, ``confidence`` and ``class_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsift.functions.ranking import array_argmax

CHANNELS = 8
MIN_CONFIDENCE = 0.5
BOX_FIELDS = ("ymin", "xmin", "ymax", "xmax")


def corner_detections(
    tensor: Column, threshold: float = MIN_CONFIDENCE, channels: int = CHANNELS
) -> Column:
    """Decode box corners, confidence and class into detections, in anchor order.

    An anchor is kept if those six values are finite and its confidence exceeds ``threshold``.
    Overlapping boxes are not suppressed. Return null for a null, empty or truncated tensor.
    """

    def is_detection(anchor: Column) -> Column:
        values = _channel_values(tensor, anchor, channels)[:6]
        return (values[4] > threshold) & _all_finite(values)

    def build_detection(anchor: Column) -> Column:
        *box, confidence, class_value = _channel_values(tensor, anchor, channels)[:6]
        return _detection_struct(anchor, box, confidence, class_value)

    return _select_anchors(tensor, channels, is_detection, build_detection)


def center_detections(
    tensor: Column, threshold: float = MIN_CONFIDENCE, channels: int = CHANNELS
) -> Column:
    """Decode center x, center y, width, height and class scores into detections.

    Each anchor takes the highest-scoring class (the lowest class id on ties), with that score as
    its confidence. Return null for a null, empty or truncated tensor.
    """

    def is_detection(anchor: Column) -> Column:
        values = _channel_values(tensor, anchor, channels)
        return (F.array_max(F.array(values[4:])) > threshold) & _all_finite(values)

    def build_detection(anchor: Column) -> Column:
        x, y, width, height, *scores = _channel_values(tensor, anchor, channels)
        box = [y - height / 2, x - width / 2, y + height / 2, x + width / 2]
        class_scores = F.array(scores)
        return _detection_struct(
            anchor, box, F.array_max(class_scores), array_argmax(class_scores)
        )

    return _select_anchors(tensor, channels, is_detection, build_detection)


def first_detection(detections: Column) -> Column:
    """Return the detection with the lowest anchor index, or null if there is none."""
    return F.get(detections, 0)


def most_confident(detections: Column) -> Column:
    """Return the highest-confidence detection (lowest anchor index on ties), or null if none."""
    ranked = F.transform(
        detections,
        lambda detection: F.struct(
            -detection["confidence"], detection.alias("detection")
        ),
    )
    return F.array_min(ranked)["detection"]


def detection_status(detections: Column) -> Column:
    """Return ``detected`` or ``none``, or ``error`` if the tensor could not be decoded."""
    status = F.when(F.size(detections) > 0, "detected").otherwise("none")
    return F.when(detections.isNull(), "error").otherwise(status)


def _select_anchors(
    tensor: Column,
    channels: int,
    is_detection: Callable[[Column], Column],
    build_detection: Callable[[Column], Column],
) -> Column:
    has_valid_size = (F.size(tensor) > 0) & (F.size(tensor) % channels == 0)
    anchors = F.sequence(F.lit(0), _anchor_count(tensor, channels) - 1)
    return F.when(
        has_valid_size, F.transform(F.filter(anchors, is_detection), build_detection)
    )


def _anchor_count(tensor: Column, channels: int) -> Column:
    return (F.size(tensor) / channels).cast("int")


def _channel_values(tensor: Column, anchor: Column, channels: int) -> list[Column]:
    n_anchors = _anchor_count(tensor, channels)
    return [
        tensor[n_anchors * channel + anchor].cast("double")
        for channel in range(channels)
    ]


def _all_finite(values: list[Column]) -> Column:
    return F.forall(F.array(values), lambda value: F.abs(value) < float("inf"))


def _detection_struct(
    anchor: Column, box: list[Column], confidence: Column, class_id: Column
) -> Column:
    return F.struct(
        anchor.alias("anchor_no"),
        *[coord.alias(name) for name, coord in zip(BOX_FIELDS, box)],
        confidence.alias("confidence"),
        class_id.try_cast("bigint").alias("class_id"),
    )
