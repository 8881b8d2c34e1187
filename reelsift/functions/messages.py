"""Wire protocol between cameras and the detector: JPEG frames and detection replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsift.functions.detections import BOX_FIELDS

# Wire format: a frame's magic bytes, the no-detection reply, and the detection reply schema.
JPEG_MAGIC_BYTES = b"\xff\xd8"
NO_DETECTION = "None"
REPLY_SCHEMA = "bounding_box: array<double>, class_id: bigint, confidence: double"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_jpeg(payload: Column | str) -> Column:
    """Check for the JPEG magic bytes. False for heartbeats, other formats and null payloads."""
    return F.substring(payload, 1, len(JPEG_MAGIC_BYTES)).eqNullSafe(
        F.lit(JPEG_MAGIC_BYTES)
    )


def encode_reply(detection: Column) -> Column:
    """Serialize a detection as a JSON reply, or return ``NO_DETECTION`` if it is null."""
    message = F.struct(
        F.array([detection[name] for name in BOX_FIELDS]).alias("bounding_box"),
        detection["class_id"].alias("class_id"),
        detection["confidence"].alias("confidence"),
    )
    return F.when(detection.isNull(), NO_DETECTION).otherwise(F.to_json(message))


def parse_reply(text: Column | str) -> Column:
    """Parse a reply's box coordinates, class and confidence; null unless a complete detection."""
    # ``from_json`` ignores trailing garbage, so wrap the text in an array that must end with a
    # sentinel. The sentinel is a digest of the text, so the text itself cannot spoof it.
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"end_mark":"'), sentinel, F.lit('"}]')
    )
    messages = F.from_json(
        wrapped,
        f"array<struct<{REPLY_SCHEMA}, end_mark: string>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the parsed value to a lambda variable to avoid re-parsing the JSON for each field.
    return F.transform(
        F.array(messages), lambda parsed: _parse_single_detection(parsed, sentinel)
    )[0]


def _parse_single_detection(messages: Column, sentinel: Column) -> Column:
    message = F.get(messages, 0)
    box = message["bounding_box"]
    fields = {name: F.get(box, position) for position, name in enumerate(BOX_FIELDS)}
    fields |= {name: message[name] for name in ("confidence", "class_id")}
    is_single_message = (F.size(messages) == 2) & (
        F.get(messages, 1)["end_mark"] == sentinel
    )
    is_complete = is_single_message & (F.size(box) == len(BOX_FIELDS))
    for value in fields.values():
        is_complete &= value.isNotNull()
    return F.when(
        is_complete, F.struct([value.alias(name) for name, value in fields.items()])
    )
