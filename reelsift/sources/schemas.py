"""Explicit schemas for the input tables, which avoid an extra scan for schema inference."""

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "questions": (
        "question_id bigint, owner_user_id bigint, creation_date timestamp, "
        "closed_date timestamp, score bigint, title string, body string"
    ),
    "question_tags": "question_id bigint, tag string",
    "stop_words": "word string",
    "csv_exports": "file_name string, dataset string, csv_text string",
    "cameras": "camera_id bigint, platform string, canvas_width int, canvas_height int",
    "frames": (
        "frame_id bigint, camera_id bigint, sent_at timestamp, received_at timestamp, "
        "payload binary"
    ),
    "frame_tensors": (
        "frame_id bigint, started_at timestamp, finished_at timestamp, tensor array<float>"
    ),
    "replies": (
        "reply_id bigint, frame_id bigint, camera_id bigint, replied_at timestamp, "
        "reply_text string"
    ),
    "object_classes": "class_name string, class_no bigint, link_url string",
    "detector_weights": "output_no bigint, bias double, weights array<double>",
    "detector_network": "network_no bigint, onnx_file binary",
}

# CSV header names that differ from the schema's column names by more than case and underscores,
# and the columns that may be missing from a CSV export.
CSV_COLUMN_ALIASES = {"question_id": "Id", "rated_at": "timestamp"}
OPTIONAL_CSV_COLUMNS = ("rated_at", "owner_user_id", "creation_date", "closed_date")
