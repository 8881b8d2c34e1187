"""DuckDB reference SQL that the tests use to validate the exact (non-approximate) camera queries."""

JPEGS_CTE = "jpegs AS (SELECT DISTINCT * FROM frames WHERE hex(payload[:2]) = 'FFD8')"

PARSED_REPLIES_CTE = """
documents_in_replies AS (SELECT DISTINCT *, try_cast(reply_text AS JSON) AS j FROM replies),
detections AS (
    SELECT reply_id, (j ->> 'class_id')::BIGINT AS class_id,
        (j ->> 'confidence')::DOUBLE AS confidence, (j -> 'bounding_box')::DOUBLE[] AS box
    FROM documents_in_replies
    WHERE json_type(j, '$.class_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_array_length(j, '$.bounding_box') = 4
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(j, '$.bounding_box[*]'))
),
parsed AS (
    SELECT *, CASE WHEN class_id IS NOT NULL THEN 'detected' WHEN reply_text = 'None' THEN 'none'
        ELSE 'invalid' END AS status
    FROM documents_in_replies LEFT JOIN detections USING (reply_id)
)"""


def _byte_sql(offset: str) -> str:
    return f"('0x' || hex(payload[{offset} + 1 : {offset} + 1]))::INT"


def _pixel_sql(row_rounding: str, col_rounding: str) -> str:
    return _byte_sql(
        f"20 + 3 * ({row_rounding}(y)::INT * width + {col_rounding}(x)::INT) + n % 3"
    )


_PIXELS_CTE = f"""{JPEGS_CTE},
sized AS MATERIALIZED (
    SELECT frame_id, payload, {_byte_sql("18")} AS width, {_byte_sql("19")} AS height
    FROM (SELECT frame_id, if(octet_length(payload) >= 20, payload, NULL) AS payload FROM jpegs)
),
positions AS (
    SELECT *, least(greatest((n // 24 + 0.5) * height / 8 - 0.5, 0), height - 1) AS y,
        least(greatest((n // 3 % 8 + 0.5) * width / 8 - 0.5, 0), width - 1) AS x
    FROM (
        SELECT *, unnest(range(192)) AS n FROM sized
        WHERE width > 0 AND height > 0 AND octet_length(payload) >= 20 + 3 * width * height
    )
),
resized AS (
    SELECT frame_id, width, height, list((
        (1 - y % 1) * (1 - x % 1) * {_pixel_sql("floor", "floor")}
        + (1 - y % 1) * (x % 1) * {_pixel_sql("floor", "ceil")}
        + (y % 1) * (1 - x % 1) * {_pixel_sql("ceil", "floor")}
        + (y % 1) * (x % 1) * {_pixel_sql("ceil", "ceil")}
    ) / 255 ORDER BY n) AS pixels
    FROM positions GROUP BY ALL
)"""

SCORED_FRAMES_CTE = f"""{_PIXELS_CTE},
scored AS (
    SELECT frame_id, list(bias + list_dot_product(weights, pixels) ORDER BY output_no) AS tensor
    FROM (SELECT frame_id, pixels, unnest(range(128)) AS output_no FROM resized)
    JOIN detector_weights USING (output_no) GROUP BY ALL
)"""


def anchors_cte(tensor_table: str) -> str:
    """Build CTEs that explode complete tensors into anchors (channels ``c``) and filter by confidence."""
    return f"""
anchors AS (
    SELECT frame_id, unnest(range(n))::INT AS anchor_no,
        unnest([[tensor[c * n + a + 1]::DOUBLE FOR c IN range(8)] FOR a IN range(n)]) AS c
    FROM (
        SELECT DISTINCT ON (frame_id) frame_id, tensor, len(tensor) // 8 AS n
        FROM {tensor_table} WHERE len(tensor) % 8 = 0
    )
),
confident AS (
    SELECT frame_id, anchor_no, c[1] AS ymin, c[2] AS xmin, c[3] AS ymax, c[4] AS xmax,
        c[5] AS confidence, try_cast(trunc(c[6]) AS BIGINT) AS class_id
    FROM anchors WHERE len([v FOR v IN c[:6] IF isfinite(v)]) = 6 AND c[5] > 0.5
),
first_confident AS (SELECT DISTINCT ON (frame_id) * FROM confident ORDER BY frame_id, anchor_no)"""


def throttle_cte(order_by: str) -> str:
    """Build CTEs that recursively throttle each camera's frames in ``order_by`` order.

    ``mark`` is the send time of the last frame kept before the current one.
    """
    return f"""
queued AS (
    SELECT *, epoch_us(sent_at) AS t,
        row_number() OVER (PARTITION BY camera_id ORDER BY {order_by}, frame_id) AS n
    FROM (SELECT DISTINCT * EXCLUDE (payload) FROM frames WHERE sent_at IS NOT NULL)
),
walk AS (
    SELECT *, NULL::BIGINT AS mark, true AS is_kept FROM queued WHERE n = 1
    UNION ALL
    SELECT q.*, if(w.is_kept, w.t, w.mark) AS new_mark, q.t >= new_mark + 100000
    FROM walk w JOIN queued q ON q.camera_id = w.camera_id AND q.n = w.n + 1
)"""


FRAME_INTAKE = """
SELECT frame_id, camera_id, count(*) AS n_copies, octet_length(payload) AS n_bytes,
    make_timestamp(epoch_us(received_at))::DATE AS received_day,
    CASE WHEN hex(payload[:2]) = 'FFD8' THEN 'accepted'
        WHEN octet_length(payload) > 0 THEN 'not_jpeg' ELSE 'empty' END AS status
FROM frames GROUP BY ALL"""

FRAME_THROTTLE = f"""
WITH RECURSIVE {throttle_cte("sent_at")},
drops AS (
    SELECT camera_id, mark AS t, count(*) AS n_dropped FROM walk WHERE NOT is_kept GROUP BY ALL
)
SELECT frame_id, camera_id, sent_at, coalesce(n_dropped, 0) AS n_dropped
FROM walk LEFT JOIN drops USING (camera_id, t) WHERE is_kept"""

FRAME_MODEL_INPUTS = f"""
WITH {_PIXELS_CTE}
SELECT frame_id, if(pixels IS NULL, 'error', 'ok') AS status, width, height,
    pixels::FLOAT[] AS pixels
FROM jpegs LEFT JOIN resized USING (frame_id)"""

FRAME_MODEL_SCORES = f"WITH {SCORED_FRAMES_CTE} SELECT * FROM scored"

CONFIDENT_DETECTIONS = f"WITH {anchors_cte('frame_tensors')} SELECT * FROM confident"

DETECTION_REPLIES = f"""
WITH {anchors_cte("frame_tensors")},
logged AS (
    SELECT DISTINCT frame_id, len(tensor) > 0 AND len(tensor) % 8 = 0 AS ok FROM frame_tensors
)
SELECT frame_id,
    CASE WHEN anchor_no IS NOT NULL THEN 'detected' WHEN ok THEN 'none' ELSE 'error' END AS status,
    anchor_no, class_id, confidence,
    CASE status WHEN 'none' THEN 'None' WHEN 'detected' THEN json_object(
        'bounding_box', [ymin, xmin, ymax, xmax], 'class_id', class_id, 'confidence', confidence
    )::VARCHAR END AS reply_text
FROM logged LEFT JOIN first_confident USING (frame_id)"""

BEST_DETECTION_CENTER_LAYOUT = f"""
WITH {anchors_cte("frame_tensors")}
SELECT DISTINCT ON (frame_id) frame_id, anchor_no,
    list_position(c[5:], list_max(c[5:]))::BIGINT - 1 AS class_id, list_max(c[5:]) AS confidence,
    c[2] - c[4] / 2 AS ymin, c[1] - c[3] / 2 AS xmin,
    c[2] + c[4] / 2 AS ymax, c[1] + c[3] / 2 AS xmax
FROM anchors WHERE len([v FOR v IN c IF isfinite(v)]) = 8 AND confidence > 0.5
ORDER BY frame_id, confidence DESC, anchor_no"""

CLASS_SIGHTINGS_PER_CAMERA = f"""
WITH {anchors_cte("frame_tensors")}
SELECT camera_id, class_id, class_name, count(*) AS n_detections,
    count(DISTINCT frame_id) AS n_frames, max(confidence) AS max_confidence,
    min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM confident JOIN (SELECT DISTINCT * FROM frames) USING (frame_id)
LEFT JOIN object_classes ON class_no = class_id GROUP BY ALL"""

REPLY_OVERLAYS = f"""
WITH {PARSED_REPLIES_CTE}
SELECT reply_id, camera_id, status, class_id, confidence,
    box[2] * canvas_width AS x, box[1] * canvas_height AS y,
    (box[4] - box[2]) * canvas_width AS width, (box[3] - box[1]) * canvas_height AS height,
    class_name, link_url
FROM parsed LEFT JOIN cameras USING (camera_id) LEFT JOIN object_classes ON class_no = class_id"""

OVERLAY_EPISODES = f"""
WITH {PARSED_REPLIES_CTE},
numbered AS (
    SELECT *, lead(replied_at) OVER camera AS next_at, row_number() OVER camera AS n,
        n - row_number() OVER (PARTITION BY camera_id, class_id ORDER BY replied_at, reply_id)
            AS run
    FROM parsed WHERE status <> 'invalid'
    WINDOW camera AS (PARTITION BY camera_id ORDER BY replied_at, reply_id)
)
SELECT first(reply_id ORDER BY n) AS first_reply_id, camera_id, class_id,
    min(replied_at) AS started_at, last(next_at ORDER BY n) AS ended_at, count(*) AS n_replies,
    max(confidence) AS max_confidence
FROM numbered WHERE status = 'detected' GROUP BY camera_id, class_id, run"""

FRAME_ROUND_TRIPS = f"""
WITH {JPEGS_CTE}
SELECT frame_id, jpegs.camera_id, count(DISTINCT reply_id) AS n_replies,
    min(epoch_us(replied_at) - epoch_us(sent_at)) / 1000 AS round_trip_ms,
    min(epoch_us(finished_at) - epoch_us(started_at)) / 1000 AS inference_ms
FROM jpegs LEFT JOIN replies USING (frame_id) LEFT JOIN frame_tensors USING (frame_id)
GROUP BY ALL"""

FIRST_REPLY_LATENCY = """
SELECT camera_id, platform, first_sent_at, first_replied_at,
    (epoch_us(first_replied_at) - epoch_us(first_sent_at)) / 1000 AS latency_ms
FROM (SELECT camera_id, min(sent_at) AS first_sent_at FROM frames GROUP BY ALL)
LEFT JOIN (SELECT camera_id, min(replied_at) AS first_replied_at FROM replies GROUP BY ALL)
    USING (camera_id)
LEFT JOIN cameras USING (camera_id)"""
