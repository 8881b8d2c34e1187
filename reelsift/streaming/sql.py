"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from reelsift.plans.camera.sql import (
    JPEGS_CTE,
    PARSED_REPLIES_CTE,
    SCORED_FRAMES_CTE,
    anchors_cte,
    throttle_cte,
)
from reelsift.plans.tagging.sql import TAG_COUNTS_CTE

CURRENT_RATINGS = """
SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
ORDER BY user_id, movie_id, rated_at DESC NULLS LAST, rating DESC"""

TAG_COUNTS = f"WITH {TAG_COUNTS_CTE} SELECT * FROM counts"

FRAME_DETECTIONS = f"""
WITH {SCORED_FRAMES_CTE}, {anchors_cte("scored")}
SELECT frame_id, camera_id,
    CASE WHEN tensor IS NULL THEN 'error' WHEN anchor_no IS NULL THEN 'none' ELSE 'detected' END
        AS status,
    ymin, xmin, ymax, xmax, confidence, class_id
FROM jpegs LEFT JOIN scored USING (frame_id) LEFT JOIN first_confident USING (frame_id)"""

KEPT_FRAMES = f"""
WITH RECURSIVE {throttle_cte("received_at")}
SELECT frame_id, camera_id, sent_at, (t - mark) / 1000 AS gap_ms FROM walk WHERE is_kept"""

FRAME_OVERLAYS = f"""
WITH RECURSIVE {throttle_cte("received_at")}, {SCORED_FRAMES_CTE}, {anchors_cte("scored")}
SELECT frame_id, camera_id, confidence, xmin * canvas_width AS x, ymin * canvas_height AS y,
    (xmax - xmin) * canvas_width AS width, (ymax - ymin) * canvas_height AS height,
    class_name, link_url
FROM walk JOIN first_confident USING (frame_id) LEFT JOIN cameras USING (camera_id)
LEFT JOIN object_classes ON class_no = class_id
WHERE is_kept"""

FRAME_LATENCIES = f"""
WITH {JPEGS_CTE},
waits AS (
    SELECT f.frame_id, f.camera_id,
        min(epoch_us(replied_at) - epoch_us(sent_at)) / 1000 AS latency_ms
    FROM jpegs f LEFT JOIN replies r
        ON r.frame_id = f.frame_id AND epoch_us(replied_at) - epoch_us(sent_at) BETWEEN 0 AND 30e6
    WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT frame_id, camera_id, if(latency_ms IS NULL, 'timed_out', 'answered') AS status, latency_ms
FROM waits"""

HOURLY_CLASS_COUNTS = f"""
WITH {PARSED_REPLIES_CTE}
SELECT to_timestamp(floor(epoch(replied_at) / 3600) * 3600) AS hour_start, class_id, class_name,
    count(*) AS n_detections, count(DISTINCT camera_id) AS n_cameras,
    avg(confidence) AS mean_confidence
FROM parsed LEFT JOIN object_classes ON class_no = class_id
WHERE status = 'detected' GROUP BY ALL"""

CAMERA_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER camera > 30e6 AS is_start
    FROM (SELECT DISTINCT * FROM frames WHERE sent_at IS NOT NULL)
    WINDOW camera AS (PARTITION BY camera_id ORDER BY sent_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (is_start) OVER (PARTITION BY camera_id ORDER BY sent_at) AS session_no
    FROM gaps
)
SELECT camera_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
    count(*) FILTER (hex(payload[:2]) = 'FFD8') AS n_jpeg,
    (n_messages - 1) * 1e6 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0)
        AS messages_per_second
FROM numbered GROUP BY camera_id, session_no"""
