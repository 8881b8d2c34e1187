"""Count the frames and boxes that pass each candidate confidence threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD_PERCENTS = tuple(range(10, 100, 10))
COUNT_SCHEMA = "camera_id bigint, threshold_pct int, n_frames bigint, n_detected bigint, n_boxes bigint"


def count_boxes_by_threshold(detections: Column) -> Column:
    """Count a frame's detections with confidence above each candidate threshold."""

    def count_above(threshold_pct: Column) -> Column:
        return F.size(
            F.filter(
                detections["confidence"], lambda score: score > threshold_pct / 100
            )
        )

    return F.transform(F.lit(list(THRESHOLD_PERCENTS)), count_above)


def frame_counts(frames_df: DataFrame) -> DataFrame:
    """Explode frames with ``camera_id`` and ``boxes_by_threshold`` into ``COUNT_SCHEMA`` rows."""
    thresholds = F.lit(list(THRESHOLD_PERCENTS)).alias("threshold_pct")
    threshold_counts = F.arrays_zip(
        thresholds, F.col("boxes_by_threshold").alias("n_boxes")
    )
    return frames_df.select("camera_id", F.inline(threshold_counts)).withColumns(
        {"n_frames": F.lit(1), "n_detected": F.least("n_boxes", F.lit(1))}
    )


def summed_counts(counts: DataFrame) -> DataFrame:
    """Sum ``COUNT_SCHEMA`` rows per camera and threshold."""
    totals = [F.sum(name).alias(name) for name in ("n_frames", "n_detected", "n_boxes")]
    return counts.groupBy("camera_id", "threshold_pct").agg(*totals)
