"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.operators.sketches import estimate_distinct_counts, find_heavy_hitters
from reelsift.plans.camera.timing import PERCENTILES, inference_time_percentiles
from reelsift.plans.ingest.profiling import distinct_counts_approx
from tests.support.compare import to_sorted_rows, run_sql


def test_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    measures = {
        "users": ("ratings", "user_id"),
        "movies": ("ratings", "movie_id"),
        "pairs": ("ratings", "user_id || ':' || movie_id"),
        "questions": ("question_tags", "question_id"),
        "tags": ("question_tags", "tag"),
    }
    sql = " UNION ALL ".join(
        f"SELECT '{name}', count({expr}), count(DISTINCT {expr}) FROM {table}"
        for name, (table, expr) in measures.items()
    )
    assert to_sorted_rows(distinct_counts_approx(spark, odd_dir)) == to_sorted_rows(
        run_sql(sql, odd_dir)
    )


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    ids_df = spark.range(300_000, numPartitions=1)
    estimate = estimate_distinct_counts(ids_df, {"ids": ["id"]}).first().estimate
    estimate_with_duplicates = (
        estimate_distinct_counts(ids_df.union(ids_df).repartition(5), {"ids": ["id"]})
        .first()
        .estimate
    )
    assert estimate == estimate_with_duplicates == pytest.approx(300_000, rel=0.03)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    value = (
        F.when(bucket < 330, -1)
        .when(bucket < 340, -2)
        .when(bucket < 347, -3)
        .otherwise(F.col("id"))
    )
    tags_df = spark.range(200_000).select(value.cast("string").alias("tag"))
    heavy_hitters = dict(find_heavy_hitters(tags_df, "tag", min_share=0.01).collect())
    assert heavy_hitters == pytest.approx({"-1": 66_000, "-2": 2_000}, abs=200)


def test_inference_time_percentiles(spark, odd_dir):
    sql = """
        SELECT make_timestamp(epoch_us(started_at))::DATE,
            list((epoch_us(finished_at) - epoch_us(started_at)) / 1000)
        FROM (SELECT DISTINCT frame_id, started_at, finished_at FROM frame_tensors)
        WHERE finished_at IS NOT NULL GROUP BY ALL"""
    durations_by_day = {
        day: np.array(durations)
        for day, durations in to_sorted_rows(run_sql(sql, odd_dir))
    }
    daily_stats = inference_time_percentiles(spark, odd_dir).collect()
    assert {row.started_day for row in daily_stats} == durations_by_day.keys()
    for row in daily_stats:
        durations = durations_by_day[row.started_day]
        assert (row.n_frames, row.max_ms) == (len(durations), durations.max())
        for name, quantile in PERCENTILES.items():
            assert (
                (durations < row[name]).mean()
                <= quantile
                <= (durations <= row[name]).mean()
            )
