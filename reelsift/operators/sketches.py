"""Single-pass approximate aggregations. Tasks exchange fixed-size sketches, never raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Retain 2**14 hashes: exact up to that many distinct values, with a 0.8% standard error beyond.
_LG_NOMINAL_ENTRIES = 14
# A frequent-items sketch's error is at most 3.5 / size of the row count, so this factor bounds
# it to a tenth of the threshold.
_TRACKED_ITEMS_PER_HITTER = 35


def estimate_distinct_counts(
    df: DataFrame, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return an approximate distinct count (``estimate``) per ``measure``, over the ``n_rows`` rows
    where all its columns are non-null. Duplicates and row order do not affect the estimate.
    """
    measure_stats = []
    for measure, columns in measures.items():
        all_non_null = F.array_min(
            F.array([F.col(column).isNotNull() for column in columns])
        )
        value_hash = F.when(all_non_null, F.xxhash64(*columns))
        estimate = F.theta_sketch_estimate(
            F.theta_sketch_agg(value_hash, _LG_NOMINAL_ENTRIES)
        )
        measure_stats.append(F.struct(F.lit(measure), F.count(value_hash), estimate))
    stats_df = df.agg(F.array(measure_stats).alias("figures")).select(
        F.inline("figures")
    )
    return stats_df.toDF("measure", "n_rows", "estimate")


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values covering at least ``min_share`` of non-null rows, with a count ``estimate``.

    There are no false negatives, and no value below 80% of ``min_share`` is reported.
    """
    cutoff = 0.9 * min_share
    n_reported = math.ceil(1.25 / min_share)
    n_tracked = math.ceil(_TRACKED_ITEMS_PER_HITTER / min_share)
    top_k_df = df.where(F.col(column).isNotNull()).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"approx_top_k(`{column}`, {n_reported}, {n_tracked})").alias("hitters"),
    )
    candidates_df = top_k_df.select(
        "n_rows", F.inline("hitters").alias(column, "estimate")
    )
    return candidates_df.where(F.col("estimate") >= cutoff * F.col("n_rows")).drop(
        "n_rows"
    )
