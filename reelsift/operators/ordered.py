"""Running aggregates over groups that may be too large for one task.

A plain window function sends an entire group to one task. Here rows are range-partitioned into
slices of similar size, the window runs within each slice, and a group that spans slices carries
one partial aggregate from each slice into the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.workspace import materialize

SLICE_COL = "slice_no"
MAX_SLICE_ROWS = 2_000_000

SortOrder = Sequence[Column | str]


def assign_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a ``slice_no`` that is non-decreasing in ``order_by``, materialized to keep it stable.

    Each range partition is one slice, or several if it has more than ``MAX_SLICE_ROWS`` rows.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_no = F.expr(f"monotonically_increasing_id() div {MAX_SLICE_ROWS}")
    return materialize(sorted_df.withColumn(SLICE_COL, slice_no))


def is_single_slice(sliced: DataFrame) -> bool:
    """Return whether ``assign_range_slices`` put all rows in the first slice."""
    return sliced.where(F.col(SLICE_COL) > 0).isEmpty()


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group; 0 for the first row."""

    def null_safe_add(carry: Column, slice_sum: Column) -> Column:
        return F.zeroifnull(carry) + F.zeroifnull(slice_sum)

    return _with_preceding_aggregate(
        df.withColumn(output_col, value),
        keys,
        order_by,
        output_col,
        F.sum,
        null_safe_add,
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows of each group; null for the first."""
    return _with_preceding_aggregate(
        df.withColumn(output_col, value), keys, order_by, output_col, F.max, F.greatest
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    return with_preceding_sum(df, keys, order_by, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + start
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    For ``k`` up to 1,000 Spark limits each group before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= k)


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    col_name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = assign_range_slices(df, [*keys, *order_by])
    frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(SLICE_COL, *keys).orderBy(*order_by).rowsBetween(*frame)
    )
    windowed = sliced.withColumn(col_name, aggregate(col_name).over(preceding_rows))
    if is_single_slice(sliced):
        return windowed.withColumn(
            col_name, combine(F.lit(None), F.col(col_name))
        ).select(df.columns)

    join_key = F.struct(SLICE_COL, *keys)
    preceding_slices = Window.partitionBy(*keys).orderBy(SLICE_COL).rowsBetween(*frame)
    carry_df = (
        sliced.groupBy(SLICE_COL, *keys)
        .agg(aggregate(col_name).alias(col_name))
        .select(
            join_key.alias("piece"),
            aggregate(col_name).over(preceding_slices).alias("carried"),
        )
        .where(F.col("carried").isNotNull())
    )
    # Broadcast at most one row per slice: only its first group can start in an earlier slice.
    joined = windowed.join(F.broadcast(carry_df), join_key == F.col("piece"), "left")
    return joined.withColumn(
        col_name, combine(F.col("carried"), F.col(col_name))
    ).select(df.columns)
