"""Helpers for splitting work into pieces (logical partitions) of bounded size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

_MANY_PIECES_PER_TASK = 20


def block_count(n_rows: int, max_rows: int) -> int:
    """Return the minimum number of blocks needed for at most about ``max_rows`` rows each."""
    return max(1, math.ceil(n_rows / max_rows))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive work, if it has few partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def group_by_piece(df: DataFrame, piece_id: Column, n_pieces: int) -> GroupedData:
    """Group rows by ``piece_id``, which must be less than ``n_pieces``."""
    return _assign_round_robin(df, piece_id, n_pieces)[0].groupBy("piece")


def repartition_by_piece(df: DataFrame, piece_id: Column, n_pieces: int) -> DataFrame:
    """Add ``piece_id`` (less than ``n_pieces``) as the ``piece`` column and repartition by it."""
    keyed_df, is_partitioned = _assign_round_robin(df, piece_id, n_pieces)
    return keyed_df if is_partitioned else keyed_df.repartition("piece")


def _assign_round_robin(
    df: DataFrame, piece_id: Column, n_pieces: int
) -> tuple[DataFrame, bool]:
    """Partition round-robin by piece if there are few pieces, as hashing would leave tasks idle."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not 1 < n_pieces <= _MANY_PIECES_PER_TASK * n_partitions:
        return df.withColumn("piece", piece_id.cast("bigint")), False
    keyed_df = df.withColumn("piece", piece_id.cast("int"))
    return keyed_df.repartitionById(min(n_pieces, n_partitions), "piece"), True


@dataclass(frozen=True)
class PieceSizeLimits:
    """The minimum row count that justifies a separate task, and the maximum one task can hold."""

    least: int
    most: int

    def count(self, spark: SparkSession, n_rows: int) -> int:
        """Return one piece per core within the size limits, for partitioning-independent work."""
        target_count = min(spark.sparkContext.defaultParallelism, n_rows // self.least)
        return max(target_count, block_count(n_rows, self.most))

    def fixed_count(self, n_rows: int) -> int:
        """Return a cluster-independent count for seeded fits. Count and size grow with the data."""
        target_count = n_rows // self.least
        return max(
            min(target_count, math.isqrt(8 * target_count)),
            block_count(n_rows, self.most),
        )
