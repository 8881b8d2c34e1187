"""Key-based joins, filters and deduplication that minimize shuffling of wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.workspace import materialize

MAX_BROADCAST_CONFIG_KEY = "spark.reelsift.maxBroadcastRows"
MAX_BROADCAST_ROWS = 2_000_000


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table of a few fixed-width columns for joining to a larger or wider one.

    It is broadcast if it has at most ``spark.reelsift.maxBroadcastRows`` rows. Otherwise the
    join shuffles both sides, in a form that lets Spark split skewed keys.
    """
    materialized = materialize(df)
    return _broadcast_if_small(materialized, materialized.count())


def join_and_repartition(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    partition_key: str,
    n_partitions: int,
) -> DataFrame:
    """Join to a narrow lookup table on ``join_key`` and partition the result by ``partition_key``.

    If the lookup table is small enough to broadcast, ``df`` is shuffled only once, before the
    join fans out its rows.
    """
    if _is_broadcastable(lookup, lookup.count()):
        return df.repartition(n_partitions, partition_key).join(
            F.broadcast(lookup), join_key
        )
    return df.join(lookup, join_key).repartition(n_partitions, partition_key)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join to the materialized ``keys_df``, or return all rows if it is too large to broadcast."""
    if not _is_broadcastable(keys_df, keys_df.count()):
        return df
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column | None = None
) -> DataFrame:
    """Keep one row per key: the minimum by ``order_by``, or any row if duplicates are identical.

    The key must not be null. Duplicates are detected on the key column alone, and only rows with
    duplicate keys are aggregated.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    duplicate_keys = materialize(key_counts.where(F.col("n_rows") > 1).select(key))
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return df
    lookup = _broadcast_if_small(duplicate_keys, n_duplicate_keys)
    first_row = (
        F.first(F.struct("*"))
        if order_by is None
        else F.min_by(F.struct("*"), order_by)
    )
    deduplicated = (
        df.join(lookup, key, "left_semi").groupBy(key).agg(first_row.alias("chosen"))
    )
    return deduplicated.select("chosen.*").unionByName(
        df.join(lookup, key, "left_anti")
    )


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if _is_broadcastable(df, n_rows) else df


def _is_broadcastable(df: DataFrame, n_rows: int) -> bool:
    max_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_ROWS)
    )
    return n_rows <= int(max_rows)
