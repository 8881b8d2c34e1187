"""Deterministic hash-based samples, splits and folds that depend only on a row's key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(keys: Sequence[str], percent: int, seed: int) -> Column:
    """Check whether a row is in a deterministic sample of ``percent`` percent of all keys.

    The bucket is the first 32 bits of the MD5 of ``seed:key:...`` modulo 100, with null keys
    treated as empty strings, so any SQL engine can reproduce it.
    """
    key_parts = [F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *key_parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100 < percent


def hash_bucket(keys: Sequence[str], n_buckets: int | Column) -> Column:
    """Hash keys uniformly into ``[0, n_buckets)``, independently of ``in_sample``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
