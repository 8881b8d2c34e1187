"""Context managers that temporarily override Spark session configuration in tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelsift.operators.keyed import MAX_BROADCAST_CONFIG_KEY

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_CONFIG_KEY: "-1",
}


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def parallelism(spark: SparkSession, n_cores: int) -> Iterator[None]:
    """Set the default parallelism and the scan and shuffle partition counts to ``n_cores``."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.leafNodeDefaultParallelism",
    )
    with patch.object(SparkContext, "defaultParallelism", n_cores):
        with spark_settings(spark, dict.fromkeys(config_keys, str(n_cores))):
            yield
