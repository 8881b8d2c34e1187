"""Write a job's tables, reports and models to its output directory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.files import write_dir_atomically
from reelsift.sources.stored_table import StoredTable
from reelsift.workspace import new_scratch_path, scratch_scope

MAX_LOGGED_ROWS = 50

log = logging.getLogger(__name__)


class Outputs:
    """Writes named outputs under ``output_dir``, or under a new scratch directory by default.

    Outputs are never overwritten: writing a table that already exists raises an error.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the output path for the named file or directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Write ``<name>.<format>`` and read it back to avoid recomputing ``df``."""
        path = self.path(f"{name}.{format}")
        df.write.format(format).save(path)
        log.info("wrote %s", path)
        return self.spark.read.format(format).schema(df.schema).load(path)

    def table_once(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the table ``<name>.parquet``, building it only if no previous run completed it."""
        path = self.path(f"{name}.parquet")
        with scratch_scope(self.spark):
            write_dir_atomically(
                self.spark,
                path,
                lambda staging_path: build_df().write.parquet(staging_path),
            )
        log.info("%s is complete", path)
        return self.spark.read.parquet(path)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report table and log its first rows."""
        written_df = self.table(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                written_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return written_df

    def stored(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        format: str = "parquet",
    ) -> StoredTable:
        """Return an incremental table that persists across runs with the same output directory."""
        return StoredTable(self.spark, self.path(name), schema, merge, format)
