"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.files import hadoop_file_system, hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, fall back to a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/reelsift-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates lineage and gives Spark accurate size statistics. A later join broadcasts the
    table only if it is small, and otherwise shuffles it in a form that lets Spark split skewed keys.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    _tables_in_scope.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block."""
    scratch_paths = []
    token = _tables_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in scratch_paths:
            hadoop_file_system(spark, path).delete(hadoop_path(spark, path), True)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    outer_scope_paths = _tables_in_scope.get([])
    with scratch_scope(spark):
        result_df = materialize(build_df())
        outer_scope_paths.append(_tables_in_scope.get().pop())
    return result_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage but preserve partitioning and row order, which seeded training relies on."""
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
