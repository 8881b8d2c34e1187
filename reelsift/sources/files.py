"""Hadoop FileSystem helpers for operations other than reading and writing tables."""

import posixpath
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return hadoop_file_system(spark, path).exists(hadoop_path(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    return hadoop_file_system(spark, path).isFile(hadoop_path(spark, path))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        hadoop_file_system(spark, source),
        hadoop_path(spark, source),
        hadoop_file_system(spark, target),
        hadoop_path(spark, target),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    overwrite = False
    stream = hadoop_file_system(spark, path).create(hadoop_path(spark, path), overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_dir_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write the directory ``path`` atomically, or do nothing if it already exists.

    ``write_fn`` populates a hidden staging directory, which is then renamed to ``path``. Like
    Spark's streaming checkpoints, this requires atomic renames and a single writer.
    """
    if exists(spark, path):
        return
    staging_dir = f"{posixpath.dirname(path)}/_drafts/{uuid.uuid4().hex}"
    write_fn(staging_dir)
    file_system = hadoop_file_system(spark, path)
    if not file_system.rename(
        hadoop_path(spark, staging_dir), hadoop_path(spark, path)
    ):
        raise OSError(f"could not rename {staging_dir} to {path}")


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert ``path`` to a Hadoop ``Path``."""
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def hadoop_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for ``path``."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
