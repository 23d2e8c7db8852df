"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chalkline.session import scratch_folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the `<column>=<value>` subdirectories, or `[]` if `path` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return [
        child.removeprefix(prefix) for child in children if child.startswith(prefix)
    ]


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory shared by all executors and delete it on exit."""
    path = scratch_folder(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
