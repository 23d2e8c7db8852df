"""Spark session setup and shuffle cleanup for the corpus operators."""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from chalkline.llm.texts import BLOCK_BYTES

_ARCHIVE = "chalkline-workers.zip"
_ARCHIVE_LOCK = Lock()
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and set a default Arrow batch size limit.

    The limit is in bytes, so batches of long texts stay small.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BLOCK_BYTES))
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # Spark serves added files from its own directory, so executors need no access to this path.
    archive_path = Path(sc._temp_dir, _ARCHIVE)
    with _ARCHIVE_LOCK:
        if archive_path.exists():
            return
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action on DataFrames created in this context.

    Spark otherwise keeps the files until garbage collection. Use this for actions that write their
    result to shared storage, after which the shuffle output is no longer needed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
