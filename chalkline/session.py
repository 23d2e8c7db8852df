"""Spark session configuration, checkpointing and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Applied only to keys that are not already set on the session.
DEFAULT_SETTINGS = {
    # Unlike INT96, these timestamps carry min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streams that keep IDs in state indefinitely would exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "chalkline",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the spark-submit value."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply default settings and set the time zone to UTC, which this library uses throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the directory shared by all executors."""
    return f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, so that it survives executor loss."""
    _shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `frame` with `checkpoint_df` and count its rows in the same pass."""
    observation = Observation()
    return (
        checkpoint_df(frame.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `frame` to executor disks and unpersist it on exit."""
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Plan `frame` without materializing it, so that all later queries read the same splits.

    Spark otherwise recomputes file splits for each query, based on the cores available at the time.
    """
    spark = frame.sparkSession
    java_rdd = frame._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        java_rdd, frame._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to avoid leaving executors idle.

    Results are returned in input order. If a step fails, its error is raised once all have ended.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chalkline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
