"""Parquet tables with a declared schema and layout. Concurrent writers are not supported."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.functions.dates import format_month
from chalkline.operators.ranking import last_per_key
from chalkline.schemas import LONG, TEXT, build_struct
from chalkline.sources import files
from chalkline.sources.batching import load_stream


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as log entries."""
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


class ParquetTable:
    """A table backed by a directory of Parquet files. A missing directory reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def data_path(self) -> str:
        """Return the directory containing the table's current data files."""
        return self.path

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self.data_path())

    def read(self) -> DataFrame:
        """Read the table's current rows; later appends are not visible in the result."""
        path = self.data_path()
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def read_partitions(
        self, partitions: Iterable[str], *, with_files: bool = False
    ) -> DataFrame:
        """The rows in these existing subfolders, such as `month=2024-01`.

        Unlike a filter on `read`, this does not even list the files of the other partitions.
        `with_files` adds the path and size of each row's file, as `file` and `file_bytes`.
        """
        paths = [f"{self.path}/{partition}" for partition in partitions]
        schema = (
            build_struct(self.schema, file=TEXT, file_bytes=LONG)
            if with_files
            else self.schema
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        file_metadata = {
            "file": col("_metadata.file_path"),
            "file_bytes": col("_metadata.file_size"),
        }
        return (df.withColumns(file_metadata) if with_files else df).select(
            *schema.names
        )

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows, up to `batch_limit` files per micro-batch."""
        self.create()
        reader = self.spark.readStream.format("parquet").schema(self.schema)
        return load_stream(reader.option("path", self.data_path()), batch_limit)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows. Set `clustered` to skip the shuffle if already clustered by partition."""
        self._writer(df, clustered).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not yet in the table, making the write idempotent."""
        self.append(df.join(self.read(), list(keys), "left_anti"))

    def overwrite_partitions(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(
                f"The table at {self.path} has no partitions to overwrite."
            )
        writer = self._writer(df, clustered).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        df = df.select(*self.schema.names).to(self.schema)
        if self.partition_by and not clustered:
            # Unlike repartition, rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.partitionBy(*self.partition_by)


class MonthlyTable(ParquetTable):
    """A table partitioned by the calendar month of `time_column`, as `month=YYYY-MM`.

    Sorting each file by `sort_by` enables data skipping based on Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, build_struct(schema, month=TEXT), ["month"], sort_by
        )
        self.time_column = time_column

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        return super()._writer(
            df.withColumn("month", format_month(self.time_column)), clustered
        )


class SnapshotTable(ParquetTable):
    """A versioned table that supports updates. Each write goes to a new numbered directory.

    `version=<n>` holds a full snapshot, and `changes=<n>` holds rows to upsert by `key`.
    Readers see only committed directories, so a write can read the table it replaces, and a
    failed write leaves the previous data intact. Old directories are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        max_changes: int = 48,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.max_changes = max_changes

    def data_path(self) -> str:
        return f"{self.path}/version={self._current_version()}"

    def is_written(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._current_version() > 0

    def read(self) -> DataFrame:
        if not (pending_dirs := self._pending_changes()):
            return super().read()
        changelog = ParquetTable(
            self.spark, self.path, build_struct(self.schema, changes=LONG)
        )
        changes = changelog.read_partitions(pending_dirs)
        latest_changes = last_per_key(changes, [self.key], ["changes"]).drop("changes")
        return latest_changes.unionByName(
            super().read().join(changes, self.key, "left_anti")
        )

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        self.write_version(self.read().unionByName(df.select(*self.schema.names)))

    def write_version(self, df: DataFrame) -> None:
        """Write `df` as a new snapshot, replacing the table's contents."""
        self._write("version", df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have unique keys. Compact after every `max_changes` upserts."""
        self._write("changes", df)
        if len(self._pending_changes()) >= self.max_changes:
            self.consolidate()

    def consolidate(self) -> None:
        """Compact pending changes into a new snapshot, so `data_path` holds the whole table."""
        if self._pending_changes():
            self.write_version(self.read())

    def _write(self, prefix: str, df: DataFrame) -> None:
        sequence_number = (
            max(self._numbers("version") + self._numbers("changes"), default=0) + 1
        )
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{prefix}={sequence_number}")

    def _current_version(self) -> int:
        versions_desc = reversed(self._numbers("version"))
        return next((n for n in versions_desc if self._is_complete(f"version={n}")), 0)

    def _pending_changes(self) -> list[str]:
        version = self._current_version()
        change_dirs = (f"changes={n}" for n in self._numbers("changes") if n > version)
        return list(filter(self._is_complete, change_dirs))

    def _numbers(self, prefix: str) -> list[int]:
        return sorted(
            map(int, files.list_partition_values(self.spark, self.path, prefix))
        )

    def _is_complete(self, dir_name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{dir_name}/_SUCCESS")
