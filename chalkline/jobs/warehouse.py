"""Schemas and storage layouts for all warehouse tables, under one root directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline import schemas
from chalkline.functions.social import COMMENT_WEIGHT, LIKE_WEIGHT, SHARE_WEIGHT
from chalkline.operators.numbering import next_id
from chalkline.operators.sets import union_all
from chalkline.plans.integrity import CONSTRAINTS
from chalkline.session import run_concurrently
from chalkline.sources import files
from chalkline.sources.tables import MonthlyTable, ParquetTable, SnapshotTable

_ENGAGEMENT_VIEW = f"""
    CREATE OR REPLACE VIEW {{database}}.video_engagement AS
    SELECT videos.id, user_id, username, caption, create_time, {", ".join(schemas.COUNTER_COLUMNS)},
           if(view_count > 0,
              ({LIKE_WEIGHT}D * like_count + {COMMENT_WEIGHT}D * comment_count
               + {SHARE_WEIGHT}D * share_count) / view_count,
              0D) AS engagement_score
    FROM {{database}}.videos JOIN {{database}}.social_users ON videos.user_id = social_users.id
"""


class Warehouse:
    """Registry of a warehouse's tables. Tables that do not exist yet read as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        # Qualify the path, or the catalog would resolve a relative one against its own directory.
        self.location = files.qualify_path(spark, location)
        self.tables: dict[str, ParquetTable] = {}

        self.subjects = self._declare(ParquetTable, "subjects", schemas.SUBJECTS)
        self.courses = self._declare(ParquetTable, "courses", schemas.COURSES)
        self.packages = self._declare(ParquetTable, "packages", schemas.PACKAGES)
        self.package_courses = self._declare(
            ParquetTable, "package_courses", schemas.PACKAGE_COURSES
        )
        self.course_orders = self._declare(
            MonthlyTable,
            "course_orders",
            schemas.COURSE_ORDERS,
            time_column="order_date",
            sort_by=["course_id", "order_date"],
        )
        self.monthly_sales = self._declare(
            ParquetTable, "monthly_sales", schemas.MONTHLY_SALES, partition_by=["month"]
        )

        self.accounts = self._declare(
            SnapshotTable, "accounts", schemas.ACCOUNTS, key="username"
        )
        self.social_users = self._declare(
            SnapshotTable, "social_users", schemas.SOCIAL_USERS, key="id"
        )
        self.videos = self._declare(ParquetTable, "videos", schemas.VIDEOS)
        self.seen_videos = self._declare(
            ParquetTable, "seen_videos", schemas.SEEN_VIDEOS
        )
        self.video_metrics_hourly = self._declare(
            MonthlyTable,
            "video_metrics_hourly",
            schemas.VIDEO_METRICS_HOURLY,
            time_column="hour",
            sort_by=["video_id", "hour"],
        )

        self.order_loads = self._declare(
            ParquetTable, "order_loads", schemas.ORDER_LOADS
        )
        self.rejected_orders = self._declare_per_load(
            "rejected_orders", schemas.REJECTED_ORDERS
        )
        self.load_log = self._declare_per_load("load_log", schemas.LOAD_LOG)
        self.step_log = self._declare(ParquetTable, "step_log", schemas.STEP_LOG)

        self.rejected_rows = self._declare(
            ParquetTable, "rejected_rows", schemas.REJECTED_ROWS
        )
        self.ingest_log = self._declare(ParquetTable, "ingest_log", schemas.INGEST_LOG)
        self.ingest_step_log = self._declare(
            ParquetTable, "ingest_step_log", schemas.STEP_LOG
        )
        self.scheduled_calls = self._declare(
            ParquetTable, "scheduled_calls", schemas.SCHEDULED_CALLS
        )
        self.late_calls = self._declare(
            ParquetTable, "late_calls", schemas.API_RESPONSES
        )
        self.unreadable_responses = self._declare(
            ParquetTable, "unreadable_responses", schemas.UNREADABLE_LINES
        )

    def create_missing(self) -> None:
        """Create any missing tables as empty tables."""
        for table in self.tables.values():
            table.create()

    def append(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently, without checking constraints."""
        tasks = (
            partial(self.tables[name].append, df) for name, df in dfs_by_table.items()
        )
        run_concurrently(self.spark, *tasks)

    def next_id(self, name: str) -> int:
        """Return the next available id for a table.

        Foreign keys in child tables count as used, so a new row never matches orphaned records.
        """
        key = CONSTRAINTS[name].key
        children = [
            child
            for child, rules in CONSTRAINTS.items()
            if rules.parents.get(key) == name
        ]
        id_dfs = (self.tables[table].read().select(key) for table in (name, *children))
        return next_id(union_all(id_dfs), key)

    def register(self, database: str) -> None:
        """Register the tables and the `video_engagement` view in the catalog for SQL access.

        Call it again after a job to pick up new partitions and table versions.
        """
        if not database.isidentifier():
            raise ValueError(f"Not a database name: {database!r}")
        self.create_missing()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", [self.location]
        )
        for name, table in self.tables.items():
            self._register_table(f"{database}.{name}", table)
        self.spark.sql(_ENGAGEMENT_VIEW.format(database=database))

    def _register_table(self, name: str, table: ParquetTable) -> None:
        if isinstance(table, SnapshotTable):
            table.consolidate()
        path = table.data_path()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        if not self.spark.catalog.tableExists(name):
            definition = f"({table.schema.toDDL()}) USING parquet {partition_clause}"
            self.spark.sql(f"CREATE TABLE {name} {definition} LOCATION ?", [path])
        elif isinstance(table, SnapshotTable):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [path])
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _declare_per_load(self, name: str, schema: StructType) -> ParquetTable:
        """Declare a table partitioned by `load_id`, so a retried load overwrites its partition."""
        schema = schemas.build_struct(schema, load_id=schemas.LONG)
        return self._declare(ParquetTable, name, schema, partition_by=["load_id"])

    def _declare(
        self,
        table_cls: type[ParquetTable],
        name: str,
        schema: StructType,
        **options: object,
    ) -> ParquetTable:
        self.tables[name] = table_cls(
            self.spark, f"{self.location}/{name}", schema, **options
        )
        return self.tables[name]
