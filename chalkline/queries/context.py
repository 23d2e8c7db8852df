"""Shared run timestamp and scratch data setup for queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs.warehouse import Warehouse
from chalkline.plans.orders.staging import stage_orders, get_valid_names, clean_rows
from chalkline.session import scratch_folder
from chalkline.sources.inputs import read_table, read_tables
from chalkline.sources.order_exports import write_exports
from chalkline.sources.responses import read_responses, write_responses
from chalkline.sources.tables import ParquetTable
from chalkline.streaming.job import StreamJob
from chalkline.streaming.replay import split_by_arrival_time, replay

# Jobs take the run timestamp as an argument. Queries use a fixed value for reproducible results.
RUN_TS = datetime(2024, 2, 1, tzinfo=UTC)
RUN_DATE = RUN_TS.date()


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse in a new scratch directory with copies of the given input tables."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.append(read_tables(spark, data_dir, *tables))
    return warehouse


def land_exports(spark: SparkSession, data_dir: str) -> str:
    """Write `order_csv_lines` as CSV files to a new directory and return its path."""
    landing_dir = scratch_folder(spark, "exports")
    write_exports(read_table(spark, data_dir, "order_csv_lines"), landing_dir)
    return landing_dir


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `api_calls` as JSON Lines files and read them back."""
    landing_dir = scratch_folder(spark, "responses")
    write_responses(read_table(spark, data_dir, "api_calls"), landing_dir)
    return read_responses(spark, landing_dir)


def read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_orders`, clean the rows and parse them into typed columns."""
    return stage_orders(clean_rows(read_table(spark, data_dir, "raw_orders")), RUN_DATE)


def read_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the course, subject and package names in `raw_orders` that are valid lookup values."""
    return get_valid_names(read_staged_orders(spark, data_dir))


def run_stream_replay(
    history: DataFrame,
    arrival_column: str,
    job_type: type[StreamJob],
    *job_args: object,
    runs: int = 2,
) -> StreamJob:
    """Replay `history` through a new streaming job and return the job.

    The input is split into `runs` batches, and the job stops after each one.
    """
    spark = history.sparkSession
    scratch_dir = scratch_folder(spark, "stream")
    job = job_type(spark, f"{scratch_dir}/output", *job_args)
    source = ParquetTable(spark, f"{scratch_dir}/inbox", history.schema)
    replay(
        job,
        split_by_arrival_time(history, arrival_column, runs),
        source,
        f"{scratch_dir}/checkpoint",
    )
    return job
