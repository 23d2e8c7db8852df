"""Queries that load orders into a warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit, xxhash64

from chalkline.jobs import order_load
from chalkline.jobs.bootstrap import bootstrap
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import filter_accepted_rows
from chalkline.operators.numbering import next_id
from chalkline.operators.sets import union_all
from chalkline.plans.integrity import CONSTRAINTS, find_foreign_key_violations
from chalkline.plans.orders import lookups, reports, staging
from chalkline.queries.context import (
    RUN_DATE,
    RUN_TS,
    land_exports,
    create_scratch_warehouse,
    read_lookup_names,
    read_staged_orders,
)
from chalkline.schemas import FLAT_ORDERS
from chalkline.session import run_concurrently, scratch_folder
from chalkline.sources import order_exports
from chalkline.sources.inputs import read_table, read_tables
from chalkline.sources.tables import ParquetTable
from chalkline.streaming.orders import OrderFiles, WarehouseOrders
from chalkline.streaming.replay import stop_before_commit

_ORDER_TABLES = ("subjects", "courses", "packages", "course_orders")


def orders_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a copy of the stored tables and return new orders with lookup names."""
    warehouse, exports = _prepare_warehouse_and_exports(spark, data_dir, *_ORDER_TABLES)
    order_load.load_orders(warehouse, exports, RUN_TS)
    return (
        warehouse.course_orders.read()
        .filter(_is_new(spark, data_dir, "course_orders"))
        .join(warehouse.courses.read(), "course_id", "left")
        .join(warehouse.subjects.read(), "subject_id", "left")
        .join(warehouse.packages.read(), "package_id", "left")
        .select(
            "order_id",
            "user_id",
            "course_name",
            "subject_name",
            "package_name",
            "order_date",
            "amount",
            "payment_status",
        )
    )


def orders_etl_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same exports twice and return per-table row counts before and after each load."""
    warehouse, exports = _prepare_warehouse_and_exports(spark, data_dir, *_ORDER_TABLES)
    snapshots = [_snapshot_ids(warehouse)]
    for _ in range(2):
        order_load.load_orders(Warehouse(spark, warehouse.location), exports, RUN_TS)
        snapshots.append(_snapshot_ids(warehouse))
    return union_all(
        _count_snapshot_rows(name, [snapshot[name] for snapshot in snapshots])
        for name in _ORDER_TABLES
    )


def orders_csv_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into an empty warehouse and return the top five courses per month.

    New ids are assigned in name order, so ties are broken by course name, then subject name.
    """
    warehouse, exports = _prepare_warehouse_and_exports(spark, data_dir)
    order_load.load_orders(warehouse, exports, RUN_TS)
    return reports.top_courses_by_month(
        warehouse.course_orders.read(),
        warehouse.courses.read(),
        warehouse.subjects.read(),
    )


def load_throughput_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports and return each step's logged duration, progress and rows per second."""
    warehouse, exports = _prepare_warehouse_and_exports(spark, data_dir)
    order_load.load_orders(warehouse, exports, RUN_TS)
    return warehouse.step_log.read()


def orders_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export lines and return the per-file summary written to the load log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    lines = order_exports.parse_lines(read_table(spark, data_dir, "order_csv_lines"))
    validated = staging.validate_orders(staging.stage_orders(lines, RUN_DATE))
    order_load.log_load(warehouse, validated, RUN_TS, load_id=1)
    return warehouse.load_log.read().drop("run_ts", "load_id")


def orders_flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order sheet from headerless CSV into a flat, typed table."""
    folder = scratch_folder(spark, "flat-orders")
    raw_orders = read_table(spark, data_dir, "raw_orders").drop("row_id")
    order_exports.write_headerless(raw_orders, f"{folder}/csv", line_end="\n")
    target = ParquetTable(spark, f"{folder}/table", FLAT_ORDERS)
    order_load.load_flat_orders(target, f"{folder}/csv", line_end="\n", multiline=True)
    return target.read()


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports in two batches, restarting in between, and return monthly totals."""
    folder = scratch_folder(spark, "order-files")
    job = OrderFiles(spark, f"{folder}/output", RUN_DATE)
    for batch in _split_exports(spark, data_dir):
        order_exports.write_exports(batch, f"{folder}/inbox")
        stream = order_exports.stream_export_lines(spark, f"{folder}/inbox")
        job.catch_up(stream, f"{folder}/checkpoint")
    return job.read()


def stream_orders_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into the warehouse and return sales by month and dimension names.

    The job is stopped before a commit and then restarted from its checkpoint.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, *_ORDER_TABLES)
    folder = scratch_folder(spark, "order-files")
    job = WarehouseOrders(warehouse, RUN_TS)
    runners = (stop_before_commit, WarehouseOrders.catch_up)
    for batch, runner in zip(_split_exports(spark, data_dir), runners):
        order_exports.write_exports(batch, f"{folder}/inbox")
        stream = order_exports.stream_export_lines(spark, f"{folder}/inbox")
        runner(job, stream, f"{folder}/checkpoint")
    dimensions = (
        warehouse.tables[name].read() for name in ("courses", "subjects", "packages")
    )
    sales = reports.sales_by_dimensions(
        job.read(), *dimensions, _is_new(spark, data_dir, "course_orders")
    )
    return sales.withColumnRenamed("new_sales", "streamed_count")


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored tables into a new warehouse; the rows loaded and rejected per table."""
    sources = read_tables(spark, data_dir, *CONSTRAINTS)
    return bootstrap(
        create_scratch_warehouse(spark, data_dir),
        sources,
        f"warehouse_{uuid.uuid4().hex}",
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign key values in the stored tables."""
    return find_foreign_key_violations(read_tables(spark, data_dir, *CONSTRAINTS))


def upsert_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new subjects from the order sheet and return the updated lookup table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "subjects")
    order_load.merge_subjects(warehouse, read_lookup_names(spark, data_dir))
    is_new = _is_new(spark, data_dir, "subjects")
    return warehouse.subjects.read().select("subject_name", "subject_id", is_new)


def upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new courses from the order sheet and return the lookup table with subject names."""
    warehouse = create_scratch_warehouse(spark, data_dir, "subjects", "courses")
    order_load.merge_courses(warehouse, read_lookup_names(spark, data_dir))
    is_new = _is_new(spark, data_dir, "courses")
    joined = warehouse.courses.read().join(warehouse.subjects.read(), "subject_id")
    return joined.select("course_name", "subject_name", "course_id", is_new)


def upsert_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new package durations from the order sheet and return the updated lookup table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "packages")
    order_load.merge_packages(warehouse, read_lookup_names(spark, data_dir))
    is_new = _is_new(spark, data_dir, "packages")
    return warehouse.packages.read().select("package_name", "package_id", is_new)


def build_package_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the package-to-course bridge table from the pairs found in orders."""
    bridge = create_scratch_warehouse(spark, data_dir).package_courses
    bridge.append(lookups.package_courses(read_table(spark, data_dir, "course_orders")))
    return bridge.read()


def write_month_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by month, sorted by course and date, and profile each partition."""
    warehouse = create_scratch_warehouse(spark, data_dir, "course_orders")
    return reports.partition_profile(warehouse.course_orders.read())


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly sales summary with the sheet's accepted orders and return it."""
    summary = create_scratch_warehouse(spark, data_dir).monthly_sales
    tables = read_tables(spark, data_dir, "course_orders", "courses", "subjects")
    summary.append(reports.stored_sales_summary(*tables.values()))
    accepted = filter_accepted_rows(
        staging.validate_orders(read_staged_orders(spark, data_dir))
    )
    order_load.refresh_monthly_sales(summary, accepted)
    return summary.read()


def _prepare_warehouse_and_exports(
    spark: SparkSession, data_dir: str, *tables: str
) -> list:
    return run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir, *tables),
        lambda: land_exports(spark, data_dir),
    )


def _split_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the export lines by file name hash into two batches of about half the files each."""
    lines = read_table(spark, data_dir, "order_csv_lines")
    file_hash = xxhash64("file_name")
    mean_hash = (
        lines.select(file_hash.alias("arrival"))
        .distinct()
        .agg(avg("arrival"))
        .first()[0]
    )
    return [
        lines.filter(file_hash <= lit(mean_hash)),
        lines.filter(file_hash > lit(mean_hash)),
    ]


def _is_new(spark: SparkSession, data_dir: str, table: str) -> Column:
    """Flag newly inserted rows, whose ids are greater than every id in the input table."""
    key = CONSTRAINTS[table].key
    return (col(key) >= next_id(read_table(spark, data_dir, table), key)).alias(
        "is_new"
    )


def _snapshot_ids(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a snapshot of each table's ids, pinned to its current files."""
    return {
        name: warehouse.tables[name]
        .read()
        .select(col(CONSTRAINTS[name].key).alias("id"))
        for name in _ORDER_TABLES
    }


def _count_snapshot_rows(table: str, snapshots: list[DataFrame]) -> DataFrame:
    count_columns = ("stored_rows", "rows_after_first", "rows_after_second")
    ids = union_all(
        snapshot.toDF(column) for snapshot, column in zip(snapshots, count_columns)
    )
    return ids.agg(
        lit(table).alias("table_name"),
        *(count(column).alias(column) for column in count_columns),
        count_distinct(count_columns[-1]).alias("distinct_ids"),
    )
