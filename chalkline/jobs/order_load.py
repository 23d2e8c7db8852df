"""Batch jobs that load CSV exports of the order spreadsheet."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, xxhash64

from chalkline.functions.dates import DATE_FORMATS, as_utc, utc_literal
from chalkline.jobs.load_register import Load, LoadRegistry
from chalkline.jobs.step_log import StepLog
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import filter_accepted_rows, is_rejected
from chalkline.operators.numbering import number_rows
from chalkline.operators.sets import union_all
from chalkline.operators.upsert import build_new_lookup_entries
from chalkline.plans.integrity import CONSTRAINTS
from chalkline.plans.orders import audits, lookups, reports, staging
from chalkline.session import checkpoint_df, run_concurrently
from chalkline.sources import files
from chalkline.sources.jdbc import JdbcTable
from chalkline.sources.order_exports import (
    filter_data_rows,
    is_data_row,
    read_exports,
    read_headerless,
)
from chalkline.sources.tables import ParquetTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts, duration and throughput of one order load."""

    loaded_rows: int
    rejected_rows: int
    duration_s: float
    rows_per_second: float


def load_orders(
    warehouse: Warehouse,
    csv_dir: str,
    run_ts: datetime,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> LoadReport:
    """Load the exports in `csv_dir` into the lookup tables and the month-partitioned order table.

    Invalid rows go to `rejected_orders`; `load_log` accounts for every line and `step_log` records
    timings. Orders have no natural key, so reloading a directory duplicates them. If its previous
    load failed, that load is resumed instead, with its original run timestamp.
    """
    source = files.qualify_path(warehouse.spark, csv_dir)
    return load_lines(
        warehouse,
        source,
        lambda: read_exports(warehouse.spark, csv_dir),
        run_ts,
        date_formats,
    )


def load_lines(
    warehouse: Warehouse,
    source: str,
    read_lines: Callable[[], DataFrame],
    run_ts: datetime,
    date_formats: Sequence[str] = DATE_FORMATS,
    *,
    only_once: bool = False,
) -> LoadReport:
    """Load parsed lines as in `load_orders`. With `only_once`, skip an already loaded `source`."""
    warehouse.create_missing()
    registry = LoadRegistry(warehouse)
    load = registry.latest(source)
    if load and load.finished and only_once:
        return LoadReport(0, 0, 0.0, 0.0)
    is_retry = load is not None and not load.finished
    run_ts = load.run_ts if is_retry else run_ts
    log = StepLog(warehouse.step_log, run_ts, step_count=4)
    with log, files.working_folder(warehouse.spark, "order-load") as temp_dir:
        with log.step("read") as step:
            staged_df = staging.stage_orders(
                read_lines(), as_utc(run_ts).date(), date_formats
            )
            validated_df, loaded_count, rejected_count, checksum = (
                _validate_and_materialize(staged_df, f"{temp_dir}/lines")
            )
            step.row_count = loaded_count + rejected_count
            if not is_retry:
                load = registry.start(source, run_ts, checksum, loaded_count)
            elif checksum != load.checksum:
                raise ValueError(
                    f"The orders in {source} changed while their load was unfinished."
                )
        orders_df = filter_data_rows(validated_df)
        with log.step("quarantine", rejected_count):
            rejected_df = staging.get_rejected_raw_rows(orders_df, "file_name")
            run_concurrently(
                warehouse.spark,
                lambda: _overwrite_load_partition(
                    warehouse.rejected_orders, rejected_df, load.load_id
                ),
                lambda: log_load(warehouse, validated_df, run_ts, load.load_id),
            )
        with log.step("lookups", loaded_count + rejected_count):
            merge_lookups(warehouse, orders_df)
        with log.step("orders", loaded_count):
            _append_orders(warehouse, filter_accepted_rows(orders_df), load, is_retry)
            registry.finish(load)
    report = LoadReport(
        loaded_count, rejected_count, log.duration_s, loaded_count / log.duration_s
    )
    logger.info("%s", report)
    return report


def log_load(
    warehouse: Warehouse, validated_df: DataFrame, run_ts: datetime, load_id: int
) -> None:
    """Write a summary of line outcomes for each export file to `load_log`."""
    summary_df = audits.summarize_load(validated_df).withColumn(
        "run_ts", utc_literal(run_ts)
    )
    _overwrite_load_partition(warehouse.load_log, summary_df, load_id)


def merge_lookups(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Insert new subjects, courses and packages, scanning the staged orders only once."""
    names_df = checkpoint_df(staging.get_valid_names(staged_df).distinct())
    run_concurrently(
        warehouse.spark,
        lambda: merge_courses(warehouse, names_df),
        lambda: merge_packages(warehouse, names_df),
    )


def merge_subjects(warehouse: Warehouse, names_df: DataFrame) -> None:
    """Insert new subjects from the output of `get_valid_names`."""
    _append_lookup_entries(warehouse, "subjects", lookups.distinct_subjects(names_df))


def merge_courses(warehouse: Warehouse, names_df: DataFrame) -> None:
    """Insert new subjects, then new courses, from the output of `get_valid_names`."""
    merge_subjects(warehouse, names_df)
    courses_df = lookups.distinct_courses(names_df).join(
        warehouse.subjects.read(), "subject_name"
    )
    _append_lookup_entries(
        warehouse, "courses", courses_df.select("course_name", "subject_id")
    )


def merge_packages(warehouse: Warehouse, names_df: DataFrame) -> None:
    """Insert new packages from the output of `get_valid_names`."""
    _append_lookup_entries(warehouse, "packages", lookups.distinct_packages(names_df))


def load_flat_orders(
    target: ParquetTable | JdbcTable,
    csv_dir: str,
    *,
    line_end: str | None = None,
    multiline: bool = False,
    strict: bool = False,
) -> int:
    """Append headerless exports to one flat table, creating it if needed. Return the row count."""
    raw_df = read_headerless(target.spark, csv_dir, line_end, multiline)
    metrics = Observation()
    flat_df = staging.flat_orders(staging.clean_rows(raw_df), strict=strict)
    target.append(flat_df.observe(metrics, count("*").alias("rows")))
    logger.info("Wrote %d flat orders", metrics.get["rows"])
    return metrics.get["rows"]


def build_monthly_sales(warehouse: Warehouse) -> None:
    """Build `monthly_sales` from all stored orders. Later loads update it incrementally."""
    summary_df = _build_sales_summary(warehouse, warehouse.course_orders.read())
    warehouse.monthly_sales.overwrite_partitions(summary_df)
    files.make_folder(warehouse.spark, _summary_marker_path(warehouse))


def refresh_monthly_sales(
    table: ParquetTable, accepted_df: DataFrame, baseline_df: DataFrame | None = None
) -> None:
    """Merge newly accepted orders into the summary, reading and rewriting only affected months.

    `baseline_df` is the summary excluding these orders and defaults to the contents of `table`.
    """
    increment_df = checkpoint_df(reports.new_sales_summary(accepted_df))
    months = [row.month for row in increment_df.select("month").distinct().collect()]
    existing_df = (table.read() if baseline_df is None else baseline_df).filter(
        col("month").isin(months)
    )
    table.overwrite_partitions(reports.merge_sales_summaries(existing_df, increment_df))


def _summary_marker_path(warehouse: Warehouse) -> str:
    return f"{warehouse.monthly_sales.path}/_kept_current"


def _build_sales_summary(warehouse: Warehouse, orders_df: DataFrame) -> DataFrame:
    return reports.stored_sales_summary(
        orders_df, warehouse.courses.read(), warehouse.subjects.read()
    )


def _validate_and_materialize(
    staged_df: DataFrame, path: str
) -> tuple[DataFrame, int, int, str]:
    """Write validated lines to `path`; return them with accepted/rejected counts and a checksum."""
    metrics = Observation()
    row_hash = xxhash64(
        "course_name", "subjects", "package_name", "order_date", "amount"
    )
    validated_df = staging.clear_accepted_raw_values(
        staging.validate_orders(staged_df)
    ).observe(
        metrics,
        count_if(is_data_row() & ~is_rejected()).alias("accepted"),
        count_if(is_data_row() & is_rejected()).alias("rejected"),
        F.sum(row_hash.cast("decimal(20,0)")).cast("string").alias("checksum"),
    )
    validated_df.write.parquet(path)
    materialized_df = validated_df.sparkSession.read.schema(
        validated_df.schema
    ).parquet(path)
    return materialized_df, *(
        metrics.get[name] for name in ("accepted", "rejected", "checksum")
    )


def _overwrite_load_partition(table: ParquetTable, df: DataFrame, load_id: int) -> None:
    table.overwrite_partitions(df.withColumn("load_id", lit(load_id)), clustered=True)


def _append_lookup_entries(
    warehouse: Warehouse, table_name: str, names_df: DataFrame
) -> None:
    """Append new names. Most loads have none and can skip the query for the next available ID."""
    lookup = warehouse.tables[table_name]
    id_column = CONSTRAINTS[table_name].key
    existing_df = lookup.read()
    if not names_df.join(existing_df, names_df.columns, "left_anti").isEmpty():
        lookup.append(
            build_new_lookup_entries(
                existing_df, names_df, id_column, warehouse.next_id(table_name)
            )
        )


def _append_orders(
    warehouse: Warehouse, accepted_df: DataFrame, load: Load, is_retry: bool
) -> None:
    existing_df = warehouse.course_orders.read()
    enriched_df = lookups.with_package_id(
        lookups.with_first_course_id(
            accepted_df, warehouse.courses.read(), warehouse.subjects.read()
        ),
        warehouse.packages.read(),
    )
    value_cols = [
        "course_id",
        "order_date",
        "package_id",
        "amount",
        "user_id",
        "payment_status",
    ]
    # Assign IDs in the table's sort order so one range shuffle handles both IDs and clustering.
    # Salt with a hash of the file name and line number to avoid skew from many identical orders.
    orders_df = number_rows(
        enriched_df.select(
            *value_cols, xxhash64("file_name", "line_no").alias("spread")
        ),
        "order_id",
        [trunc("order_date", "month"), *value_cols, "spread"],
        load.first_id,
    )
    missing_df, baseline_df = orders_df, None
    if is_retry:
        in_current_load = col("order_id").between(load.first_id, load.end_id - 1)
        missing_df = orders_df.join(
            existing_df.filter(in_current_load), "order_id", "left_anti"
        )
        baseline_df = _build_sales_summary(
            warehouse, existing_df.filter(~in_current_load)
        )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.course_orders.append(missing_df, clustered=not is_retry),
        lambda: _update_bridge_table(warehouse.package_courses, orders_df, existing_df),
    )
    if files.exists(warehouse.spark, _summary_marker_path(warehouse)):
        refresh_monthly_sales(warehouse.monthly_sales, accepted_df, baseline_df)


def _update_bridge_table(
    bridge: ParquetTable, new_orders_df: DataFrame, existing_orders_df: DataFrame
) -> None:
    """Append new package-course pairs. Existing orders are read only if the bridge is empty."""
    bridge_df = bridge.read()
    orders_df = (
        union_all([new_orders_df, existing_orders_df])
        if bridge_df.isEmpty()
        else new_orders_df
    )
    bridge.append(
        lookups.package_courses(orders_df).join(
            bridge_df, bridge_df.columns, "left_anti"
        )
    )
