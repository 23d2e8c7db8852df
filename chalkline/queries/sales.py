"""Sales reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.constraints import filter_accepted_rows
from chalkline.operators.periods import filter_by_period
from chalkline.plans.orders import audits, lookups, reports, staging
from chalkline.queries.context import create_scratch_warehouse, read_staged_orders
from chalkline.schemas import COURSE_ORDERS
from chalkline.sources.inputs import read_table, read_tables

PERIOD_START = date(2023, 1, 1)
PERIOD_END = date(2023, 2, 1)


def top_courses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling courses per month."""
    return reports.top_courses_by_month(*_read_orders_and_lookups(spark, data_dir))


def top_courses_in_period(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the five best-selling courses from `start` (inclusive) to `end` (exclusive)."""
    return reports.top_courses_in_period(
        *_read_orders_and_lookups(spark, data_dir), start, end
    )


def filter_orders_period(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the course orders in a period, using partition pruning on month."""
    table = create_scratch_warehouse(spark, data_dir, "course_orders").course_orders
    period_orders = filter_by_period(table.read(), "order_date", start, end)
    return period_orders.dropna(subset=["course_id"]).drop("month")


def join_course_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that match a known course, enriched with course and subject names."""
    enriched_orders = lookups.with_course_names(
        *_read_orders_and_lookups(spark, data_dir)
    )
    return enriched_orders.select(*COURSE_ORDERS.names, "course_name", "subject_name")


def top_packages_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular packages per subject."""
    counts = package_subject_counts(spark, data_dir)
    return reports.top_packages_by_subject(
        counts, read_table(spark, data_dir, "packages")
    )


def package_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and courses per package and subject."""
    orders, courses, subjects = _read_orders_and_lookups(spark, data_dir)
    bridge = lookups.package_courses(orders)
    return reports.package_subject_counts(orders, bridge, courses, subjects)


def monthly_course_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by course and month, with the month-over-month change."""
    return reports.monthly_course_sales(read_table(spark, data_dir, "course_orders"))


def subject_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by month and subject, with subtotals and a grand total."""
    return reports.subject_revenue_rollup(*_read_orders_and_lookups(spark, data_dir))


def source_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by sales channel and month.

    The sales channel is only available in the order sheet.
    """
    accepted = filter_accepted_rows(
        staging.validate_orders(read_staged_orders(spark, data_dir))
    )
    return reports.source_revenue_by_month(accepted)


def duplicate_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicates in the stored orders and the excess revenue they add."""
    return audits.find_duplicate_orders(read_table(spark, data_dir, "course_orders"))


def lookup_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup names that differ only in case or whitespace, which splits sales in reports."""
    tables = read_tables(
        spark, data_dir, "course_orders", "courses", "subjects", "packages"
    )
    return audits.find_name_variants(*tables.values())


def _read_orders_and_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(spark, data_dir, "course_orders", "courses", "subjects").values()
    )
