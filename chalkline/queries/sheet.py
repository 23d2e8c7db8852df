"""Queries that read and clean the order sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, to_date

from chalkline.functions.amounts import decimal_amount, exact_integer, integer_amount
from chalkline.functions.cells import null_if_token, split_list
from chalkline.functions.dates import parse_typed_date
from chalkline.operators.constraints import filter_accepted_rows
from chalkline.operators.numbering import next_id, number_rows
from chalkline.plans.orders import audits, lookups, staging
from chalkline.queries.context import (
    RUN_DATE,
    land_exports,
    read_lookup_names,
    read_staged_orders,
)
from chalkline.schemas import LONG, SHEET_CELLS, STAGED_ORDERS, TEXT_LIST, build_struct
from chalkline.session import run_concurrently, scratch_folder
from chalkline.sources.inputs import read_table
from chalkline.sources.order_exports import (
    filter_data_rows,
    get_first_data_rows,
    read_exports,
)
from chalkline.sources.tables import ParquetTable


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports into seven string columns, using each file's own header."""
    return filter_data_rows(read_exports(spark, land_exports(spark, data_dir))).drop(
        "line_no"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its first 100 rows, before and after cleaning."""
    lines = read_table(spark, data_dir, "order_csv_lines")
    return audits.infer_column_types(get_first_data_rows(lines, 100), 100)


def tidy_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sheet's filler columns and blank rows, and convert null tokens to nulls."""
    return staging.clean_rows(read_table(spark, data_dir, "raw_orders"))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw amount as a two-place decimal, a lenient integer and a strict integer."""
    amount = col("amount")
    return read_table(spark, data_dir, "raw_orders").select(
        "row_id",
        decimal_amount(amount).alias("amount_decimal"),
        integer_amount(amount).alias("amount_integer"),
        exact_integer(amount).alias("amount_strict"),
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date into a nullable timestamp and a date that defaults to the run date."""
    return (
        read_table(spark, data_dir, "raw_orders")
        .select("row_id", parse_typed_date(col("order_date")).alias("parsed_at"))
        .withColumn("order_date", coalesce(to_date("parsed_at"), lit(RUN_DATE)))
    )


def split_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's subjects into a cleaned array and extract the first element."""
    return (
        read_table(spark, data_dir, "raw_orders")
        .select(
            "row_id", split_list(null_if_token(col("subjects"))).alias("subject_list")
        )
        .withColumn("first_subject", get("subject_list", 0))
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet as typed staging rows, with lookup names instead of ids."""
    return read_staged_orders(spark, data_dir).select("row_id", *STAGED_ORDERS.names)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected rows to separate tables and return the rejection reasons."""
    folder = scratch_folder(spark, "quarantine")
    row_id_schema = build_struct(row_id=LONG)
    accepted = ParquetTable(
        spark, f"{folder}/accepted", build_struct(row_id_schema, STAGED_ORDERS)
    )
    rejected = ParquetTable(
        spark,
        f"{folder}/rejected",
        build_struct(row_id_schema, SHEET_CELLS, reasons=TEXT_LIST),
    )
    validated = staging.validate_orders(read_staged_orders(spark, data_dir))
    run_concurrently(
        spark,
        lambda: accepted.append(filter_accepted_rows(validated)),
        lambda: rejected.append(staging.get_rejected_raw_rows(validated, "row_id")),
    )
    return rejected.read().select("row_id", "reasons")


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects in the sheet, including those already stored."""
    return lookups.distinct_subjects(read_lookup_names(spark, data_dir))


def distinct_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (course name, subject) pairs in the sheet."""
    return lookups.distinct_courses(read_lookup_names(spark, data_dir))


def distinct_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct packages in the sheet."""
    return lookups.distinct_packages(read_lookup_names(spark, data_dir))


def resolve_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's course and package ids from the lookup tables, or null if unmatched."""
    courses = read_table(spark, data_dir, "courses")
    subjects = read_table(spark, data_dir, "subjects")
    packages = read_table(spark, data_dir, "packages")
    orders_with_course = lookups.with_known_course_id(
        read_staged_orders(spark, data_dir), courses, subjects
    )
    orders_with_keys = lookups.with_package_id(orders_with_course, packages)
    return orders_with_keys.select("row_id", "course_id", "subject_name", "package_id")


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to accepted rows in sheet order, continuing the existing sequence."""
    start_id = next_id(read_table(spark, data_dir, "course_orders"), "order_id")
    accepted = filter_accepted_rows(
        staging.validate_orders(read_staged_orders(spark, data_dir))
    )
    return number_rows(accepted.select("row_id"), "order_id", ["row_id"], start_id)
