"""Data quality checks on order exports before a load, and on the stored orders after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from chalkline.functions.amounts import exact_integer, is_number, sum_amounts
from chalkline.functions.cells import normalize_text
from chalkline.functions.dates import parse_typed_date
from chalkline.operators.constraints import find_duplicate_keys, is_rejected
from chalkline.operators.joins import join_skewed
from chalkline.operators.ranking import top_per_group
from chalkline.operators.sets import union_all
from chalkline.schemas import COURSE_ORDERS, MONEY_TOTAL, SHEET_COLUMNS
from chalkline.sources.order_exports import is_data_row


def infer_column_types(df: DataFrame, sample_rows: int = 100) -> DataFrame:
    """Infer the column types of each export from its first `sample_rows` rows.

    `raw_type` is the type of the values as entered; `cleaned_type` is their type after cleaning.
    """
    sample = top_per_group(df, ["file_name"], ["line_no"], sample_rows)
    cells = map_from_arrays(lit(list(SHEET_COLUMNS)), array(*SHEET_COLUMNS))
    cell = col("cell")
    counts = (
        sample.select("file_name", explode(cells).alias("column_name", "cell"))
        .groupBy("file_name", "column_name")
        .agg(
            count(cell).alias("filled_cells"),
            count_if(is_number(cell)).alias("number_cells"),
            count(exact_integer(cell)).alias("integer_cells"),
            count(parse_typed_date(cell)).alias("date_cells"),
            count_if(is_number(cell) & ~cell.rlike("[ ,]")).alias("plain_number_cells"),
        )
    )

    def all_cells_match(count_column: str) -> Column:
        return (col("filled_cells") > 0) & (col(count_column) == col("filled_cells"))

    cleaned_type = (
        when(all_cells_match("integer_cells"), "bigint")
        .when(all_cells_match("number_cells"), "double")
        .when(all_cells_match("date_cells"), "timestamp")
        .otherwise("string")
    )
    raw_type = when(all_cells_match("plain_number_cells"), cleaned_type).otherwise(
        "string"
    )
    inferred_types = counts.withColumns(
        {"raw_type": raw_type, "cleaned_type": cleaned_type}
    )
    return inferred_types.drop("plain_number_cells")


def summarize_load(validated_lines: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Count each export's lines by outcome: blank, rejected, loaded, or loaded with a default.

    `total_batches` is the number of inserts of `batch_size` rows needed for the export's data rows.
    """
    is_data = is_data_row()
    is_loaded = is_data & ~is_rejected()
    return validated_lines.groupBy("file_name").agg(
        count_if(col("line_kind") != "header").alias("data_lines"),
        count_if(col("line_kind") == "blank").alias("blank_lines"),
        count_if(is_data & is_rejected()).alias("rejected_rows"),
        count_if(is_loaded).alias("loaded_rows"),
        count_if(is_loaded & col("date_defaulted")).alias("defaulted_dates"),
        count_if(is_loaded & col("amount_defaulted")).alias("defaulted_amounts"),
        sum_amounts(when(is_loaded, col("amount"))).alias("loaded_amount"),
        ceil(count_if(is_data) / batch_size).alias("total_batches"),
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find groups of orders that differ only by id, with the excess revenue from the duplicates."""
    value_columns = [name for name in COURSE_ORDERS.names if name != "order_id"]
    groups = find_duplicate_keys(
        orders, value_columns, F.min("order_id").alias("first_order_id")
    )
    surplus_amount = col("amount") * (col("occurrences") - 1)
    return groups.select(
        "first_order_id",
        *value_columns,
        col("occurrences").alias("copies"),
        surplus_amount.cast(MONEY_TOTAL).alias("surplus_amount"),
    )


def find_name_variants(
    orders: DataFrame, courses: DataFrame, subjects: DataFrame, packages: DataFrame
) -> DataFrame:
    """Find lookup entries that share a normalized name (`plain_name`), with their order counts.

    Loads match names exactly, so each spelling variant creates a separate entry.
    Courses are compared within their subject.
    """
    sales = orders.groupBy("course_id", "package_id").agg(count("*").alias("orders"))
    sales = sales.join(courses.select("course_id", "subject_id"), "course_id", "left")
    lookups = (
        ("subject", subjects, []),
        ("course", courses, ["subject_id"]),
        ("package", packages, []),
    )
    return union_all(
        _find_lookup_variants(kind, lookup, scope_keys, sales)
        for kind, lookup, scope_keys in lookups
    )


def _find_lookup_variants(
    kind: str, lookup: DataFrame, scope_keys: list[str], sales: DataFrame
) -> DataFrame:
    key, name_column = f"{kind}_id", f"{kind}_name"
    entries = lookup.withColumn("plain_name", normalize_text(col(name_column)))
    groups = find_duplicate_keys(
        entries, ["plain_name", *scope_keys], F.min(key).alias("first_id")
    )
    order_counts = sales.groupBy(key).agg(F.sum("orders").alias("order_count"))
    return (
        join_skewed(entries, groups, ["plain_name", *scope_keys])
        .join(order_counts, key, "left")
        .select(
            lit(kind).alias("kind"),
            col(key).alias("entry_id"),
            col(name_column).alias("entry_name"),
            "plain_name",
            "first_id",
            coalesce("order_count", lit(0)).alias("order_count"),
        )
    )
