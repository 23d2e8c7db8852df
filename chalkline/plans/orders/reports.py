"""Sales reports. Orders are aggregated by id first; names are joined to the aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    trunc,
    when,
)

from chalkline.functions.amounts import sum_amounts
from chalkline.functions.dates import format_month
from chalkline.operators.periods import filter_by_period
from chalkline.operators.ranking import top_per_group
from chalkline.plans.orders.lookups import with_course_names, with_first_subject

_SUMMARY_KEYS = ["month", "course_name", "subject_name"]


def top_courses_by_month(
    orders: DataFrame, courses: DataFrame, subjects: DataFrame, n: int = 5
) -> DataFrame:
    """Return each month's `n` best-selling courses, newest month first.

    Ranking precedes the lookup joins, so an unmatched course is dropped without being replaced.
    """
    top_courses = top_per_group(
        sales_by_month(orders), ["month"], _sales_rank_order(), n
    )
    return (
        with_course_names(top_courses, courses, subjects)
        .orderBy(desc("month"), "rank")
        .select(
            format_month("month").alias("month"),
            "course_name",
            "subject_name",
            "sales_count",
            "total_revenue",
        )
    )


def top_courses_in_period(
    orders: DataFrame,
    courses: DataFrame,
    subjects: DataFrame,
    start: date,
    end: date,
    n: int = 5,
) -> DataFrame:
    """Return the `n` best-selling known courses in the date range [`start`, `end`)."""
    period_orders = filter_by_period(orders, "order_date", start, end)
    sales = period_orders.groupBy("course_id").agg(*_sales_measures())
    return (
        with_course_names(sales, courses, subjects)
        .orderBy(*_sales_rank_order())
        .limit(n)
        .select("course_name", "subject_name", "sales_count", "total_revenue")
    )


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by course and month, regardless of payment status."""
    return (
        orders.filter(col("course_id").isNotNull())
        .groupBy(trunc("order_date", "month").alias("month"), "course_id")
        .agg(*_sales_measures())
    )


def monthly_course_sales(orders: DataFrame) -> DataFrame:
    """Return `sales_by_month` with the change in order count from the previous calendar month."""
    window = Window.partitionBy("course_id").orderBy("month")
    is_consecutive_month = lag("month").over(window) == add_months("month", -1)
    previous_sales = when(
        is_consecutive_month, lag("sales_count").over(window)
    ).otherwise(0)
    return sales_by_month(orders).withColumn(
        "sales_change", col("sales_count") - previous_sales
    )


def subject_courses_count(
    bridge: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Count the courses in each package by subject."""
    return (
        with_course_names(bridge, courses, subjects)
        .groupBy("subject_id", "package_id", "subject_name")
        .agg(count("*").alias("subject_courses_count"))
    )


def package_subject_counts(
    orders: DataFrame, bridge: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Compute the weighted order count for each package and subject.

    An order counts once for every course its package contains in the subject. Orders and courses
    are counted separately and multiplied to avoid join fan-out.
    """
    package_orders = orders.groupBy("package_id").agg(count("*").alias("orders"))
    return (
        subject_courses_count(bridge, courses, subjects)
        .join(package_orders, "package_id")
        .select(
            "subject_id",
            "package_id",
            "subject_name",
            (col("orders") * col("subject_courses_count")).alias("order_count"),
            "subject_courses_count",
        )
    )


def top_packages_by_subject(
    counts: DataFrame, packages: DataFrame, n: int = 3
) -> DataFrame:
    """Return each subject's `n` most popular packages from the `package_subject_counts` output.

    Ranking precedes the lookup join, so an unmatched package is dropped without being replaced.
    """
    top_packages = top_per_group(
        counts, ["subject_id"], [desc("order_count"), "package_id"], n
    )
    return (
        top_packages.join(packages, "package_id")
        .orderBy("subject_name", "rank")
        .select("subject_name", "package_name", "order_count", "subject_courses_count")
    )


def subject_revenue_rollup(
    orders: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by month and subject.

    Includes subtotals and a grand total.
    """
    sales_by_buyer = (
        with_course_names(orders, courses, subjects)
        .groupBy(
            trunc("order_date", "month").alias("first_day"), "subject_id", "user_id"
        )
        .agg(*_sales_measures())
    )
    grains = lit(["month_subject", "month", "subject", "total"])
    return (
        sales_by_buyer.cube("first_day", "subject_id")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("sales_count").alias("sales_count"),
            count_distinct("user_id").alias("buyer_count"),
            sum_amounts("total_revenue").alias("total_revenue"),
        )
        .join(subjects, "subject_id", "left")
        .select(
            "grain",
            format_month("first_day").alias("month"),
            "subject_name",
            "sales_count",
            "buyer_count",
            "total_revenue",
        )
    )


def source_revenue_by_month(valid_orders: DataFrame) -> DataFrame:
    """Aggregate staged order count and revenue by sales channel and month.

    Orders with an unparseable date have a null month.
    """
    month_start = when(~col("date_defaulted"), trunc("order_date", "month"))
    return (
        valid_orders.groupBy(
            month_start.alias("month"), col("cells.source").alias("source")
        )
        .agg(
            count("*").alias("order_count"),
            sum_amounts("amount").alias("total_revenue"),
        )
        .withColumn("month", format_month("month"))
    )


def partition_profile(orders: DataFrame) -> DataFrame:
    """Compute summary statistics for each partition of a month-partitioned order table."""
    return orders.groupBy("month").agg(
        count("*").alias("order_count"),
        count_distinct("course_id").alias("course_count"),
        sum_amounts("amount").alias("total_amount"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def sales_by_dimensions(
    orders: DataFrame,
    courses: DataFrame,
    subjects: DataFrame,
    packages: DataFrame,
    is_new: Column,
) -> DataFrame:
    """Aggregate orders, `new_sales` and revenue by month and course, subject and package name.

    Ids with no lookup match get a null name.
    """
    month = format_month("order_date").alias("month")
    sales_by_ids = orders.groupBy(month, "course_id", "package_id").agg(
        count("*").alias("sales_count"),
        count_if(is_new).alias("new_sales"),
        sum_amounts("amount").alias("total_revenue"),
    )
    return (
        sales_by_ids.join(courses, "course_id", "left")
        .join(subjects, "subject_id", "left")
        .join(packages, "package_id", "left")
        .groupBy("month", "course_name", "subject_name", "package_name")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            F.sum("new_sales").alias("new_sales"),
            sum_amounts("total_revenue").alias("total_revenue"),
        )
    )


def stored_sales_summary(
    orders: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Build the monthly sales summary for stored orders, with `new_sales` set to 0."""
    return with_course_names(sales_by_month(orders), courses, subjects).select(
        format_month("month").alias("month"),
        "course_name",
        "subject_name",
        "sales_count",
        "total_revenue",
        lit(0).cast("bigint").alias("new_sales"),
    )


def new_sales_summary(valid_orders: DataFrame) -> DataFrame:
    """Build the monthly sales summary for staged orders, counting all of them as new."""
    return (
        with_first_subject(valid_orders)
        .groupBy(
            trunc("order_date", "month").alias("month"), "course_name", "subject_name"
        )
        .agg(*_sales_measures(), count("*").alias("new_sales"))
        .dropna(subset=["course_name", "subject_name"])
        .withColumn("month", format_month("month"))
    )


def merge_sales_summaries(
    stored_summary: DataFrame, new_summary: DataFrame
) -> DataFrame:
    """Merge two sales summaries, taking `new_sales` only from `new_summary`."""
    return (
        stored_summary.withColumn("new_sales", lit(0))
        .unionByName(new_summary)
        .groupBy(*_SUMMARY_KEYS)
        .agg(
            F.sum("sales_count").alias("sales_count"),
            sum_amounts("total_revenue").alias("total_revenue"),
            F.sum("new_sales").alias("new_sales"),
        )
    )


def _sales_measures() -> list[Column]:
    return [
        count("*").alias("sales_count"),
        sum_amounts("amount").alias("total_revenue"),
    ]


def _sales_rank_order() -> list[Column]:
    return [desc("sales_count"), desc("total_revenue"), asc("course_id")]
