"""Tests for table layouts, the bootstrap job and the shared scratch directory."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from chalkline import schemas
from chalkline.jobs.bootstrap import bootstrap
from chalkline.plans.social.engagement import video_engagement
from chalkline.session import run_concurrently, scratch_folder
from tests.support import (
    list_parquet_files,
    create_df,
    collect_sorted_rows,
    collect_rows,
)


def order(order_id, course_id=None, day=date(2023, 1, 1), status="completed"):
    return order_id, 1, course_id, None, day, Decimal(1), status


def test_partitioning_supports_min_and_max_dates(spark, warehouse):
    table = warehouse.course_orders
    for order_id, day in enumerate([date.min, date.max]):
        table.append(
            create_df(spark, [order(order_id, day=day)], schemas.COURSE_ORDERS)
        )
    assert collect_sorted_rows(table.read().select("month", "order_date")) == [
        ("0001-01", date.min),
        ("9999-12", date.max),
    ]


@pytest.mark.parametrize("mode", ["append", "overwrite_partitions"])
def test_order_files_are_sorted_by_course_and_date(spark, warehouse, mode):
    unsorted_orders = [
        order(n, n * 7 % 11, date(2023, n % 3 + 1, n * 5 % 28 + 1)) for n in range(500)
    ]
    getattr(warehouse.course_orders, mode)(
        create_df(spark, unsorted_orders, schemas.COURSE_ORDERS)
    )
    files = list_parquet_files(warehouse.course_orders.path)
    assert len(files) == 3
    for file in files:
        sort_keys = pq.read_table(file, columns=["course_id", "order_date"])
        assert collect_rows(sort_keys) == collect_sorted_rows(sort_keys)


def test_overwrite_replaces_only_affected_month_partitions(spark, warehouse):
    table = warehouse.course_orders
    table.append(
        create_df(
            spark, [order(1), order(2, day=date(2023, 2, 1))], schemas.COURSE_ORDERS
        )
    )
    table.overwrite_partitions(create_df(spark, [order(3)], schemas.COURSE_ORDERS))
    assert collect_sorted_rows(table.read().select("month", "order_id")) == [
        ("2023-01", 3),
        ("2023-02", 2),
    ]
    with pytest.raises(ValueError, match="no partitions"):
        warehouse.videos.overwrite_partitions(warehouse.videos.read())


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    users_table = warehouse.social_users
    users_table.write_version(
        create_df(spark, [("1", "ann"), ("2", "bo")], schemas.SOCIAL_USERS)
    )
    failing_col = when(col("id") == "2", raise_error("disk full")).otherwise("x")
    with pytest.raises(SparkRuntimeException, match="disk full"):
        users_table.write_version(
            users_table.read().withColumn("username", failing_col)
        )
    assert collect_sorted_rows(users_table.read().select("username")) == [
        ("ann",),
        ("bo",),
    ]
    users_table.write_version(users_table.read().filter("id = '1'"))
    assert collect_sorted_rows(users_table.read().select("username")) == [("ann",)]


def test_upserts_are_merged_on_read_and_compacted_into_next_version(spark, warehouse):
    users_table, expected = warehouse.social_users, {}
    users_table.max_changes = 3
    for change in [("1", "ann"), ("2", "bo"), ("1", "anna"), ("2", None)]:
        users_table.upsert(create_df(spark, [change], schemas.SOCIAL_USERS))
        expected.update([change])
        assert collect_sorted_rows(users_table.read().select("id", "username")) == list(
            expected.items()
        )
    assert users_table.data_path().endswith("version=4")
    warehouse.register("upserted")
    assert collect_sorted_rows(
        spark.table("upserted.social_users")
    ) == collect_sorted_rows(users_table.read())


def test_bootstrap_cascades_rejections_to_child_rows_and_is_idempotent(
    spark, warehouse
):
    rows_by_table = {
        "subjects": [(1, "Math"), (2, "x" * 101)],
        "courses": [(1, "Exam", 1), (2, "Exam", 2)],
        "packages": [],
        "course_orders": [order(1, 1), order(2), order(3, 2, status="x" * 21)],
        "social_users": [("u", "ann"), ("long", "bo", "x" * 256)],
        "videos": [
            ("1", "u", "", None, 10, 5, 100, 1),
            ("2", None),
            ("3", "long"),
            ("4", "U"),
        ],
    }
    source_dfs = {
        name: create_df(spark, rows_by_table[name], schemas.INPUT_TABLES[name])
        for name in rows_by_table
    }
    for _ in range(2):
        assert collect_sorted_rows(bootstrap(warehouse, source_dfs, "school")) == [
            ("course_orders", 2, 1),
            ("courses", 1, 1),
            ("packages", 0, 0),
            ("social_users", 1, 1),
            ("subjects", 1, 1),
            ("videos", 2, 2),
        ]
    rejected_df = warehouse.rejected_rows.read().filter("table_name = 'course_orders'")
    assert rejected_df.first().reasons == [
        "payment_status_too_long",
        "course_id_unknown",
    ]

    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS school.course_orders")) == [
        ("month=2023-01",)
    ]
    assert (
        collect_sorted_rows(spark.sql("SHOW PARTITIONS school.video_metrics_hourly"))
        == []
    )
    assert spark.table("school.package_courses").isEmpty()
    assert collect_sorted_rows(warehouse.seen_videos.read()) == [
        ("1", None),
        ("2", None),
    ]
    view_df = spark.table("school.video_engagement")
    expected_df = video_engagement(
        warehouse.videos.read(), warehouse.social_users.read()
    )
    assert view_df.dtypes == expected_df.dtypes
    assert (
        collect_sorted_rows(view_df)
        == collect_sorted_rows(expected_df)
        == [("1", "u", "ann", "", None, 10, 5, 100, 1, 0.4)]
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "test")
    second_path = scratch_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
