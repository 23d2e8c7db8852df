"""Streaming ingestion of order exports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from chalkline.functions.amounts import sum_amounts
from chalkline.functions.dates import format_month
from chalkline.jobs.order_load import load_lines
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import filter_accepted_rows
from chalkline.plans.orders import staging
from chalkline.schemas import REJECTED_ORDERS, STAGED_ORDERS, TEXT, build_struct
from chalkline.session import checkpoint_df, run_concurrently
from chalkline.sources.order_exports import filter_data_rows, parse_file_lines
from chalkline.streaming.job import BatchedJob
from chalkline.streaming.sinks import BatchLog, Rollup

_ACCEPTED_ORDERS_SCHEMA = build_struct(
    build_struct(file_name=TEXT), STAGED_ORDERS, month=TEXT
)


class WarehouseOrders(BatchedJob):
    """Load each export into the reporting warehouse exactly once, resolving lookups and IDs.

    Consumes the stream from `stream_export_lines`. Each batch is recorded in `order_loads` under
    `name`, so a retried batch is completed if it was interrupted and skipped otherwise.
    """

    def __init__(self, warehouse: Warehouse, run_ts: datetime, name: str = "exports"):
        self.warehouse = warehouse
        self.run_ts = run_ts
        self.prefix = f"stream {name}, batch "

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        source = f"{self.prefix}{batch_id}"
        load_lines(
            self.warehouse,
            source,
            lambda: parse_file_lines(batch),
            self.run_ts,
            only_once=True,
        )

    def read(self) -> DataFrame:
        return self.warehouse.course_orders.read()

    def owns_rows(self) -> bool:
        loads_df = self.warehouse.order_loads.read()
        return not loads_df.filter(col("source").startswith(self.prefix)).isEmpty()


class OrderFiles(BatchedJob):
    """Write each export's accepted and rejected rows exactly once, and maintain monthly totals.

    Consumes the stream from `stream_export_lines`. Files must appear atomically, e.g. via a rename.
    """

    def __init__(self, spark: SparkSession, output: str, run_date: date):
        self.run_date = run_date
        self.orders = BatchLog(
            spark, f"{output}/orders", _ACCEPTED_ORDERS_SCHEMA, ["month"]
        )
        self.rejected = BatchLog(spark, f"{output}/rejected", REJECTED_ORDERS)
        steps = _aggregate_by_file, _merge_file_totals, _aggregate_by_month
        self.totals = Rollup(
            spark, f"{output}/totals", _ACCEPTED_ORDERS_SCHEMA, ["month"], *steps
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged_df = staging.stage_orders(
            filter_data_rows(parse_file_lines(batch)), self.run_date
        )
        validated_df = checkpoint_df(
            staging.clear_accepted_raw_values(staging.validate_orders(staged_df))
        )
        accepted_df = filter_accepted_rows(validated_df).withColumn(
            "month", format_month("order_date")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.orders.write(accepted_df, batch_id),
            lambda: self.rejected.write(
                staging.get_rejected_raw_rows(validated_df, "file_name"), batch_id
            ),
            lambda: self.totals.write(accepted_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def _aggregate_by_file(orders: DataFrame) -> DataFrame:
    return orders.groupBy("month", "file_name").agg(
        count("*").alias("order_count"), sum_amounts("amount").alias("total_revenue")
    )


def _merge_file_totals(per_file: DataFrame) -> DataFrame:
    return per_file.groupBy("month", "file_name").agg(
        F.sum("order_count").alias("order_count"),
        sum_amounts("total_revenue").alias("total_revenue"),
    )


def _aggregate_by_month(per_file: DataFrame) -> DataFrame:
    return per_file.groupBy("month").agg(
        F.sum("order_count").alias("order_count"),
        sum_amounts("total_revenue").alias("total_revenue"),
        count_distinct("file_name").alias("file_count"),
    )
