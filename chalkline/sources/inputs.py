"""Readers for the input tables, stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.schemas import INPUT_TABLES
from chalkline.session import configure


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Configure the session and read the named input tables with their declared schemas."""
    configure(spark)
    return {
        name: spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
        for name in names
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single input table; see `read_tables`."""
    return read_tables(spark, data_dir, name)[name]
