"""JDBC access to relational database tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class JdbcTable:
    """A database table that is created on the first append.

    `options` are passed to Spark's JDBC source, e.g. credentials, column types or read
    partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        batch_size: int = 1000,
        max_connections: int = 20,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {
            "url": url,
            "dbtable": name,
            "batchsize": str(batch_size),
            "numPartitions": str(max_connections),
            **(options or {}),
        }

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches over parallel connections."""
        df.write.format("jdbc").options(**self.options).mode("append").save()

    def read(self) -> DataFrame:
        """Read the table. Filters on the result are pushed down to the database."""
        return self.spark.read.format("jdbc").options(**self.options).load()
