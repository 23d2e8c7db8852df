"""Projections that prevent Catalyst from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst pushes a filter below a plain projection by inlining the expression at every
    reference to the column. It does not do this for generator output.
    """
    return df.withColumn(name, explode(array(expr)))
