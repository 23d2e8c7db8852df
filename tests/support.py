"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.schemas import INPUT_TABLES
from chalkline.sources.tables import ParquetTable
from chalkline.streaming.replay import PlannedStop


def at(text: str) -> datetime:
    """Parse a naive UTC timestamp; the date defaults to 2024-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def create_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing values with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via `create_arrow_table`, treating naive timestamps as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the output of `collect_rows`, sorted with nulls first."""
    return sort_rows(collect_rows(result))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    expected = run_sql(sql, data_dir)
    assert _get_schema_signature(result) == _get_schema_signature(expected), (
        result.schema,
        expected.schema,
    )
    assert result.num_rows == expected.num_rows, (result.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_after(table: ParquetTable) -> Iterator[None]:
    """Inject a failure after the first write to `table` and assert that the block raises it."""

    def inject_failure(write: Callable) -> Callable:
        def write_and_fail(*args: object, **kwargs: object) -> None:
            write(*args, **kwargs)
            raise PlannedStop

        return write_and_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(PlannedStop):
        for name in {"append", "overwrite_partitions", "upsert"} & set(dir(table)):
            patch.setattr(table, name, inject_failure(getattr(table, name)))
        yield


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        (1, *map(_sort_key, value)) if isinstance(value, tuple | list) else (1, value)
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and top-level types, ignoring time zones and list element names."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]
