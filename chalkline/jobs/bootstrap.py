"""Initialize a warehouse from existing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from chalkline.jobs.social_ingest import record_seen_ids
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import filter_accepted_rows
from chalkline.operators.sets import union_all
from chalkline.plans.integrity import (
    CONSTRAINTS,
    validate_constraints,
    to_quarantine_records,
)


def bootstrap(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], database: str
) -> DataFrame:
    """Create the tables and the view, and load `sources`, enforcing the declared constraints.

    Parent tables are loaded first, so rejections cascade to child rows. Rejected rows are written
    to `rejected_rows` with their reasons, and loaded videos are marked as seen. Existing keys are
    skipped, so the job is idempotent.

    Returns a DataFrame with the columns `table_name, loaded_rows, rejected_rows`.
    """
    warehouse.create_missing()
    rejected_df = union_all(
        [_load_table(warehouse, name, sources[name]) for name in CONSTRAINTS]
    )
    warehouse.rejected_rows.append_missing(rejected_df, ["table_name", "row_key"])
    record_seen_ids(warehouse.seen_videos, warehouse.videos.read())
    warehouse.register(database)
    return _count_table_rows(warehouse)


def _load_table(
    warehouse: Warehouse, table_name: str, source_df: DataFrame
) -> DataFrame:
    """Append valid rows with new keys and return the invalid rows as quarantine records."""
    table = warehouse.tables[table_name]
    constraints = CONSTRAINTS[table_name]
    parents = {
        parent: warehouse.tables[parent].read()
        for parent in constraints.parents.values()
    }
    validated_df = validate_constraints(table_name, source_df, parents)
    table.append_missing(filter_accepted_rows(validated_df), [constraints.key])
    return to_quarantine_records(table_name, validated_df)


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    loaded_counts_df = union_all(
        warehouse.tables[name]
        .read()
        .agg(lit(name).alias("table_name"), count("*").alias("loaded_rows"))
        for name in CONSTRAINTS
    )
    rejected_df = warehouse.rejected_rows.read()
    rejected_counts_df = rejected_df.groupBy("table_name").agg(
        count("*").alias("rejected_rows")
    )
    return loaded_counts_df.join(rejected_counts_df, "table_name", "left").fillna(0)
