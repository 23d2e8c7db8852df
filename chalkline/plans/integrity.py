"""The keys and limits that the warehouse declares, and the checks that stand in for them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, struct, to_json

from chalkline.functions.dates import ISO_MICROSECONDS
from chalkline.operators.constraints import (
    find_orphan_keys,
    rejected_rows,
    with_rejection_reasons,
)
from chalkline.operators.sets import union_all
from chalkline.schemas import MAX_NAME_LENGTH, MAX_STATUS_LENGTH, MAX_SUBJECT_LENGTH


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, its length limits, and the parent table of each foreign key."""

    key: str
    max_lengths: Mapping[str, int]
    parents: Mapping[str, str] = field(default_factory=dict)


# Parents come before their children.
CONSTRAINTS = {
    "subjects": Constraints("subject_id", {"subject_name": MAX_SUBJECT_LENGTH}),
    "courses": Constraints(
        "course_id", {"course_name": MAX_NAME_LENGTH}, {"subject_id": "subjects"}
    ),
    "packages": Constraints("package_id", {"package_name": MAX_NAME_LENGTH}),
    "course_orders": Constraints(
        "order_id",
        {"payment_status": MAX_STATUS_LENGTH},
        {"course_id": "courses", "package_id": "packages"},
    ),
    "social_users": Constraints(
        "id", dict.fromkeys(("id", "username", "display_name"), MAX_NAME_LENGTH)
    ),
    "videos": Constraints("id", {"id": MAX_NAME_LENGTH}, {"user_id": "social_users"}),
}


def build_length_rules(name: str) -> dict[str, Column]:
    """The length limits of the table `name`, as rules for `with_reasons`."""
    limits = CONSTRAINTS[name].max_lengths
    return {
        f"{column}_too_long": length(column) > limit for column, limit in limits.items()
    }


def to_quarantine_records(name: str, checked: DataFrame) -> DataFrame:
    """The rejected rows of the table `name` for `rejected_rows`, with their values as JSON."""
    values = struct(*checked.drop("reasons").columns)
    return rejected_rows(checked).select(
        lit(name).alias("table_name"),
        col(CONSTRAINTS[name].key).cast("string").alias("row_key"),
        to_json(values, {"timestampFormat": ISO_MICROSECONDS}).alias("row_json"),
        "reasons",
    )


def validate_constraints(
    name: str, rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `reasons`: the constraints of the table `name` that a row breaks, given `tables`."""
    constraints = CONSTRAINTS[name]
    rules = build_length_rules(name)
    joined = rows
    for column, parent in constraints.parents.items():
        known = tables[parent].select(
            col(CONSTRAINTS[parent].key).alias(column), lit(True).alias(f"in_{parent}")
        )
        joined = joined.join(known, column, "left")
        rules[f"{column}_unknown"] = (
            col(column).isNotNull() & col(f"in_{parent}").isNull()
        )
    return with_rejection_reasons(joined, rules).select(*rows.columns, "reasons")


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every foreign key value that points to nothing, with the number of rows that hold it."""
    return union_all(
        find_orphan_keys(
            tables[child], column, tables[parent], CONSTRAINTS[parent].key
        ).select(
            lit(f"{child}.{column}").alias("child_column"),
            col("missing_key").cast("string"),
            "orphan_rows",
        )
        for child, constraints in CONSTRAINTS.items()
        for column, parent in constraints.parents.items()
    )
