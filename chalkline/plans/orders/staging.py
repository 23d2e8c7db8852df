"""Cleaning, parsing and validation of order sheet rows. None of these steps causes a shuffle.

Non-sheet columns, such as a row id or file name, pass through every step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    greatest,
    length,
    lit,
    struct,
    to_date,
    when,
)

from chalkline.functions.amounts import (
    decimal_amount,
    integer_amount,
    is_number,
    strict_amount,
)
from chalkline.functions.cells import null_if_token, split_list
from chalkline.functions.dates import DATE_FORMATS, parse_typed_date
from chalkline.operators.constraints import (
    is_rejected,
    rejected_rows,
    with_rejection_reasons,
)
from chalkline.schemas import LONG, MAX_NAME_LENGTH, MAX_SUBJECT_LENGTH, SHEET_COLUMNS

# The sheet has no buyer id and lists only paid orders, so every order gets these values.
PLACEHOLDER_USER_ID = 1000
PAYMENT_STATUS = "completed"

_FILLER_PREFIXES = ("empty", "Unnamed")


def clean_rows(sheet: DataFrame) -> DataFrame:
    """Drop filler columns, convert null tokens to nulls, then drop blank rows."""
    filler_columns = [
        name for name in sheet.columns if name.startswith(_FILLER_PREFIXES)
    ]
    return (
        sheet.drop(*filler_columns)
        .withColumns({name: null_if_token(col(name)) for name in SHEET_COLUMNS})
        .dropna(how="all", subset=list(SHEET_COLUMNS))
    )


def stage_orders(
    df: DataFrame, run_date: date, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse cleaned sheet rows into staged orders, with names not yet resolved to ids.

    Unparseable dates default to `run_date` and unparseable amounts to 0, flagged by
    `date_defaulted` and `amount_defaulted`. Amounts that overflow become null. `cells` preserves
    the raw values.
    """
    passthrough_columns = [name for name in df.columns if name not in SHEET_COLUMNS]
    parsed = df.withColumn(
        "typed_date", to_date(parse_typed_date(col("order_date"), formats))
    )
    return parsed.select(
        *passthrough_columns,
        lit(PLACEHOLDER_USER_ID).cast(LONG).alias("user_id"),
        "course_name",
        split_list(col("subjects")).alias("subjects"),
        col("duration").alias("package_name"),
        coalesce("typed_date", lit(run_date)).alias("order_date"),
        decimal_amount(col("amount")).alias("amount"),
        lit(PAYMENT_STATUS).alias("payment_status"),
        col("typed_date").isNull().alias("date_defaulted"),
        (~is_number(col("amount"))).alias("amount_defaulted"),
        struct(*SHEET_COLUMNS).alias("cells"),
    )


def validate_orders(staged: DataFrame) -> DataFrame:
    """Add `reasons`, listing the warehouse constraints that each staged order violates."""
    return with_rejection_reasons(
        staged, {**_name_length_rules(), "amount_overflow": col("amount").isNull()}
    )


def clear_accepted_raw_values(validated: DataFrame) -> DataFrame:
    """Keep the raw `cells` only for rejected rows, which halves the data a load has to store."""
    return validated.withColumn("cells", when(is_rejected(), col("cells")))


def get_rejected_raw_rows(validated: DataFrame, lineage_column: str) -> DataFrame:
    """Return the raw values of rejected rows, with `lineage_column` and the rejection reasons."""
    return rejected_rows(validated).select(lineage_column, "cells.*", "reasons")


def get_valid_names(staged: DataFrame) -> DataFrame:
    """Return the names from orders that pass every length check, regardless of their amounts."""
    is_too_long = coalesce(greatest(*_name_length_rules().values()), lit(False))
    return staged.filter(~is_too_long).select("course_name", "subjects", "package_name")


def flat_orders(
    df: DataFrame, formats: Sequence[str] = DATE_FORMATS, strict: bool = False
) -> DataFrame:
    """Parse `order_date` as a timestamp and `amount` as an integer in cleaned sheet rows.

    Invalid dates become null and invalid amounts 0. If `strict` is set, they fail the job instead.
    """
    parse_amount = strict_amount if strict else integer_amount
    return df.withColumns(
        {
            "order_date": parse_typed_date(col("order_date"), formats, strict),
            "amount": parse_amount(col("amount")),
        }
    )


def _name_length_rules() -> dict[str, Column]:
    return {
        "subject_too_long": exists(
            "subjects", lambda name: length(name) > MAX_SUBJECT_LENGTH
        ),
        "course_too_long": length("course_name") > MAX_NAME_LENGTH,
        "package_too_long": length("package_name") > MAX_NAME_LENGTH,
    }
