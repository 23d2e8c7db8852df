"""Parsers for manually entered amounts with space-grouped digits and a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    when,
)

from chalkline.functions.cells import require_parsed
from chalkline.schemas import LONG, MONEY, MONEY_TOTAL

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMBER_PARTS_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def is_number(cell: Column) -> Column:
    """Check whether the cell is a decimal number with optional sign and exponent. Never null."""
    return coalesce(_normalize(cell).rlike(_NUMBER_PATTERN), lit(False))


def decimal_amount(cell: Column) -> Column:
    """Parse an amount, rounding half up to cents. Return 0 if non-numeric, null on overflow."""
    text = _normalize(cell)
    return _guard_magnitude(
        cell, 1e-3, 1e9, text.try_cast(MONEY), zero=lit(0).cast(MONEY)
    )


def integer_amount(cell: Column) -> Column:
    """Parse an amount, truncating toward zero. Return 0 if non-numeric, null on 64-bit overflow.

    Truncation is done on the string, because casting through a decimal or a double would round a
    long run of fractional nines to the next integer.
    """
    text = _normalize(cell)
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    width = length(int_part) + when(exponent == "", 0).otherwise(
        exponent.try_cast("int")
    )
    digits = concat(sign, lit("0"), rpad(concat(int_part, fraction), width, "0"))
    truncated = _guard_magnitude(
        cell, 0.5, 1e20, digits.try_cast(LONG), zero=lit(0).cast(LONG)
    )
    return coalesce(exact_integer(cell), truncated)


def exact_integer(cell: Column) -> Column:
    """Parse an optional sign and digits as a 64-bit integer. Return null for anything else."""
    text = _normalize(cell)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def strict_amount(cell: Column) -> Column:
    """Like `exact_integer`, but fail the job on text that is not an integer."""
    return require_parsed(exact_integer(cell), cell, "an integer amount")


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def _normalize(cell: Column) -> Column:
    return replace(replace(cell, lit(" ")), lit(","), lit("."))


def _guard_magnitude(
    cell: Column, min_abs: float, max_abs: float, parsed: Column, zero: Column
) -> Column:
    """Return `parsed` if the magnitude is in [min_abs, max_abs), null if larger, else `zero`.

    Checking the magnitude as a double first prevents a value like 1e-999999999 from being expanded
    digit by digit.
    """
    magnitude = F.abs(_normalize(cell).try_cast("double"))
    return when(~is_number(cell) | (magnitude < min_abs), zero).when(
        magnitude < max_abs, parsed
    )
