"""Expressions for parsing and cleaning manually entered spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

# Cell values treated as null, matching the pandas.read_csv defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_LIST_ENTRY_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"
# Possessive quantifiers keep very long quoted cells from overflowing the regex stack.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def null_if_token(cell: Column) -> Column:
    """Replace null tokens with null. Matching is whole-cell, case-sensitive and untrimmed."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def split_list(cell: Column) -> Column:
    """Split a cell on commas, preserving order and trimming Unicode whitespace from each entry.

    Empty entries are dropped, and a null cell returns an empty array.
    """
    return regexp_extract_all(coalesce(cell, lit("")), lit(_LIST_ENTRY_PATTERN), 0)


def normalize_text(cell: Column) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return lower(trim(regexp_replace(cell, r"(?U)\s+", " ")))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip the outer quotes from a quoted CSV field and unescape doubled quotes."""
    inner = substring(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def require_parsed(parsed: Column, cell: Column, expected: str) -> Column:
    """Return `parsed`, raising an error with the raw text if a non-null cell parsed to null."""
    message = concat(lit(f"Not {expected}: '"), cell, lit("'"))
    return coalesce(parsed, when(cell.isNotNull(), raise_error(message)))
