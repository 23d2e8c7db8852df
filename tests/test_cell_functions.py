"""Tests for parsing manually entered cell values. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from chalkline.functions.amounts import (
    decimal_amount,
    exact_integer,
    integer_amount,
    strict_amount,
)
from chalkline.functions.cells import NULL_TOKENS, null_if_token, split_list
from chalkline.functions.dates import parse_iso_time, parse_typed_date
from chalkline.functions.social import engagement_score, handle_from_url
from tests.support import at, create_df, collect_rows


def parse_cells(spark, cells, *parsers):
    """Map each cell to its parsed value, or to a tuple of values if given multiple parsers."""
    columns = (
        parse(col("cell")).alias(f"value_{index}")
        for index, parse in enumerate(parsers)
    )
    df = create_df(spark, [(cell,) for cell in cells], "cell string").select(
        "cell", *columns
    )
    return {row[0]: row[1:] if len(parsers) > 1 else row[1] for row in collect_rows(df)}


def reference_amounts(cell):
    text = cell.replace(" ", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return 0, 0, None
    rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    truncated = int(Decimal(text)) if -(2**63) <= int(Decimal(text)) < 2**63 else None
    is_integer = text.lstrip("+-").isdigit()
    return (
        rounded if abs(rounded) < 10**8 else None,
        truncated,
        truncated if is_integer else None,
    )


def test_parses_decimal_integer_and_exact_integer_amounts(spark):
    expected = {
        "1 200,50": (Decimal("1200.50"), 1200, None),
        "-12,9": (Decimal("-12.90"), -12, None),
        "1e3": (1000, 1000, None),
        "+4 50": (450, 450, 450),
        ",5": (Decimal("0.50"), 0, None),
        "700,": (700, 700, None),
        "-0.005": (Decimal("-0.01"), 0, None),
        "99999999.994": (Decimal("99999999.99"), 99999999, None),
        "99999999.995": (None, 99999999, None),
        "0." + "9" * 60: (1, 0, None),
        "9223372036854775807": (None, 2**63 - 1, 2**63 - 1),
        "9223372036854775808": (None, None, None),
        "-9223372036854775808.9": (None, -(2**63), None),
        "0" * 50 + "7": (7, 7, 7),
        "0e99999999999": (0, 0, None),
        "1e-999999999": (0, 0, None),
        "1e2147483647": (None, None, None),
        **dict.fromkeys(
            [None, "", ".", "inf", "1,234.50", "1\xa0000", "5\n", "5d", "٣"],
            (0, 0, None),
        ),
    }
    assert (
        parse_cells(spark, expected, decimal_amount, integer_amount, exact_integer)
        == expected
    )


def test_random_amounts_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_digits():
        return "".join(
            rng.choices("0099954 ", k=rng.choice([0, 1, 2, 3, 8, 9, 19, 20, 45]))
        )

    cells = {
        rng.choice(["", "", "-", "+"])
        + generate_digits()
        + rng.choice(["", ".", ",", ",."])
        + generate_digits()
        + rng.choice(
            ["", "", "e", f"e{rng.randint(-50, 50)}", f"E+0{rng.randint(0, 20)}"]
        )
        for _ in range(5000)
    }
    result = parse_cells(spark, cells, decimal_amount, integer_amount, exact_integer)
    assert result == {cell: reference_amounts(cell) for cell in cells}


def test_strict_amount_raises_on_non_integer_input(spark):
    assert parse_cells(spark, ["1 200", None], strict_amount) == {
        "1 200": 1200,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="Not an integer amount: '12,5'"):
        parse_cells(spark, ["12,5"], strict_amount)


def test_parses_manually_entered_dates(spark):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "31.04.2023",
        "0000-01-01",
        "1.2.2023",
        "01.02/2023",
    ]
    invalid_times = [
        "2023-01-05 24:00",
        "2023-01-05 10:00:60",
        "2023-01-05  10:00",
        "2023-01-05T10",
    ]
    expected = {
        " 2023-01-05 ": datetime(2023, 1, 5),
        "01.02.2023": datetime(2023, 1, 2),
        "13.02.2023": datetime(2023, 2, 13),
        "02/29/2024T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "31/12/2023 05:18": datetime(2023, 12, 31, 5, 18),
        "1582-10-10": datetime(1582, 10, 10),
        **dict.fromkeys(
            [*invalid_dates, *invalid_times, "2023-01-05\n", "\t2023-01-05"]
        ),
    }
    assert parse_cells(spark, expected, parse_typed_date) == expected


def test_format_order_resolves_ambiguous_dates(spark):
    def parse_day_first(cell):
        return parse_typed_date(cell, ["DD.MM.YYYY", "MM.DD.YYYY", "YYYYMMDD"])

    expected = {
        "01.02.2023": datetime(2023, 2, 1),
        "01.13.2023": datetime(2023, 1, 13),
        "20230304 10:00": datetime(2023, 3, 4, 10),
    }
    assert parse_cells(spark, expected, parse_day_first) == expected
    with pytest.raises(ValueError, match="YYYY, MM and DD"):
        parse_typed_date(col("cell"), ["DD.MM.YY"])


def test_strict_date_parsing_raises_on_invalid_input(spark):
    with pytest.raises(SparkRuntimeException, match="Not a date: 'soon'"):
        parse_cells(spark, ["soon"], lambda cell: parse_typed_date(cell, strict=True))


def test_parses_iso_timestamps(spark):
    expected = {
        "2024-01-01": at("00:00"),
        "2024-01-01T10:00Z": at("10:00"),
        "2024-01-01T10:00+03": at("07:00"),
        "2024-01-01T10:00:01.1234567-0130": at("11:30:01.123456"),
        **dict.fromkeys(
            ["2024", "10:00", "2024-1-1", "2024-02-30", "2024-01-01T10:00:00 CET", None]
        ),
    }
    assert parse_cells(spark, expected, parse_iso_time) == expected


def test_null_tokens_require_exact_match(spark):
    values = [" ", "na", "NA ", "none", "0"]
    result = parse_cells(spark, [*NULL_TOKENS, *values], null_if_token)
    assert result == {
        **dict.fromkeys(NULL_TOKENS),
        **{value: value for value in values},
    }


def test_split_list_preserves_order_duplicates_and_inner_spaces(spark):
    expected = {
        "Math, Art,Math": ["Math", "Art", "Math"],
        ",\t\xa0World  history\u3000, ,NA,x\n": ["World  history", "NA", "x"],
        " , ": [],
        None: [],
    }
    assert parse_cells(spark, expected, split_list) == expected


def test_extracts_handle_from_url(spark):
    expected = {
        "https://example.com/@ann?x=1": "ann",
        "https://example.com/@Ann /video/7": "Ann ",
        "https://example.com/@a@b": "a",
        **dict.fromkeys(
            ["https://example.com/@", "https://example.com/@@b", "ann", None], "given"
        ),
    }
    assert (
        parse_cells(spark, expected, lambda url: handle_from_url(url, lit("given")))
        == expected
    )


def test_engagement_score_with_and_without_view_count_guard(spark):
    expected = {
        (10, 5, 1, 100): (0.4, 0.4),
        (10, 5, 1, 0): (0.0, None),
        (10, 5, 1, None): (0.0, None),
        (10, 5, 1, -100): (0.0, -0.4),
        (None, 5, 1, 100): (None, None),
        (0, 0, 2**62, 2**62): (5.0, 5.0),
    }
    schema = (
        "like_count bigint, comment_count bigint, share_count bigint, view_count bigint"
    )
    scores = create_df(spark, expected, schema).select(
        engagement_score(guarded=True), engagement_score(guarded=False)
    )
    assert collect_rows(scores) == list(expected.values())
