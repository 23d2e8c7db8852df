"""Tests for reading and writing CSV exports. The malformed lines are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import spark_partition_id

from chalkline.schemas import ORDER_CSV_LINES, SHEET_CELLS, SHEET_COLUMNS
from chalkline.sources.order_exports import (
    filter_data_rows,
    get_first_data_rows,
    parse_lines,
    read_exports,
    read_headerless,
    write_exports,
    write_headerless,
)
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

ALIGNED_CELLS = tuple("1234567")


def create_csv_lines_df(spark, lines_by_file):
    lines = [
        (0, name, *line)
        for name, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, 1)
    ]
    return create_df(spark, lines, ORDER_CSV_LINES)


def collect_cells_by_file(parsed):
    return collect_sorted_rows(filter_data_rows(parsed).drop("line_no"))


def make_random_cells(seed, alphabet):
    rng = random.Random(seed)
    return [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in SHEET_COLUMNS
        )
        for _ in range(2000)
    ]


def test_header_mapping_is_resolved_per_file(spark):
    reversed_header = ",".join(reversed(SHEET_COLUMNS))
    headers = {
        "named": reversed_header,
        "named with extras": f'"note, long",{reversed_header}'.replace(
            "amount", '"amount"'
        ),
        "empty cell": f"{reversed_header},",
        "name twice": f"{reversed_header},name",
        "other case": reversed_header.upper(),
        "empty line": "",
    }
    files = {name: [header, "1,2,3,4,5,6,7,8"] for name, header in headers.items()}
    result = {
        row[0]: row[1:]
        for row in collect_cells_by_file(parse_lines(create_csv_lines_df(spark, files)))
    }
    mapped_by_name = {"named": tuple("7654321"), "named with extras": tuple("8765432")}
    assert result == dict.fromkeys(headers, ALIGNED_CELLS) | mapped_by_name


def test_parses_short_blank_and_malformed_lines(spark):
    lines = ["", "", 'NA,"",null,,,,"N/A",filler', " ", '"open,quote', "1,2,3,4,5,6,7"]
    parsed = collect_sorted_rows(
        parse_lines(create_csv_lines_df(spark, {"a": lines})).drop("file_name")
    )
    assert [line[1] for line in parsed] == [
        "header",
        "blank",
        "blank",
        "row",
        "row",
        "row",
    ]
    assert parsed[3][2:] == (" ", *[None] * 6)
    assert parsed[5][2:] == ALIGNED_CELLS


def test_parsed_cells_match_csv_writer_input(spark):
    expected = [*make_random_cells(1, 'x,"\\ \t#я😀'), ('"",' * 20_000, *"234567")]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(expected)
    parsed = parse_lines(
        create_csv_lines_df(spark, {"a": ["", *buffer.getvalue().splitlines()]})
    )
    assert [row[1:] for row in collect_cells_by_file(parsed)] == sort_rows(expected)


def test_only_first_line_is_dropped_when_file_spans_partitions(spark, tmp_path):
    header = ",".join(reversed(SHEET_COLUMNS))
    lines = [header, *(f"7,6,5,4,3,2,{n}" for n in range(3000)), header]
    (tmp_path / "a+b c.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        parsed = read_exports(spark, str(tmp_path))
    assert parsed.select(spark_partition_id()).distinct().count() > 10
    expected = [(str(n), *"234567") for n in range(3000)] + [SHEET_COLUMNS]
    assert collect_cells_by_file(parsed) == sort_rows(
        ("a+b c.csv", *row) for row in expected
    )


def test_multipart_exports_round_trip_with_original_file_names(spark, tmp_path):
    body = [",".join(reversed(SHEET_COLUMNS)), *(f"{n},x" for n in range(9)), "", " "]
    file_names = ["plain.csv", "", "_hidden", "a/b c+%41~*=.csv", "выгрузка.csv.gz"]
    lines = create_csv_lines_df(
        spark, {**dict.fromkeys(file_names, body), "header only": [""]}
    )
    write_exports(lines, f"{tmp_path}/exports", lines_per_part=4)
    parsed = read_exports(spark, f"{tmp_path}/exports")
    assert collect_cells_by_file(parsed) == collect_cells_by_file(parse_lines(lines))
    assert parsed.filter("line_kind = 'blank'").count() == len(file_names)


def test_headerless_round_trip_preserves_cells(spark, tmp_path):
    cells = make_random_cells(2, 'x,"\\ \t\n\r#я😀\ufeff\0')
    write_headerless(
        create_df(spark, cells * 4, SHEET_CELLS).coalesce(1), f"{tmp_path}/csv"
    )
    result = read_headerless(spark, f"{tmp_path}/csv", line_end="\n", multiline=True)
    assert collect_sorted_rows(result) == sort_rows(cells * 4)
    assert result.rdd.getNumPartitions() == 4


def test_raw_lines_are_not_shuffled_or_materialized(spark, tmp_path):
    export_path = tmp_path / "a.csv"
    export_path.write_text(",\nbefore\n")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        names = filter_data_rows(read_exports(spark, str(tmp_path))).select("name")
        assert "hashpartitioning" not in get_physical_plan(names)
    export_path.write_text(",\nafter!\n")
    assert collect_sorted_rows(names) == [("after!",)]


def test_get_first_data_rows_handles_blank_lines_and_line_number_gaps(spark):
    body = [str(number) for number in range(30)]
    files = {
        "plain": ["", *body],
        "late": [""] * 500 + body,
        "short": ["", "0"],
        "none": [""],
    }
    sparse_lines = [(0, "gaps", -(2**63), ""), (0, "gaps", 2**63 - 1, "0")]
    lines = create_csv_lines_df(spark, files).union(
        create_df(spark, sparse_lines, ORDER_CSV_LINES)
    )
    expected = [(name, cell) for name in ("plain", "late") for cell in body[:10]]
    assert collect_sorted_rows(
        get_first_data_rows(lines, 10).select("file_name", "name")
    ) == sort_rows([*expected, ("short", "0"), ("gaps", "0")])
