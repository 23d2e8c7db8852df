"""Readers and writers for CSV exports of the order sheet.

Spark's CSV reader assumes one header for all files and drops lines that contain only spaces. Each
export has its own header and every line must be accounted for, so exports are read as text. This
also keeps large files splittable and stops an unclosed quote from corrupting subsequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    floor,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    try_add,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from chalkline.functions.cells import null_if_token, split_csv_line, unquote
from chalkline.operators.joins import broadcast_if_small
from chalkline.operators.projection import with_column_once
from chalkline.operators.ranking import top_per_group
from chalkline.operators.sets import union_all
from chalkline.schemas import SHEET_CELLS, SHEET_COLUMNS, TEXT, build_struct
from chalkline.session import checkpoint_df, pin_partitions
from chalkline.sources.batching import load_stream

_MIN_PART_LINES = 2_000
_MAX_PART_LINES = 1_000_000
# Large enough to broadcast the layouts of about two million files and avoid shuffling their lines.
_MAX_LAYOUT_BYTES = 256 << 20
_TEXT_SCHEMA = build_struct(value=TEXT)
_PARTS_FOLDER_PATTERN = r"/export=([^/]*)\.parts/part=[^/]*/[^/]*\z"
_SHEET_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the CSV files under `path` and parse it as in `parse_lines`."""
    text_df = spark.read.schema(_TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    return parse_file_lines(_with_file_metadata(text_df))


def stream_export_lines(
    spark: SparkSession, path: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV files arriving in `path`; pass each batch to `parse_file_lines`."""
    reader = spark.readStream.format("text").schema(_TEXT_SCHEMA)
    reader = reader.options(path=path, recursiveFileLookup=True)
    return _with_file_metadata(load_stream(reader, batch_limit))


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that come directly from a scan of whole files.

    The files are scanned once for headers and once for rows. Both scans use the same splits, so
    line numbers match without persisting or shuffling any lines.
    """
    numbered_df = pin_partitions(
        lines.withColumn("line_no", monotonically_increasing_id())
    )
    return _parse(
        numbered_df,
        numbered_df.filter(col("block_start") == 0),
        _export_name(col("file")),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `file_name, line_no, line_text` into the seven sheet columns, one row per line.

    A file's first line is its header. If it has no empty cells and lists each sheet column exactly
    once, cells are mapped by name, otherwise by position. Null tokens become nulls, and `line_kind`
    is 'header', 'blank' or 'row'.
    """
    renamed_df = lines.withColumnRenamed("file_name", "file")
    return _parse(renamed_df, renamed_df, col("file"))


def get_first_data_rows(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` data rows of each export, without parsing lines far beyond them.

    The scan range grows by an increasing factor, and only for exports that still need more rows.
    Data rows are those kept by `filter_data_rows`.
    """
    pending_files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    )
    results, scan_size = [], 2 * limit
    while not results or not pending_files.isEmpty():
        scan_end = try_add("first_line", lit(scan_size if scan_size < 2**63 else None))
        scan_ranges = broadcast_if_small(
            pending_files.withColumn("until", least("last_line", scan_end))
        )
        # Collect the upper bound as a literal so that predicate pushdown can skip row groups.
        max_line_no = scan_ranges.agg(F.max("until")).first()[0]
        candidate_lines = lines.filter(col("line_no") <= lit(max_line_no)).join(
            scan_ranges, "file_name"
        )
        parsed_lines = parse_lines(
            candidate_lines.filter(col("line_no") <= col("until"))
        )
        first_rows = checkpoint_df(
            top_per_group(
                filter_data_rows(parsed_lines), ["file_name"], ["line_no"], limit
            )
        )
        files_at_limit = first_rows.filter(col("rank") == limit)
        partial_scans = scan_ranges.filter(col("until") < col("last_line"))
        pending_files = checkpoint_df(
            partial_scans.join(files_at_limit, "file_name", "left_anti")
        )
        results.append(
            first_rows.join(pending_files, "file_name", "left_anti").drop("rank")
        )
        scan_size *= 16 ** len(results)
    return union_all(results)


def is_data_row() -> Column:
    """Return a predicate matching parsed lines that are neither headers nor blank."""
    return col("line_kind") == "row"


def filter_data_rows(parsed_lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines, keeping only order rows."""
    return parsed_lines.filter(is_data_row()).drop("line_kind")


def write_exports(
    lines: DataFrame, path: str, lines_per_part: int | None = None
) -> None:
    """Append exports, given as `file_name, line_no, line_text` rows, to `path` as UTF-8 CSV.

    Each export is written to an `export=<name>.parts` directory with its header repeated in every
    part file, so large exports can be processed in parallel. The readers above report all parts
    under the original export name.
    """
    lines_per_part = lines_per_part or _compute_lines_per_part(lines)
    parts = lines.select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part"),
        struct("line_no", "line_text").alias("line"),
    )
    repeated_headers = (
        parts.groupBy("file_name", "part")
        .agg(F.min("line").alias("own_first"))
        .withColumn("line", F.min("own_first").over(Window.partitionBy("file_name")))
        .filter(col("line") != col("own_first"))
        .drop("own_first")
    )
    (
        parts.unionByName(repeated_headers)
        .repartition("file_name", "part")
        .select(_parts_folder(col("file_name")).alias("export"), "part", "line.*")
        .sortWithinPartitions("export", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("export", "part")
        .mode("append")
        .text(path)
    )


def read_headerless(
    spark: SparkSession, path: str, line_end: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read headerless CSV into the seven sheet columns by position, ignoring extra cells.

    With `multiline`, quoted cells may span lines, but files are no longer splittable. Set
    `line_end` to preserve line breaks inside cells exactly.
    """
    padded_schema = build_struct(SHEET_CELLS, empty1=TEXT, empty2=TEXT)
    reader = spark.read.schema(padded_schema).options(**_SHEET_CSV_OPTIONS)
    return reader.csv(path, multiLine=multiline, lineSep=line_end).select(
        *SHEET_COLUMNS
    )


def write_headerless(df: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write string columns as headerless CSV that round-trips through multiline `read_headerless`.

    The number of records per file is capped because each file is read by a single task.
    """
    writer = df.write.options(
        **_SHEET_CSV_OPTIONS, maxRecordsPerFile=_compute_lines_per_part(df)
    )
    writer.csv(path, quoteAll=True, lineSep=line_end)


def _compute_lines_per_part(lines: DataFrame) -> int:
    lines_per_core = lines.count() // lines.sparkSession.sparkContext.defaultParallelism
    return min(max(lines_per_core // 2, _MIN_PART_LINES), _MAX_PART_LINES)


def _infer_layouts(lines: DataFrame, file_name: Column) -> DataFrame:
    """Infer each file's header line number and the indices of its sheet columns (`places`).

    Only lines that could contain column names are split. The aggregation buffer is entirely
    numeric, which avoids a sort-based aggregate.
    """
    header_cells = transform(split_csv_line(col("line_text")), unquote)
    header_indices = when(
        col("line_text").contains("course_name"), _column_indices(header_cells)
    )
    resolved_indices = (
        coalesce(min_by(col("named")[index], "line_no"), lit(index))
        for index in range(len(SHEET_COLUMNS))
    )
    lines_by_file = with_column_once(lines, "named", header_indices).groupBy("file")
    return lines_by_file.agg(
        xxhash64("file").alias("file_hash"),
        file_name.alias("file_name"),
        F.min("line_no").alias("header_line_no"),
        array(*resolved_indices).alias("places"),
    ).drop("file")


def _parse(
    lines: DataFrame, header_candidates: DataFrame, file_name: Column
) -> DataFrame:
    layouts = broadcast_if_small(
        _infer_layouts(header_candidates, file_name), _MAX_LAYOUT_BYTES
    )
    joined_df = lines.withColumn("file_hash", xxhash64("file")).join(
        layouts, "file_hash"
    )
    split_df = with_column_once(joined_df, "cells", split_csv_line(col("line_text")))
    extracted_df = split_df.withColumns(
        {
            name: unquote(get("cells", col("places")[index]))
            for index, name in enumerate(SHEET_COLUMNS)
        }
    )
    row = struct(*(null_if_token(col(name)).alias(name) for name in SHEET_COLUMNS))
    line_kind = (
        when(col("line_no") == col("header_line_no"), "header")
        .when(coalesce(*(f"row.{name}" for name in SHEET_COLUMNS)).isNull(), "blank")
        .otherwise("row")
    )
    return with_column_once(extracted_df, "row", row).select(
        "file_name", "line_no", line_kind.alias("line_kind"), "row.*"
    )


def _column_indices(header_cells: Column) -> Column:
    """Resolve each sheet column's index by name if the header is valid, otherwise by position."""
    expected_names = lit(list(SHEET_COLUMNS))
    matched_names = F.filter(header_cells, lambda cell: cell.isin(*SHEET_COLUMNS))
    is_valid_header = ~array_contains(header_cells, "") & (
        sort_array(matched_names) == sort_array(expected_names)
    )
    indices = transform(
        expected_names,
        lambda name: (array_position(header_cells, name) - 1).cast("int"),
    )
    return when(is_valid_header, indices).otherwise(
        lit(list(range(len(SHEET_COLUMNS))))
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _parts_folder(file_name: Column) -> Column:
    """Build a URL-encoded directory name, using `~` for `%` to avoid path or URI re-escaping."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(translate(encoded, "%", "~"), lit(".parts"))


def _export_name(path: Column) -> Column:
    name_from_dir = translate(regexp_extract(path, _PARTS_FOLDER_PATTERN, 1), "~", "%")
    name_from_file = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    return url_decode(
        when(path.rlike(_PARTS_FOLDER_PATTERN), name_from_dir).otherwise(name_from_file)
    )
