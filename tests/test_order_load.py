"""Tests for the order load and its reports, using a small export with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from chalkline import schemas
from chalkline.jobs.order_load import build_monthly_sales, load_flat_orders, load_orders
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import rejected_rows
from chalkline.plans.orders import audits, lookups, reports, staging
from chalkline.sources.tables import ParquetTable
from tests.support import (
    list_parquet_files,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    collect_rows,
    stopping_after,
)

RUN_TS = datetime(2024, 2, 1)
EXPORT_CSV = """name,source,order_date,amount,subjects,course_name,duration,,
A,web,2023-01-05,"1 200,50","Math, Physics",Exam,3 months,,
B,web,2023-01-31 23:59:59,800,Math,Exam,3 months,,
C,ads,2023-01-10,500,"Physics,Math",Exam,6 months,,
D,ads,2023-02-01,abc,",Math",Basics,3 months,,
E,ads,not a date,N/A,Химия,Basics,,,
F,web,2023-02-03,300,,Exam,3 months,,
,,,,,,,stray,
G,web,2023-02-04,100000000,Math,Exam,6 months,,
"""


def create_export_folder(parent_dir, csv_text):
    (parent_dir / "csv").mkdir()
    (parent_dir / "csv" / "orders.csv").write_text(csv_text, encoding="utf-8")
    return str(parent_dir / "csv")


def stage_sheet_rows(spark, sheet_rows):
    raw_orders = create_df(
        spark,
        [{"row_id": n, **row} for n, row in enumerate(sheet_rows)],
        schemas.RAW_ORDERS,
    )
    return staging.stage_orders(staging.clean_rows(raw_orders), RUN_TS.date())


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("load")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    report = load_orders(warehouse, create_export_folder(base_dir, EXPORT_CSV), RUN_TS)
    assert (report.loaded_rows, report.rejected_rows) == (6, 1)
    return warehouse


@pytest.fixture(scope="module")
def stored(loaded):
    return loaded.course_orders.read(), loaded.courses.read(), loaded.subjects.read()


def test_lookup_ids_are_assigned_in_name_order(loaded):
    assert collect_sorted_rows(loaded.subjects.read()) == [
        (1, "Math"),
        (2, "Physics"),
        (3, "Химия"),
    ]
    assert collect_sorted_rows(loaded.packages.read()) == [
        (1, "3 months"),
        (2, "6 months"),
    ]
    expected_courses = [
        (1, "Basics", 1),
        (2, "Basics", 3),
        (3, "Exam", 1),
        (4, "Exam", 2),
    ]
    assert collect_sorted_rows(loaded.courses.read()) == expected_courses
    assert collect_sorted_rows(loaded.package_courses.read()) == [
        (1, 1),
        (1, 3),
        (2, 4),
    ]


def test_orders_get_ids_foreign_keys_and_defaults(loaded):
    orders = loaded.course_orders.read()
    assert collect_sorted_rows(
        orders.select("order_id", "course_id", "package_id", "order_date", "amount")
    ) == [
        (1, 3, 1, date(2023, 1, 5), Decimal("1200.50")),
        (2, 3, 1, date(2023, 1, 31), 800),
        (3, 4, 2, date(2023, 1, 10), 500),
        (4, None, 1, date(2023, 2, 3), 300),
        (5, 1, 1, date(2023, 2, 1), 0),
        (6, 2, None, date(2024, 2, 1), 0),
    ]


def test_rejected_orders_and_load_log_reconcile_with_input(loaded):
    rejected_cells = ("G", "web", "2023-02-04", "100000000", "Math", "Exam", "6 months")
    assert collect_sorted_rows(loaded.rejected_orders.read()) == [
        ("orders.csv", *rejected_cells, ["amount_overflow"], 1)
    ]
    summary = (RUN_TS, "orders.csv", 8, 1, 1, 6, 1, 2, Decimal("2800.50"), 1, 1)
    assert collect_sorted_rows(loaded.load_log.read()) == [summary]


def test_top_courses_by_month(stored):
    assert collect_rows(reports.top_courses_by_month(*stored)) == [
        ("2024-02", "Basics", "Химия", 1, 0),
        ("2023-02", "Basics", "Math", 1, 0),
        ("2023-01", "Exam", "Math", 2, Decimal("2000.50")),
        ("2023-01", "Exam", "Physics", 1, 500),
    ]


def test_period_report_prunes_month_partitions(stored):
    report = reports.top_courses_in_period(*stored, date(2023, 1, 6), date(2023, 2, 1))
    partition_filters = (
        get_physical_plan(report).split("PartitionFilters: [")[1].split("]")[0]
    )
    assert ">= 2023-01" in partition_filters and "<= 2023-01" in partition_filters
    assert collect_rows(report) == [
        ("Exam", "Math", 1, 800),
        ("Exam", "Physics", 1, 500),
    ]


def test_order_is_counted_once_per_package_course(loaded, stored):
    orders, courses, subjects = stored
    counts = reports.package_subject_counts(
        orders, loaded.package_courses.read(), courses, subjects
    )
    assert collect_rows(
        reports.top_packages_by_subject(counts, loaded.packages.read())
    ) == [
        ("Math", "3 months", 8, 2),
        ("Physics", "6 months", 1, 1),
    ]


def test_ties_break_by_lowest_id_and_unknown_courses_count_toward_top_n(spark, stored):
    tied_orders = [
        (n, 1, n, None, date(2023, 1, 1), Decimal(1), "refunded") for n in range(5)
    ]
    orders = create_df(spark, tied_orders, schemas.COURSE_ORDERS)
    report = reports.top_courses_by_month(orders, *stored[1:], n=3)
    assert [row[1:3] for row in collect_rows(report)] == [
        ("Basics", "Math"),
        ("Basics", "Химия"),
    ]


def test_course_id_resolves_from_first_matching_subject(spark, stored):
    subject_lists = ["Art, Physics, Math", "Math,Physics", "Химия", "math", None]
    orders = stage_sheet_rows(
        spark,
        [{"course_name": "Exam", "subjects": subjects} for subjects in subject_lists],
    )
    resolved = lookups.with_known_course_id(orders, *stored[1:]).select(
        "row_id", "course_id"
    )
    assert collect_sorted_rows(resolved) == [
        (0, 4),
        (1, 3),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_limits_count_code_points_and_only_length_violations_exclude_names(spark):
    at_limit = {
        "subjects": f" {'😀' * 100} ",
        "course_name": "😀" * 255,
        "duration": "x" * 255,
    }
    over_limit = {
        "subjects": f"a,{'b' * 101}",
        "course_name": " " * 256,
        "duration": "x" * 256,
    }
    orders = stage_sheet_rows(
        spark,
        [
            at_limit,
            {**over_limit, "amount": "-1e8"},
            {"duration": "y", "amount": "1e8"},
        ],
    )
    assert collect_sorted_rows(
        rejected_rows(staging.validate_orders(orders)).select("row_id", "reasons")
    ) == [
        (
            1,
            [
                "subject_too_long",
                "course_too_long",
                "package_too_long",
                "amount_overflow",
            ],
        ),
        (2, ["amount_overflow"]),
    ]
    assert collect_sorted_rows(
        lookups.distinct_packages(staging.get_valid_names(orders))
    ) == [("x" * 255,), ("y",)]


def test_column_types_are_inferred_from_first_rows(spark):
    cells = [
        ("1", "1 000", "1.5", "2023-01-01", None),
        ("2", "2", "1e3", None, None),
        ("x",) * 5,
    ]
    schema = schemas.build_struct(
        schemas.build_struct(file_name=schemas.TEXT, line_no=schemas.LONG),
        schemas.SHEET_CELLS,
    )
    sheet = create_df(spark, [("a", n, *row) for n, row in enumerate(cells)], schema)
    types = {
        row[1]: row[-2:]
        for row in collect_sorted_rows(audits.infer_column_types(sheet, sample_rows=2))
    }
    assert [types[name] for name in schemas.SHEET_COLUMNS[:5]] == [
        ("bigint", "bigint"),
        ("string", "bigint"),
        ("double", "double"),
        ("string", "timestamp"),
        ("string", "string"),
    ]


def test_failed_load_raises_and_logs_failed_step(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_orders(warehouse, f"{tmp_path}/missing", RUN_TS)
    [step] = warehouse.step_log.read().collect()
    assert (step.step, step.progress) == (
        "read",
        0,
    ) and "PATH_NOT_FOUND" in step.error_text


def test_flat_load_appends_and_keeps_rows_with_invalid_cells(spark, tmp_path):
    export_dir = create_export_folder(
        tmp_path,
        'A,,13.02.2023 10:30,"-12,9"\r\nB,NA,soon,x,,"a\nb",c,,,extra\r\n,,\r\n',
    )
    target = ParquetTable(spark, f"{tmp_path}/flat", schemas.FLAT_ORDERS)
    assert [load_flat_orders(target, export_dir, multiline=True) for _ in range(2)] == [
        2,
        2,
    ]
    assert collect_sorted_rows(target.read())[1:3] == [
        ("A", None, datetime(2023, 2, 13, 10, 30), -12, None, None, None),
        ("B", None, None, 0, None, "a\nb", "c"),
    ]


def test_incremental_load_skips_orphaned_ids_and_refreshes_only_affected_months(
    spark, warehouse, tmp_path
):
    existing = {
        "subjects": [(1, "Math")],
        "courses": [(1, "Exam", 1), (2, "Of a lost subject", 2)],
        "course_orders": [
            (n, 1, course_id, 1, date(2023, month, 1), Decimal(10), "completed")
            for n, (course_id, month) in enumerate([(1, 1), (1, 2), (3, 2)])
        ],
    }
    warehouse.append(
        {
            name: create_df(spark, existing[name], schemas.INPUT_TABLES[name])
            for name in existing
        }
    )
    build_monthly_sales(warehouse)
    files_before = list_parquet_files(warehouse.monthly_sales.path)
    load_orders(
        warehouse,
        create_export_folder(tmp_path, ',\n,,2023-01-02,1,"Math,Art",Exam,Year'),
        RUN_TS,
    )

    assert collect_sorted_rows(warehouse.subjects.read()) == [(1, "Math"), (3, "Art")]
    assert collect_sorted_rows(warehouse.courses.read())[2:] == [(4, "Exam", 3)]
    assert collect_sorted_rows(warehouse.packages.read()) == [(2, "Year")]
    changed_files = files_before ^ list_parquet_files(warehouse.monthly_sales.path)
    assert {file.parent.name for file in changed_files} == {"month=2023-01"}
    assert collect_sorted_rows(warehouse.monthly_sales.read()) == [
        ("2023-01", "Exam", "Math", 2, 11, 1),
        ("2023-02", "Exam", "Math", 1, 10, 0),
    ]


@pytest.mark.parametrize(
    "table", ["rejected_orders", "subjects", "course_orders", "monthly_sales"]
)
def test_retry_completes_interrupted_load(loaded, warehouse, tmp_path, table):
    export_dir = create_export_folder(tmp_path, EXPORT_CSV)
    build_monthly_sales(warehouse)
    with stopping_after(warehouse.tables[table]):
        load_orders(warehouse, export_dir, RUN_TS)
    if table == "course_orders":
        # Simulate a partial commit: the load failed while moving files into place.
        min(list_parquet_files(warehouse.course_orders.path)).unlink()
    load_orders(warehouse, export_dir, datetime(2024, 3, 1))
    for name in (
        "course_orders",
        "courses",
        "package_courses",
        "rejected_orders",
        "load_log",
    ):
        assert collect_sorted_rows(
            warehouse.tables[name].read()
        ) == collect_sorted_rows(loaded.tables[name].read())
    assert [row[3] for row in collect_sorted_rows(warehouse.monthly_sales.read())] == [
        2,
        1,
        1,
        1,
    ]


def test_interrupted_load_reserves_ids_and_rejects_changed_input(warehouse, tmp_path):
    export_dir = create_export_folder(tmp_path, EXPORT_CSV)
    with stopping_after(warehouse.load_log):
        load_orders(warehouse, export_dir, RUN_TS)
    (tmp_path / "csv" / "more.csv").write_text(",\nZ,,2023-01-05,1\n")
    with pytest.raises(ValueError, match="changed while their load was unfinished"):
        load_orders(warehouse, export_dir, RUN_TS)
    load_orders(warehouse, f"{export_dir}/more.csv", RUN_TS)
    assert collect_sorted_rows(warehouse.course_orders.read().select("order_id")) == [
        (7,)
    ]


def test_load_without_new_names_skips_lookup_id_allocation(
    loaded, warehouse, tmp_path, monkeypatch
):
    warehouse.append(
        {
            name: loaded.tables[name].read()
            for name in ("subjects", "courses", "packages")
        }
    )
    monkeypatch.setattr(warehouse, "next_id", pytest.fail)
    assert (
        load_orders(
            warehouse, create_export_folder(tmp_path, EXPORT_CSV), RUN_TS
        ).loaded_rows
        == 6
    )
