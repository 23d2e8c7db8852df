"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from chalkline.cli import EVENT_JOBS, build_parser
from chalkline.schemas import SITE_EVENTS
from chalkline.streaming.archive import EventArchive
from tests.support import at, create_df, collect_sorted_rows

ORDER_INDEPENDENT_JOBS = ("archive", "lateness")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@` to the test's temp directory."""

    def run_command(command):
        args = build_parser().parse_args(command.replace("@", f"{tmp_path}/").split())
        args.run(spark, args)

    return run_command


def test_csv_export_to_reports_end_to_end(spark, run, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        ",\nA,web,01.02.2023,800,Math,Exam,3 months\n"
    )
    run("load-orders --csv @csv --warehouse @school --date-forms DD.MM.YYYY")
    run("report top-courses-by-month --warehouse @school --save @monthly")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/monthly")) == [
        ("2023-02", "Exam", "Math", 1, 800)
    ]
    run("summarize-sales --warehouse @school")
    assert (tmp_path / "school" / "monthly_sales" / "month=2023-02").is_dir()
    for report, expected in (
        ("top-courses-in-period", "Exam"),
        ("top-packages", "3 months"),
    ):
        run(f"report {report} --warehouse @school")
        assert expected in capsys.readouterr().out


def test_top_packages_report_works_after_bootstrap(run, made_up_dir, capsys):
    run(f"bootstrap --data-dir {made_up_dir} --warehouse @school")
    run("report top-packages --warehouse @school")
    assert "Year" in capsys.readouterr().out


def test_load_flat_writes_to_jdbc(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text("A,web,2023-01-05,1 200,Math,Exam,3 months\n")
    run("load-flat --csv @a.csv --output jdbc:derby:memory:f;create=true --strict")
    assert spark.read.jdbc("jdbc:derby:memory:f", "flat_orders").first().amount == 1200


def test_api_responses_to_scores_end_to_end(spark, run, tmp_path):
    # Synthetic API response.
    response = {
        "call_id": 1,
        "username": "ann",
        "fetched_at": "2024-01-01T10:00:00Z",
        "userInfo": {"user": {"id": "u"}},
        "videos": [{"id": "v", "stats": {"diggCount": 1, "playCount": 4}}],
    }
    (tmp_path / "r.json").write_text(json.dumps(response) + "\ncut off")
    (tmp_path / "accounts.csv").write_text("username,url\nann,\n")
    run("set-accounts --csv @accounts.csv --warehouse @school")
    run(
        "ingest-on-schedule --responses @r.json --verbatim --warehouse @school --topic @t --once"
    )
    run(
        "consume scores --topic @t --starting earliest --output @scores --checkpoint @progress"
    )
    scores = spark.read.parquet(f"{tmp_path}/scores").select(
        "collected_at", "engagement_score"
    )
    assert collect_sorted_rows(scores) == [(at("11:00"), 0.5)]
    run("update-metrics --responses @r.json --verbatim --warehouse @school")
    assert (tmp_path / "school" / "video_metrics_hourly" / "month=2024-01").is_dir()
    dead_letters = spark.read.parquet(f"{tmp_path}/school/unreadable_responses")
    assert collect_sorted_rows(dead_letters.select("line_text")) == [("cut off",)]


def test_batch_limit_splits_event_backlog_into_micro_batches(spark, run, tmp_path):
    for delivery_id in (1, 2):
        delivery = create_df(spark, [(delivery_id, 1, None, at("10:00"))], SITE_EVENTS)
        delivery.write.parquet(f"{tmp_path}/events", mode="append")
    run(
        "events archive --source @events --output @archive --checkpoint @progress --batch-limit 1"
    )
    partition = tmp_path / "archive" / "event_date=2024-01-01" / "type=other"
    assert {batch_dir.name for batch_dir in partition.iterdir()} == {
        "batch_id=0",
        "batch_id=1",
    }
    run("compact-archive --archive @archive --before 2024-01-02")
    assert len(EventArchive(spark, f"{tmp_path}/archive").read().inputFiles()) == 1


@pytest.mark.parametrize(
    "job",
    [
        *(
            f"events {name} --source @in"
            for name in EVENT_JOBS
            if name not in ORDER_INDEPENDENT_JOBS
        ),
        "consume users --topic @in --stored @school",
        "consume new-videos --topic @in --stored @school",
    ],
)
def test_order_dependent_jobs_reject_batch_limit(run, job):
    with pytest.raises(ValueError, match="takes no batch limit"):
        run(f"{job} --output @out --checkpoint @progress --batch-limit 1")


def test_users_consumer_requires_stored_option(run):
    with pytest.raises(SystemExit, match="needs --stored"):
        run("consume users --topic @t --output @users --checkpoint @progress")


def test_query_by_name(run, made_up_dir, capsys):
    run(f"query distinct_subjects --data-dir {made_up_dir}")
    assert "Math" in capsys.readouterr().out
