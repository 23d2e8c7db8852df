"""Command-line interface for batch jobs, streaming jobs and reports.

Exceptions propagate, so a failed job prints its traceback and exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.dates import DATE_FORMATS
from chalkline.jobs import order_load, social_ingest
from chalkline.jobs.bootstrap import bootstrap
from chalkline.jobs.warehouse import Warehouse
from chalkline.plans.integrity import CONSTRAINTS
from chalkline.plans.orders import lookups, reports
from chalkline.plans.social.engagement import video_engagement
from chalkline.queries.catalog import all_queries
from chalkline.schemas import FLAT_ORDERS
from chalkline.session import build_session
from chalkline.sources.events import stream_deliveries
from chalkline.sources.inputs import read_tables
from chalkline.sources.jdbc import JdbcTable
from chalkline.sources.order_exports import stream_export_lines
from chalkline.sources.responses import read_responses, unreadable_responses
from chalkline.sources.tables import ParquetTable
from chalkline.sources.topics import open_topic
from chalkline.streaming import (
    event_aggregates,
    event_tables,
    journeys,
    topic_aggregates,
    topic_tables,
)
from chalkline.streaming.archive import EventArchive
from chalkline.streaming.job import StreamJob
from chalkline.streaming.orders import OrderFiles, WarehouseOrders

EVENT_JOBS = {
    "store": event_aggregates.EventStore,
    "archive": EventArchive,
    "unique": event_tables.EventDeduplicator,
    "recently-unique": event_tables.BoundedEventDeduplicator,
    "lateness": event_tables.LatenessMonitor,
    "daily-totals": event_aggregates.DailyTotals,
    "daily-rollup": event_aggregates.DailyRollup,
    "sliding-windows": event_aggregates.SlidingWindowCounts,
    "watermarked-windows": event_aggregates.WatermarkedCounts,
    "visits": journeys.UserSessions,
    "attribution": journeys.PurchaseAttribution,
}

# Consumer name -> (job class, *warehouse tables passed to its constructor).
TOPIC_JOBS = {
    "raw": (topic_tables.RawMessageSink,),
    "scores": (topic_tables.ScoredVideoSink,),
    "realtime-metrics": (topic_tables.RealtimeMetricsSink,),
    "route": (topic_tables.MessageRouter,),
    "latest-metrics": (topic_tables.LatestVideoMetrics,),
    "new-videos": (topic_tables.VideoDeduplicator, "videos"),
    "users": (topic_tables.UserUpdates, "social_users"),
    "windows": (topic_aggregates.EngagementWindows,),
    "creators": (topic_aggregates.CreatorEngagement, "social_users"),
    "trending": (topic_aggregates.TrendingVideos,),
}

REPORTS = (
    "top-courses-by-month",
    "top-courses-in-period",
    "top-packages",
    "video-engagement",
)

_MAX_DISPLAY_ROWS = 200

# Option definitions shared by the subcommands. Options without a default are required.
_OPTIONS = {
    "warehouse": {"help": "folder of the warehouse"},
    "data-dir": {"help": "folder of the input tables, each as <name>.parquet"},
    "stored": {
        "default": None,
        "help": "warehouse, for consumers that start from its tables",
    },
    "database": {
        "default": "chalkline",
        "help": "name of the warehouse in the catalog",
    },
    "csv": {"help": "folder of CSV files"},
    "responses": {"help": "folder of API responses as JSON lines"},
    "verbatim": {
        "default": False,
        "action": "store_true",
        "help": "fields have the API's names",
    },
    "topic": {"help": "kafka://<servers>/<name>, or a folder"},
    "source": {"help": "kafka://<servers>/<name>, or a folder"},
    "output": {"help": "a folder; or a jdbc: URL or 'console', where the job allows"},
    "table": {
        "default": "flat_orders",
        "help": "table name, if the output is a database",
    },
    "checkpoint": {"help": "folder for the stream's progress and state"},
    "starting": {
        "default": "latest",
        "choices": ("earliest", "latest"),
        "help": "at first start",
    },
    "every": {
        "default": None,
        "type": float,
        "help": "keep running, with a batch every N seconds",
    },
    "batch-limit": {
        "default": None,
        "type": int,
        "help": "files, or Kafka messages, per batch",
    },
    "run-time": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "UTC; now by default",
    },
    "date-forms": {
        "default": DATE_FORMATS,
        "nargs": "+",
        "help": "in the order to try them",
    },
    "strict": {
        "default": False,
        "action": "store_true",
        "help": "fail on bad dates or amounts",
    },
    "multiline": {
        "default": False,
        "action": "store_true",
        "help": "cells may span lines",
    },
    "constraints": {
        "default": False,
        "action": "store_true",
        "help": "set faulty rows aside",
    },
    "grace": {
        "default": 5,
        "type": int,
        "help": "minutes to wait for an interval's responses",
    },
    "archive": {"help": "folder of the event archive"},
    "before": {"type": date.fromisoformat, "help": "first date to leave as it is"},
    "file-mb": {"default": 512, "type": int, "help": "size of the merged files"},
    "minutes": {
        "default": 60,
        "type": int,
        "help": "length of the schedule's interval",
    },
    "once": {"default": False, "action": "store_true", "help": "catch up, then exit"},
    "start": {
        "default": date.min,
        "type": date.fromisoformat,
        "help": "first day of the period",
    },
    "end": {
        "default": date.max,
        "type": date.fromisoformat,
        "help": "first day after the period",
    },
    "save": {
        "default": None,
        "help": "new folder for the whole result, in place of a preview",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    options.run(build_session(f"chalkline {options.command}"), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="chalkline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Command, options: str, choices: Sequence[str] = ()
    ) -> None:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        for option in options.split():
            settings = _OPTIONS[option]
            command.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )

    stream_options = "output checkpoint every batch-limit"
    ingest_options = "responses warehouse topic verbatim constraints"
    add_command("bootstrap", _bootstrap, "data-dir warehouse database")
    add_command("load-orders", _load_orders, "csv warehouse run-time date-forms")
    add_command("load-flat", _load_flat, "csv output table strict multiline")
    add_command("summarize-sales", _summarize_sales, "warehouse")
    add_command("watch-orders", _watch_orders, f"csv {stream_options} run-time")
    add_command(
        "stream-orders",
        _stream_orders,
        "csv warehouse checkpoint every batch-limit run-time",
    )
    add_command("set-accounts", _set_accounts, "csv warehouse")
    add_command("ingest", _ingest, f"{ingest_options} run-time")
    add_command(
        "ingest-on-schedule",
        _ingest_on_schedule,
        f"{ingest_options} minutes grace once",
    )
    add_command("update-metrics", _update_metrics, "responses warehouse verbatim")
    add_command(
        "consume",
        _run_consumer,
        f"topic {stream_options} starting stored",
        list(TOPIC_JOBS),
    )
    add_command("events", _events, f"source {stream_options}", list(EVENT_JOBS))
    add_command("audit-events", _audit_events, "output")
    add_command("compact-archive", _compact_archive, "archive before file-mb")
    add_command("report", _run_report, "warehouse start end save", REPORTS)
    add_command("query", _run_query, "data-dir save", list(all_queries()))
    return parser


def _bootstrap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a warehouse and load the existing tables into it."""
    sources = read_tables(spark, options.data_dir, *CONSTRAINTS)
    bootstrap(Warehouse(spark, options.warehouse), sources, options.database).show()


def _load_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load order exports into the lookup tables and the order table."""
    warehouse = Warehouse(spark, options.warehouse)
    order_load.load_orders(
        warehouse, options.csv, _get_run_time(options), options.date_forms
    )


def _load_flat(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load headerless order exports into one flat table."""
    if options.output.startswith("jdbc:"):
        target = JdbcTable(spark, options.output, options.table)
    else:
        target = ParquetTable(spark, options.output, FLAT_ORDERS)
    order_load.load_flat_orders(
        target, options.csv, multiline=options.multiline, strict=options.strict
    )


def _summarize_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the monthly sales summary, which later loads update incrementally."""
    order_load.build_monthly_sales(Warehouse(spark, options.warehouse))


def _watch_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream order exports into a standalone table exactly once and maintain totals."""
    job = OrderFiles(spark, options.output, _get_run_time(options).date())
    _run_stream(
        job, stream_export_lines(spark, options.csv, options.batch_limit), options
    )


def _stream_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream order exports into the warehouse exactly once."""
    job = WarehouseOrders(Warehouse(spark, options.warehouse), _get_run_time(options))
    _run_stream(
        job, stream_export_lines(spark, options.csv, options.batch_limit), options
    )


def _set_accounts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set the accounts to poll, from CSV with the header username,url."""
    accounts_df = spark.read.csv(
        options.csv, "username string, url string", header=True
    )
    social_ingest.set_accounts(Warehouse(spark, options.warehouse), accounts_df)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest landed API responses for the accounts that are due."""
    job = _build_ingest_job(spark, options)
    job.run(_read_responses(job.warehouse, options), _get_run_time(options))
    job.warehouse.ingest_log.read().orderBy("run_ts", ascending=False).show(
        1, truncate=False
    )


def _ingest_on_schedule(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill completed intervals, then ingest each new interval after it ends."""
    job = _build_ingest_job(spark, options)
    interval = timedelta(minutes=options.minutes)
    grace_period = timedelta(minutes=options.grace)
    while True:
        last_run = job.last_run()
        # Look back one extra interval in case the file system's clock lags.
        landed_after = last_run - interval if last_run else None
        responses_df = _read_responses(job.warehouse, options, landed_after)
        job.catch_up(responses_df, datetime.now(UTC) - grace_period, interval)
        if options.once:
            return
        time.sleep(
            (grace_period.total_seconds() - time.time()) % interval.total_seconds()
        )


def _update_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the metrics of all fetched videos into the hourly metrics table."""
    warehouse = Warehouse(spark, options.warehouse)
    responses_df = _read_responses(warehouse, options)
    social_ingest.update_hourly_metrics(warehouse.video_metrics_hourly, responses_df)


def _run_consumer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a consumer of the message topic."""
    job_class, *table_names = TOPIC_JOBS[options.name]
    if table_names and not options.stored:
        raise SystemExit(f"The consumer {options.name} needs --stored.")
    table_dfs = (
        Warehouse(spark, options.stored).tables[name].read() for name in table_names
    )
    output = options.output
    if job_class is topic_tables.RealtimeMetricsSink and output.startswith("jdbc:"):
        output = JdbcTable(spark, output, "video_metrics_realtime")
    topic = open_topic(spark, options.topic)
    stream_df = topic.subscribe(
        options.starting, options.checkpoint, options.batch_limit
    )
    _run_stream(job_class(spark, output, *table_dfs), stream_df, options)


def _events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the site events."""
    job = EVENT_JOBS[options.name](spark, options.output)
    _run_stream(
        job, stream_deliveries(spark, options.source, options.batch_limit), options
    )


def _audit_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile the counts written by `events store` against its full archive."""
    event_aggregates.EventStore(spark, options.output).audit()


def _compact_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the event archive for dates before the cutoff."""
    EventArchive(spark, options.archive).compact(options.before, options.file_mb << 20)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report against the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    orders_df = warehouse.course_orders.read()
    courses_df = warehouse.courses.read()
    subjects_df = warehouse.subjects.read()
    match options.name:
        case "top-courses-by-month":
            report_df = reports.top_courses_by_month(orders_df, courses_df, subjects_df)
        case "top-courses-in-period":
            period = options.start, options.end
            report_df = reports.top_courses_in_period(
                orders_df, courses_df, subjects_df, *period
            )
        case "top-packages":
            bridge_df = warehouse.package_courses.read()
            if bridge_df.isEmpty():
                bridge_df = lookups.package_courses(orders_df)
            counts_df = reports.package_subject_counts(
                orders_df, bridge_df, courses_df, subjects_df
            )
            report_df = reports.top_packages_by_subject(
                counts_df, warehouse.packages.read()
            )
        case _:
            report_df = video_engagement(
                warehouse.videos.read(), warehouse.social_users.read()
            )
    _save_or_show(report_df, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _save_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _get_run_time(options: argparse.Namespace) -> datetime:
    return options.run_time or datetime.now(UTC)


def _build_ingest_job(
    spark: SparkSession, options: argparse.Namespace
) -> social_ingest.SocialIngest:
    warehouse = Warehouse(spark, options.warehouse)
    topic = open_topic(spark, options.topic)
    return social_ingest.SocialIngest(warehouse, topic, options.constraints)


def _read_responses(
    warehouse: Warehouse,
    options: argparse.Namespace,
    landed_after: datetime | None = None,
) -> DataFrame:
    """Read landed API responses, writing malformed lines to the dead-letter table."""
    read_args = warehouse.spark, options.responses, options.verbatim, landed_after
    dead_letters = warehouse.unreadable_responses
    dead_letters.append_missing(
        unreadable_responses(*read_args), dead_letters.schema.names
    )
    return read_responses(*read_args)


def _run_stream(
    job: StreamJob, stream_df: DataFrame, options: argparse.Namespace
) -> None:
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    job.start(stream_df, options.checkpoint, trigger_interval).awaitTermination()


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
