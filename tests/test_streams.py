"""Tests for streaming jobs across micro-batch boundaries, restarts and batch replays."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chalkline import schemas
from chalkline.sources.jdbc import JdbcTable
from chalkline.sources.order_exports import stream_export_lines
from chalkline.sources.tables import ParquetTable
from chalkline.sources.topics import FolderTopic
from chalkline.streaming import (
    event_aggregates,
    event_tables,
    journeys,
    topic_aggregates,
    topic_tables,
)
from chalkline.streaming.archive import EventArchive
from chalkline.streaming.job import computed_once
from chalkline.streaming.orders import OrderFiles, WarehouseOrders
from chalkline.streaming.replay import replay, stop_before_commit
from chalkline.streaming.sinks import JdbcSink, KeyedTable, Rollup
from tests.support import (
    at,
    list_parquet_files,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stopping_after,
)

EVENT_FIELDS = ("event_id", "ts", "event_type", "amount")


class StreamHarness:
    """Feed test rows to a streaming job batch by batch, using a file source and a checkpoint."""

    def __init__(self, spark, base_dir, schema):
        self.inbox = ParquetTable(spark, f"{base_dir}/inbox", schema)
        self.checkpoint = f"{base_dir}/checkpoint"
        self.output = f"{base_dir}/output"

    def run(self, job, *batches):
        replay(job, map(self._frame, batches), self.inbox, self.checkpoint)

    def crash(self, job, batch):
        self.inbox.append(self._frame(batch))
        stop_before_commit(job, self.inbox.read_stream(), self.checkpoint)

    def _frame(self, batch):
        # Reverse the rows, since results must not depend on row order within a batch.
        return create_df(self.inbox.spark, reversed(batch), self.inbox.schema).coalesce(
            1
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def event_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, schemas.SITE_EVENTS)


@pytest.fixture
def topic_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)


def make_deliveries(*events):
    """Build deliveries for one user and course, a minute apart, with descending delivery IDs."""
    return [
        {
            "delivery_id": -index,
            "received_at": at("2024-01-05") + timedelta(minutes=index),
            "user_id": 1,
            "course_id": 1,
            **dict(
                zip(EVENT_FIELDS, (event[0], event[1] and at(event[1]), *event[2:]))
            ),
        }
        for index, event in enumerate(events)
    ]


def make_message(message_id, timestamp, message_type="video_data", **data):
    return (
        message_id,
        at(timestamp),
        None,
        json.dumps({"type": message_type, "data": data}),
    )


def with_compaction_interval(job, every):
    job.rollup.partials.compact_every = job.rollup.result.compact_every = every
    return job


def test_event_store_is_idempotent_on_batch_replay(spark, event_feed):
    deliveries = make_deliveries(
        (1, "10:00", "view", Decimal(1)),
        (1, "09:00", "click"),
        (2, None, "view"),
        (3, "10:59", "a/b "),
        (1, "10:00", "view", Decimal(1)),
        (2, "10:00", ""),
        (4, "10:30", "view", Decimal(2)),
        (5, "11:00", None),
    )
    job = event_aggregates.EventStore(spark, event_feed.output)
    event_feed.crash(job, deliveries[:4])
    event_feed.run(job, deliveries[4:])
    job.audit()
    assert collect_sorted_rows(job.read().drop("event_date")) == [
        (at("10:00"), "a/b ", 1, 0),
        (at("10:00"), "view", 2, 3),
        (at("11:00"), None, 1, 0),
    ]
    assert collect_sorted_rows(job.timeless.read().select("event_id")) == [(2,)]
    archived_df = job.archive.read().drop("event_date")
    assert collect_sorted_rows(archived_df) == collect_sorted_rows(
        create_df(spark, deliveries, schemas.SITE_EVENTS)
    )

    job.archive.write_batch(
        create_df(spark, make_deliveries((6, "10:00")), schemas.SITE_EVENTS), 99
    )
    with pytest.raises(RuntimeError, match="holds 6 events"):
        job.audit()


def test_batch_includes_counts_only_for_duplicate_ids(spark, event_feed):
    counts_per_batch = []

    class SpyEventStore(event_aggregates.EventStore):
        def write_batch(self, batch_df, batch_id):
            counts_per_batch.append(
                collect_sorted_rows(batch_df.select("event_id", "sightings").dropna())
            )

    deliveries = make_deliveries(
        *((event_id, "10:00") for event_id in (1, 2, 2, 3, 1, 4))
    )
    event_feed.run(
        SpyEventStore(spark, event_feed.output), deliveries[:4], deliveries[4:]
    )
    assert counts_per_batch == [[(2, 2)], [(1, 2)]]


def test_cached_batch_is_counted_during_materialization(spark):
    batch_df = create_df(spark, [(1,), (None,), (1,)], "n int")
    for count_col, expected in (("*", 3), ("n", 2)):
        with computed_once(batch_df, count_col) as row_count:
            assert row_count == expected and batch_df.is_cached
        assert not batch_df.is_cached


def test_event_store_handles_null_ids_duplicates_and_batches_without_new_events(
    spark, event_feed
):
    deliveries = make_deliveries(
        (None, "10:00"),
        (1, None),
        (2, "10:00"),
        (None, None),
        (1, "10:00"),
        (2, None),
        (3, None),
    )
    deliveries = [{**delivery, "props": "{}"} for delivery in deliveries]
    batches = [deliveries[:3] + deliveries[1:3], deliveries[3:6], [], deliveries[6:]]
    job = event_aggregates.EventStore(spark, event_feed.output)
    event_feed.run(job, *batches)
    job.audit()
    assert collect_sorted_rows(job.read().drop("event_date")) == [
        (at("10:00"), None, 1, 0)
    ]
    null_ts_df = create_df(spark, [deliveries[1], deliveries[6]], schemas.SITE_EVENTS)
    assert collect_sorted_rows(job.timeless.read()) == collect_sorted_rows(null_ts_df)
    assert job.archive.read().count() == 9


def test_rollup_rewrites_only_affected_date_partitions(spark, event_feed):
    deliveries = make_deliveries(
        (1, "2024-01-01"), (2, "2024-01-02"), (2, "2024-01-02"), (3, "2024-01-01")
    )
    job = event_aggregates.DailyRollup(spark, event_feed.output)
    event_feed.run(job, deliveries[:2])
    files_before = list_parquet_files(job.rollup.result.path)
    event_feed.run(job, deliveries[2:])
    changed_files = files_before ^ list_parquet_files(job.rollup.result.path)
    assert {file.parent.name for file in changed_files} == {"event_date=2024-01-01"}
    assert collect_sorted_rows(job.read()) == [
        (date(2024, 1, 1), None, 2, 1, 0),
        (date(2024, 1, 2), None, 1, 1, 0),
    ]


def test_running_query_processes_consecutive_batches(spark, event_feed):
    job = event_aggregates.DailyTotals(spark, event_feed.output)
    job.rollup.partials.compact_every = 3
    stream_df = event_feed.inbox.read_stream()
    query = job.start(
        stream_df, event_feed.checkpoint, every=timedelta(milliseconds=100)
    )
    try:
        for delivery in make_deliveries((1, "10:00"), (1, "10:00"), (2, "10:00")):
            event_feed.inbox.append(create_df(spark, [delivery], schemas.SITE_EVENTS))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [(date(2024, 1, 1), None, 2, 0)]


def test_late_and_null_timestamp_deliveries_are_quarantined(spark, event_feed):
    deliveries = make_deliveries(
        (1, "2024-01-04 23:00"), (1, "2024-01-04 23:00"), (2, None)
    )
    job = event_tables.LatenessMonitor(spark, event_feed.output)
    event_feed.run(job, deliveries)
    assert collect_sorted_rows(job.read()) == [
        (at("2024-01-04 23:00"), 1, 1, 0, 61 * 60 * 10**6)
    ]
    assert collect_sorted_rows(job.late.read().select("delivery_id")) == [(-1,)]
    assert collect_sorted_rows(job.timeless.read().select("delivery_id")) == [(-2,)]


def test_new_checkpoint_cannot_overwrite_existing_output(spark, event_feed, tmp_path):
    job = EventArchive(spark, event_feed.output)
    event_feed.run(job, make_deliveries((1, "10:00")))
    with pytest.raises(ValueError, match="another checkpoint"):
        job.catch_up(event_feed.inbox.read_stream(), f"{tmp_path}/new checkpoint")


def test_late_event_merges_two_sessions_across_midnight(spark, event_feed):
    just_after_timeout = "2024-01-02 01:10:00.000001"
    deliveries = make_deliveries(
        (1, "23:40", "view", Decimal(9)),
        (2, "2024-01-02 00:40", "purchase", Decimal(5)),
        (3, just_after_timeout),
        (4, "2024-01-02 00:10", "purchase"),
    )
    job = with_compaction_interval(
        journeys.UserSessions(spark, event_feed.output), every=2
    )
    event_feed.run(job, deliveries[:3])
    assert job.read().count() == 3
    event_feed.run(job, deliveries[3:])
    assert collect_sorted_rows(job.read()) == [
        (1, at("23:40"), at("2024-01-02 00:40"), 3, 2, 5),
        (1, at(just_after_timeout), at(just_after_timeout), 1, 0, 0),
    ]
    assert job.rollup.partials.read().count() == 3


def test_late_click_updates_attribution_of_next_day_purchases(spark, event_feed):
    deliveries = make_deliveries(
        (1, "2024-01-02 00:30", "purchase"),
        (2, "2024-01-02 00:30:00.000001", "purchase"),
        (3, "23:45", "view"),
        (5, "23:30", "click"),
        (4, "23:30", "click"),
    )
    job = with_compaction_interval(
        journeys.PurchaseAttribution(spark, event_feed.output), every=3
    )
    event_feed.run(job, deliveries[:2], deliveries[2:3], deliveries[3:])
    assert collect_sorted_rows(job.read().select("event_id", "click_event_id")) == [
        (1, 5),
        (2, None),
    ]
    assert job.rollup.partials.read().filter("event_id = 4").isEmpty()


@pytest.mark.parametrize("cut", [2, 4, 6])
def test_watermark_drops_same_events_regardless_of_batch_boundaries(
    spark, event_feed, cut
):
    sent_and_received = [
        ("00:10", "00:11"),
        ("01:10", "01:11"),
        ("00:20", "01:59:59.999999"),
        ("00:30", "02:00"),
        ("09:00", "03:00"),
        ("00:40", "03:30"),
    ]
    deliveries = [(n, n, *map(at, times)) for n, times in enumerate(sent_and_received)]
    job = event_aggregates.WatermarkedCounts(spark, event_feed.output)
    event_feed.run(job, deliveries[:cut], deliveries[cut:])
    closed_windows_df = job.read().select(
        "window_start", "event_count", "dropped_count"
    )
    assert collect_sorted_rows(closed_windows_df) == [
        (at("00:00"), 2, 2),
        (at("01:00"), 1, 0),
    ]


def test_file_older_than_dedup_horizon_loses_no_events(spark, event_feed):
    deliveries = make_deliveries(
        (1, None), (1, None), *((n, None) for n in range(2, 12))
    )
    job = event_tables.BoundedEventDeduplicator(
        spark, event_feed.output, timedelta(minutes=2)
    )
    event_feed.run(job, deliveries[-1:], deliveries[-2:-1], deliveries[:-2])
    assert collect_sorted_rows(job.read().select("event_id")) == [
        (n,) for n in range(1, 12)
    ]


def test_ids_are_evicted_from_state_after_dedup_horizon(spark, event_feed):
    deliveries = make_deliveries(
        (1, None), (1, None), *((n, None) for n in range(2, 12)), (1, None)
    )
    job = event_tables.BoundedEventDeduplicator(
        spark, event_feed.output, timedelta(minutes=2)
    )
    event_feed.run(job, deliveries[:1], deliveries[1:-1], deliveries[-1:])
    assert collect_sorted_rows(
        job.read().filter("event_id = 1").select("delivery_id")
    ) == [(-12,), (0,)]


@pytest.mark.parametrize("compact_every", [1, 50])
def test_user_updates_are_idempotent_on_batch_replay(spark, topic_feed, compact_every):
    initial_ts = at("00:00")
    existing_users_df = create_df(
        spark,
        [(user_id, "ann", *[None] * 4, initial_ts, initial_ts) for user_id in "ab"],
        schemas.SOCIAL_USERS,
    )
    job = topic_tables.UserUpdates(spark, topic_feed.output, existing_users_df)
    job.table.log.compact_every = compact_every
    updates = [
        ("a", "ann"),
        ("b", "bo"),
        ("b", "ann"),
        ("c", "cy"),
        ("b", "ann"),
        ("c", None),
    ]
    messages = [
        make_message(-hour, f"0{hour}:00", "user_data", id=user_id, username=name)
        for hour, (user_id, name) in enumerate(updates, 1)
    ]
    topic_feed.crash(job, messages[:4])
    topic_feed.run(job, messages[4:])
    assert collect_sorted_rows(
        job.read().select("id", "username", "created_at", "updated_at")
    ) == [
        ("a", "ann", initial_ts, initial_ts),
        ("b", "ann", initial_ts, at("03:00")),
        ("c", "cy", at("04:00"), at("04:00")),
    ]


def test_engagement_windows_close_after_allowed_lateness(spark, topic_feed):
    job = topic_aggregates.EngagementWindows(
        spark, topic_feed.output, lateness=timedelta(hours=1)
    )
    messages = [
        make_message(n, "12:00", id="v", collected_at=f"2024-01-01T{time}")
        for n, time in enumerate(["01:00", "09:00", "01:30", "09:30"])
    ]
    job.table.log.compact_every = 3
    topic_feed.run(job, messages[:2], messages[2:])
    assert [row[1:3] for row in collect_sorted_rows(job.read())] == [
        (at("01:00"), 1),
        (at("09:00"), 2),
    ]


def test_latest_offset_skips_backlog_only_on_first_start(spark, topic_feed):
    topic = FolderTopic(spark, topic_feed.inbox.path)
    job = topic_tables.RawMessageSink(spark, topic_feed.output)
    for message in (
        make_message(5, "10:00"),
        make_message(6, "10:00"),
        make_message(1, "11:00"),
    ):
        topic.table.append(create_df(spark, [message], schemas.TOPIC_MESSAGES))
        job.catch_up(
            topic.subscribe("latest", topic_feed.checkpoint), topic_feed.checkpoint
        )
    assert collect_sorted_rows(job.read().select("message_id")) == [(1,), (6,)]


def test_each_order_file_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    checkpoint = f"{tmp_path}/checkpoint"
    input_dir.mkdir()
    job = OrderFiles(spark, f"{tmp_path}/output", date(2024, 2, 1))
    (input_dir / "a.csv").write_text(",\nA,,2023-01-05,1\nB,,2023-01-05,1e9\n")
    stop_before_commit(job, stream_export_lines(spark, str(input_dir)), checkpoint)
    (input_dir / "b.csv").write_text(",\nA,,2023-01-05,1\nC,,soon,5\n")
    job.catch_up(stream_export_lines(spark, str(input_dir)), checkpoint)
    assert collect_sorted_rows(job.read()) == [
        ("2023-01", 2, 2, 2),
        ("2024-02", 1, 5, 1),
    ]
    assert (job.orders.read().count(), job.rejected.read().count()) == (3, 1)


def test_keyed_table_skips_files_older_than_last_compaction(spark, tmp_path):
    schema = schemas.build_struct(key=schemas.LONG, value=schemas.LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    table.seed(create_df(spark, [(9, -1)], schema))
    for batch_id in (0, 1, 2, 2, 3):
        table.write(create_df(spark, [(batch_id % 2, batch_id)], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 3), (9, -1)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }
    assert collect_sorted_rows(table.read(before_batch=3)) == [(0, 2), (1, 1), (9, -1)]


def test_rollup_compacts_only_affected_partitions(spark, tmp_path):
    schema = schemas.build_struct(period=schemas.TEXT)
    rollup = Rollup(
        spark,
        str(tmp_path),
        schema,
        ["period"],
        summarize=lambda batch_df: batch_df.groupBy("period").count(),
        merge=lambda partials_df: partials_df.groupBy("period").agg(
            F.sum("count").alias("count")
        ),
        finish=lambda partials_df: partials_df.groupBy("period").agg(
            F.sum("count").alias("total")
        ),
        compact_every=2,
    )
    for batch_id, periods in [(0, "aab"), (1, "a"), (1, "a"), (2, "ab"), (3, "")]:
        rollup.write(create_df(spark, zip(periods), schema), batch_id)
    assert collect_sorted_rows(rollup.read()) == [("a", 4), ("b", 2)]
    assert collect_sorted_rows(rollup.partials.read()) == [
        ("a", 1),
        ("a", 3),
        ("b", 1),
        ("b", 1),
    ]
    live_batches_df = (
        rollup.partials.live_rows().select("period", "batch_id").distinct()
    )
    assert collect_sorted_rows(live_batches_df) == [
        ("a", 1),
        ("a", 2),
        ("b", 0),
        ("b", 2),
    ]


def test_jdbc_sink_completes_partially_written_batch(spark):
    sink = JdbcSink(
        JdbcTable(spark, "jdbc:derby:memory:sink;create=true", "numbers"), key="id"
    )
    sink.write(spark.range(3), 0)
    sink.write(spark.range(5), 0)
    assert collect_sorted_rows(sink.read()) == [(n,) for n in range(5)]


def test_realtime_metrics_are_written_to_database_exactly_once(spark, topic_feed):
    target = JdbcTable(
        spark, "jdbc:derby:memory:metrics;create=true", "video_metrics_realtime"
    )
    job = topic_tables.RealtimeMetricsSink(spark, target)
    counts = dict.fromkeys(schemas.COUNTER_COLUMNS, 1)
    topic_feed.crash(job, [make_message(1, "10:00", id="v", **counts)])
    topic_feed.run(job, [make_message(2, "11:00", id="v")])
    scores_df = job.read().select("message_id", "id", "engagement_score")
    assert collect_sorted_rows(scores_df) == [(1, "v", 10.0), (2, "v", None)]
    with pytest.raises(ValueError, match="another checkpoint"):
        job.catch_up(topic_feed.inbox.read_stream(), f"{topic_feed.checkpoint} anew")


def test_streamed_exports_are_loaded_into_warehouse_exactly_once(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    checkpoint = f"{tmp_path}/checkpoint"
    input_dir.mkdir()
    job = WarehouseOrders(warehouse, datetime(2024, 2, 1))
    (input_dir / "a.csv").write_text(
        ",\nA,,2023-01-05,1,Math,Exam,Year\nB,,2023-01-05,1e9\n"
    )
    stop_before_commit(job, stream_export_lines(spark, str(input_dir)), checkpoint)
    (input_dir / "b.csv").write_text(",\nA,,2023-01-05,2,Art,Exam,Year\n")
    job.catch_up(stream_export_lines(spark, str(input_dir)), checkpoint)
    assert collect_sorted_rows(
        job.read().select("order_id", "course_id", "amount")
    ) == [(1, 1, 1), (2, 2, 2)]
    assert collect_sorted_rows(warehouse.package_courses.read()) == [(1, 1), (1, 2)]
    assert warehouse.rejected_orders.read().count() == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        job.catch_up(stream_export_lines(spark, str(input_dir)), f"{checkpoint} anew")


def test_event_store_fails_on_event_count_mismatch(spark, event_feed):
    job = event_aggregates.EventStore(spark, event_feed.output)
    job.rollup.finish = lambda partials_df: job.finish(
        partials_df.filter("event_type = 'view'")
    )
    with pytest.raises(StreamingQueryException, match="has 2 new events, but added 1"):
        event_feed.run(
            job, make_deliveries((1, "10:00", "view"), (2, "10:00", "click"))
        )


def test_archive_prunes_partitions_by_type_and_recovers_from_interrupted_compaction(
    spark, tmp_path
):
    archive = EventArchive(spark, str(tmp_path))
    batch = make_deliveries((1, "10:00", "purchase"), (2, "10:00", "a/b"), (None, None))
    for batch_id in range(3):
        archive.write_batch(create_df(spark, batch, schemas.SITE_EVENTS), batch_id)
    for event_type, partition_value in (("purchase", "purchase"), ("a/b", "other")):
        partition_filters = get_physical_plan(archive.read(event_type)).split(
            "PartitionFilters: ["
        )[1]
        assert f"= {partition_value})" in partition_filters.split("]")[0]
        assert archive.read(event_type).count() == 3
    assert archive.dead_letters().count() == 3

    rows_before = collect_sorted_rows(archive.read())
    with stopping_after(archive.log.table):
        archive.compact(date(2024, 1, 2))
    assert (
        collect_sorted_rows(archive.read()) == rows_before
        and len(archive.read().inputFiles()) == 9
    )
    archive.compact(date(2024, 1, 2))
    archive.write_batch(create_df(spark, batch, schemas.SITE_EVENTS), 2)
    assert (
        collect_sorted_rows(archive.read()) == rows_before
        and len(archive.read().inputFiles()) == 5
    )
    files_before = list_parquet_files(tmp_path)
    archive.compact(date(2024, 1, 2))
    assert list_parquet_files(tmp_path) == files_before
    archive.write_batch(create_df(spark, batch, schemas.SITE_EVENTS), 3)
    archive.compact(date(2024, 2, 1))
    assert archive.read().count() == 12 and len(archive.read().inputFiles()) == 3


def make_video_message(message_id, video_id, view_count, user_id="1"):
    collected_at = (at("00:00") + timedelta(seconds=message_id)).isoformat()
    payload = {
        "id": video_id,
        "user_id": user_id,
        "view_count": view_count,
        "collected_at": collected_at,
    }
    return make_message(message_id, "12:00", **payload)


def test_trending_video_loses_rank_when_view_count_drops(spark, topic_feed):
    job = with_compaction_interval(
        topic_aggregates.TrendingVideos(spark, topic_feed.output, n=1), every=3
    )
    view_counts = [
        ("a", 10),
        ("a", 30),
        ("b", 10),
        ("b", 20),
        ("c", 1),
        ("a", 11),
        ("c", 5),
    ]
    messages = [make_video_message(n, *entry) for n, entry in enumerate(view_counts)]
    topic_feed.run(job, messages[:4], messages[4:5])
    assert collect_sorted_rows(job.read()) == [(date(2024, 1, 1), 1, "a", 20, 30)]
    topic_feed.crash(job, messages[5:6])
    topic_feed.run(job, messages[6:])
    assert collect_sorted_rows(job.read()) == [(date(2024, 1, 1), 1, "b", 10, 20)]
    assert job.rollup.partials.read().count() == 4


def test_creator_engagement_compacts_to_one_partial_aggregate_per_video(
    spark, topic_feed
):
    users_df = create_df(spark, [("1", "ann"), ("2", "bo")], schemas.SOCIAL_USERS)
    job = with_compaction_interval(
        topic_aggregates.CreatorEngagement(spark, topic_feed.output, users_df), every=2
    )
    topic_feed.run(
        job,
        [make_video_message(1, "a", 5), make_video_message(2, "b", 5, "2")],
        [make_video_message(3, "a", 6)],
    )
    assert [row[2:5] for row in collect_sorted_rows(job.read())] == [
        ("ann", 2, 1),
        ("bo", 1, 1),
    ]
    assert job.rollup.partials.read().count() == 2


def purchase_by(n):
    return n, n, at("10:00"), at("10:00") + timedelta(seconds=n), n % 300, "purchase", 1


def reading_by(n):
    return make_video_message(n, str(n % 300), n + 1, str(n % 300))


def rename_of(n):
    return make_message(n, "12:00", "user_data", id=str(n % 300), username=f"name {n}")


@pytest.mark.parametrize(
    ("job_type", "make_row", "needs_users"),
    [
        (journeys.UserSessions, purchase_by, False),
        (journeys.PurchaseAttribution, purchase_by, False),
        (topic_aggregates.CreatorEngagement, reading_by, True),
        (topic_aggregates.TrendingVideos, reading_by, False),
        (topic_tables.UserUpdates, rename_of, True),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, tmp_path, job_type, make_row, needs_users
):
    schema = schemas.SITE_EVENTS if make_row is purchase_by else schemas.TOPIC_MESSAGES
    harness = StreamHarness(spark, tmp_path, schema)
    users_df = create_df(
        spark, [(str(n), "name") for n in range(300)], schemas.SOCIAL_USERS
    )
    job = job_type(spark, harness.output, *[users_df] * needs_users)
    harness.run(job, [make_row(n) for n in range(300)])
    files_before = list_parquet_files(harness.output)
    harness.run(job, [make_row(300)])
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(harness.output) - files_before
    )
    assert 1 <= rows_written <= 12 and files_before < list_parquet_files(harness.output)
