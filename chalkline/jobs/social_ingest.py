"""Incremental ingest of landed API responses into the user and video tables and the topic.

A run writes its rows first, then publishes, and commits its state last. Videos that are stored but
not yet marked as seen are pending publication, so a run that fails at any point is safe to
retry: no video is stored twice, and each is published at least once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    every,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from chalkline.functions.dates import (
    as_utc,
    format_month,
    time_bucket_start,
    utc_literal,
)
from chalkline.jobs.step_log import StepLog
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.constraints import filter_accepted_rows
from chalkline.operators.joins import broadcast_if_small, join_skewed
from chalkline.operators.sets import find_changed_rows, union_all
from chalkline.operators.upsert import merge_history, upsert_records
from chalkline.plans.integrity import to_quarantine_records
from chalkline.plans.social import accounts, growth, ingest, messages, payloads
from chalkline.session import (
    checkpoint_and_count,
    checkpoint_df,
    kept_on_disk,
    run_concurrently,
)
from chalkline.sources.tables import ParquetTable
from chalkline.sources.topics import Topic

SCHEDULE_INTERVAL = timedelta(minutes=60)


@dataclass(frozen=True)
class IngestBatch:
    """The records a run extracted from the API responses, and the subsets it writes.

    `recent_videos` holds videos stored at or after the last logged run, excluding this run's.
    """

    refreshed: DataFrame
    profiles: DataFrame
    unseen_videos: DataFrame
    changed_users: DataFrame
    accepted_videos: DataFrame
    rejected: DataFrame | None
    recent_videos: DataFrame


class SocialIngest:
    """Ingest job for one warehouse. All state between runs is persisted in its tables.

    Each step's duration, row count and error go to `ingest_step_log`. With `enforce_constraints`,
    users and videos that violate a length, unique username or owner constraint are quarantined in
    `rejected_rows` instead of being stored, published or marked as seen.
    """

    def __init__(
        self, warehouse: Warehouse, topic: Topic, enforce_constraints: bool = False
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.topic = topic
        self.enforce_constraints = enforce_constraints
        warehouse.create_missing()

    def run(self, calls: DataFrame, run_ts: datetime) -> IngestBatch:
        """Refresh the due accounts from `calls`, then publish videos and commit the state."""
        if (last_run_ts := self.last_run()) and as_utc(run_ts) < last_run_ts:
            raise ValueError(
                f"The run time {run_ts} lies before the last run, at {last_run_ts}."
            )
        run_ts_col = utc_literal(run_ts)
        is_due = accounts.is_due(run_ts)

        def merge_users(stored_users: DataFrame, profiles: DataFrame) -> DataFrame:
            return upsert_records(
                stored_users, profiles.drop("run_ts"), "id", run_ts_col
            )

        with self._logged(run_ts) as log:
            # Persist the responses: two steps use them, and JSON scans can't skip unused fields.
            with kept_on_disk(payloads.select_calls_with_payload(calls)) as responses:
                batch = self._take_in(
                    log, responses, run_ts_col, is_due, merge_users, last_run_ts
                )
            with log.step("load"):
                self.store(batch)
                self.publish_pending(batch, last_run_ts)
                self._log_runs(
                    self.spark.range(1).select(run_ts_col), batch.refreshed, last_run_ts
                )
                # Must come last: after this write, a retry finds no accounts due.
                self._save_refresh_times(batch.refreshed, is_due)
        return batch

    def catch_up(
        self,
        calls: DataFrame,
        until: datetime | None = None,
        interval: timedelta = SCHEDULE_INTERVAL,
    ) -> None:
        """Process all scheduled runs after the last logged run, up to `until` if given.

        Each interval containing a call is one run, timestamped at the interval's end, with every
        account due. The result matches running them sequentially, but they are computed as one
        batch, so a long backlog takes no more Spark jobs than a single run. Constraints, if
        enforced, are checked once for the whole batch. Calls that predate the last logged run and
        were not seen by any scheduled run are saved to `late_calls`.
        """
        run_ts_col = time_bucket_start("fetched_at", interval) + lit(interval)
        all_due = lit(True)
        if until is not None:
            calls = calls.filter(run_ts_col <= utc_literal(until))
        last_run_ts = self.last_run()
        is_new = _is_at_or_after("fetched_at", last_run_ts)
        new_calls = calls.filter(is_new)

        def merge_users(stored_users: DataFrame, profiles: DataFrame) -> DataFrame:
            return merge_history(
                stored_users, checkpoint_df(profiles), "id", ["run_ts"]
            )

        with self._logged(until) as log:
            batch = self._take_in(
                log, new_calls, run_ts_col, all_due, merge_users, last_run_ts
            )
            with log.step("load"):
                self.store(batch)
                self.publish_pending(batch, last_run_ts)
                run_concurrently(
                    self.spark,
                    lambda: self._save_refresh_times(batch.refreshed, all_due),
                    lambda: self._note_calls(calls, is_new),
                )
                # Must come last: after this write, a retry skips these calls.
                self._log_runs(
                    new_calls.select(run_ts_col).distinct(),
                    batch.refreshed,
                    last_run_ts,
                )

    def last_run(self) -> datetime | None:
        """Return the timestamp of the latest logged run, or None if no run is logged."""
        log = self.warehouse.ingest_log.read()
        return log.agg(F.max("run_ts")).toArrow()[0][0].as_py()

    def store(self, batch: IngestBatch) -> None:
        """Write rejected rows, upsert changed users and append new videos (load phase 1)."""
        if batch.rejected is not None:
            self.warehouse.rejected_rows.append_missing(
                batch.rejected, ["table_name", "row_json"]
            )
        self.warehouse.social_users.upsert(batch.changed_users)
        self.warehouse.videos.append(batch.accepted_videos)

    def publish_pending(self, batch: IngestBatch, last_run_ts: datetime | None) -> None:
        """Publish new videos and any left by a failed run, and mark them as seen (load phase 2)."""
        new_videos = batch.accepted_videos
        pending_videos, pending_ids = self._unmarked(batch.recent_videos, last_run_ts)
        self.topic.publish(
            messages.encode_videos(union_all([new_videos, pending_videos]))
        )
        self.warehouse.seen_videos.append(
            union_all([_to_seen_ids(new_videos), pending_ids])
        )

    @contextmanager
    def _logged(self, run_ts: datetime | None) -> Iterator[StepLog]:
        with StepLog(self.warehouse.ingest_step_log, run_ts, 4) as log, log.span(
            "pipeline"
        ):
            yield log

    def _take_in(
        self,
        log: StepLog,
        calls: DataFrame,
        run_ts: Column,
        is_due: Column,
        merge_users: Callable[[DataFrame, DataFrame], DataFrame],
        last_run_ts: datetime | None,
    ) -> IngestBatch:
        """Run the extract and transform steps eagerly, without writing to any table."""
        with log.step("extract_users") as step:
            due_accounts = accounts.resolve_usernames(
                self.warehouse.accounts.read().filter(is_due)
            )
            due_usernames = due_accounts.select(
                col("resolved_username").alias("username")
            ).distinct()
            fetched = ingest.latest_profiles(calls, run_ts)
            latest_profiles = checkpoint_df(
                join_skewed(fetched, due_usernames, "username")
            )
            handles = ingest.refreshed_handles(latest_profiles)
            observation = Observation()
            refreshed = broadcast_if_small(
                handles.observe(observation, count("*").alias("rows"))
            )
            step.row_count = observation.get["rows"]

        with log.step("extract_videos") as step:
            # A logged run has marked all its videos as seen, so earlier runs' files can be skipped.
            recent = self.warehouse.videos.read().filter(
                _is_at_or_after("collected_at", last_run_ts)
            )
            known_ids = union_all([self.warehouse.seen_videos.read(), recent]).select(
                "id"
            )
            refreshed_calls = ingest.filter_refreshed_calls(calls, refreshed, run_ts)
            unseen = ingest.unseen_videos(refreshed_calls, known_ids, refreshed, run_ts)
            unseen, step.row_count = checkpoint_and_count(unseen)

        with log.step("transform"):
            stored_users = self.warehouse.social_users.read()
            profiles = ingest.conform_users(latest_profiles)
            users, videos, rejected = profiles, unseen, None
            if self.enforce_constraints:
                users, videos, rejected = _validate_profiles_and_videos(
                    latest_profiles, unseen, stored_users
                )
            matched_users = stored_users.join(latest_profiles, "id", "left_semi")
            changed = checkpoint_df(
                find_changed_rows(merge_users(matched_users, users), matched_users)
            )
        return IngestBatch(
            refreshed, profiles, unseen, changed, videos, rejected, recent
        )

    def _unmarked(
        self, videos: DataFrame, last_run_ts: datetime | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored `videos` not marked as seen, and their missing `seen_videos` rows."""
        seen = self.warehouse.seen_videos.read()
        pending_ids = _to_seen_ids(videos).join(
            seen.filter(_is_at_or_after("seen_at", last_run_ts)), "id", "left_anti"
        )
        if last_run_ts:
            # Backfilled ids (null `seen_at`) can be numerous, so read them only if videos remain.
            pending_ids, pending_count = checkpoint_and_count(pending_ids)
            if pending_count:
                pending_ids = pending_ids.join(
                    seen.filter(col("seen_at").isNull()), "id", "left_anti"
                )
        observation = Observation()
        seen_at = col("seen_at")
        min_micros = when(every(seen_at.isNotNull()), unix_micros(F.min(seen_at)))
        pending_ids = broadcast_if_small(
            pending_ids.observe(observation, min_micros.alias("micros"))
        )
        # If every pending video has a timestamp, filter on the earliest to skip older files.
        if (start_micros := observation.get["micros"]) is not None:
            videos = videos.filter(
                col("collected_at") >= timestamp_micros(lit(start_micros))
            )
        return videos.join(pending_ids, "id", "left_semi"), pending_ids

    def _save_refresh_times(self, refreshed: DataFrame, is_due: Column) -> None:
        due_accounts = self.warehouse.accounts.read().filter(is_due)
        changed = find_changed_rows(
            accounts.update_refresh_times(due_accounts, refreshed, "run_ts"),
            due_accounts,
        )
        self.warehouse.accounts.upsert(changed)

    def _log_runs(
        self, runs: DataFrame, refreshed: DataFrame, last_run_ts: datetime | None
    ) -> None:
        """Log runs after `last_run_ts`. Ids seen earlier are counted from Parquet footers alone."""
        seen = self.warehouse.seen_videos.read()
        recent = seen.filter(_is_at_or_after("seen_at", last_run_ts))
        entries = ingest.build_run_log(runs.toDF("run_ts"), refreshed, recent)
        if last_run_ts:
            total = col("seen_total") + (seen.count() - recent.count())
            entries = entries.filter(col("run_ts") > last_run_ts).withColumn(
                "seen_total", total
            )
        self.warehouse.ingest_log.append(entries)

    def _note_calls(self, calls: DataFrame, is_new: Column) -> None:
        """Record new calls in `scheduled_calls` and late-arriving ones in `late_calls`."""
        scheduled = self.warehouse.scheduled_calls
        recorded = scheduled.read()
        keys = scheduled.schema.names
        old_calls = calls.filter(~is_new)
        if earliest_ts := old_calls.agg(F.min("fetched_at")).toArrow()[0][0].as_py():
            late_calls = old_calls.join(
                recorded.filter(_is_at_or_after("fetched_at", earliest_ts)),
                keys,
                "left_anti",
            )
            self.warehouse.late_calls.append_missing(
                late_calls.dropDuplicates(keys), keys
            )
        new_calls = calls.filter(is_new).select(*keys).distinct()
        scheduled.append(new_calls.join(recorded.filter(is_new), keys, "left_anti"))


def set_accounts(warehouse: Warehouse, target_accounts: DataFrame) -> None:
    """Replace the polled accounts with `target_accounts` (`username, url`), keeping refresh times."""
    deduplicated = (
        target_accounts.dropna(subset=["username"])
        .groupBy("username")
        .agg(F.max("url").alias("url"))
    )
    refresh_times = warehouse.accounts.read().drop("url")
    warehouse.accounts.write_version(
        deduplicated.join(refresh_times, "username", "left")
    )


def record_seen_ids(
    table: ParquetTable, df: DataFrame, seen_at: datetime | None = None
) -> None:
    """Append the ids in `df` missing from `table`. Omit `seen_at` if they predate the first run."""
    seen_at_col = (
        lit(None).cast("timestamp") if seen_at is None else utc_literal(seen_at)
    )
    unseen = df.select("id").distinct().join(table.read(), "id", "left_anti")
    table.append(unseen.withColumn("seen_at", seen_at_col))


def update_hourly_metrics(table: ParquetTable, calls: DataFrame) -> None:
    """Merge the counters in `calls` into the hourly metrics table.

    New hours are appended. A month partition is overwritten only if it holds an incoming hour.
    """
    hours = (
        calls.select(date_trunc("hour", "fetched_at"))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    stored = table.read().filter(
        col("month").isin({hour.isoformat()[:7] for hour in hours})
    )
    overlapping = stored.filter(col("hour").isin(hours)).select("month").distinct()
    months = [row.month for row in overlapping.collect()]
    needs_overwrite = format_month("fetched_at").isin(months)
    if months:
        existing = stored.filter(col("month").isin(months)).drop("month")
        table.overwrite_partitions(
            growth.hourly_video_metrics(calls.filter(needs_overwrite), existing)
        )
    table.append(growth.hourly_video_metrics(calls.filter(~needs_overwrite)))


def _is_at_or_after(time_column: str, cutoff: datetime | None) -> Column:
    return lit(True) if cutoff is None else col(time_column) >= utc_literal(cutoff)


def _to_seen_ids(videos: DataFrame) -> DataFrame:
    return videos.select("id", col("collected_at").alias("seen_at"))


def _validate_profiles_and_videos(
    latest_profiles: DataFrame, videos: DataFrame, stored_users: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return accepted profiles, accepted videos, and quarantine records for all rejected rows."""
    users = checkpoint_df(ingest.validate_users(latest_profiles, stored_users))
    owners = union_all(
        [
            stored_users.join(latest_profiles, "id", "left_semi"),
            filter_accepted_rows(users),
        ]
    )
    videos = checkpoint_df(ingest.validate_videos(videos, owners))
    rejected = to_quarantine_records("social_users", users).union(
        to_quarantine_records("videos", videos)
    )
    return filter_accepted_rows(users), filter_accepted_rows(videos), rejected
