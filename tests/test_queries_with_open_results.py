"""Check approximate or non-deterministic queries against exact results and error bounds."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from chalkline.plans.events import audience
from chalkline.queries import (
    event_reports,
    event_streams,
    ingest,
    order_loads,
    predictions,
    social_reports,
    topic,
)
from chalkline.queries.plain_sql import load_sql
from chalkline.sources.inputs import read_table
from tests.support import collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("data_dir", [None, "made-up"], indirect=True)


@pytest.fixture
def exact(data_dir):
    return lambda sql: collect_sorted_rows(run_sql(sql, data_dir))


def assert_quantiles(estimates, values, probabilities):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - 0.005) * len(values)), 1)
        max_rank = min(math.ceil((probability + 0.005) * len(values)), len(values))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_active_user_estimates_are_within_five_percent(spark, data_dir, exact):
    users_by_day = dict(
        exact(
            "SELECT ts::DATE, list(DISTINCT user_id) FROM site_events "
            "WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        )
    )
    result = collect_sorted_rows(event_reports.approx_active_users(spark, data_dir))
    assert [day for day, _, _ in result] == sorted(users_by_day)
    for day, daily_estimate, weekly_estimate in result:
        weekly_users = {
            user
            for offset in range(7)
            for user in users_by_day.get(day - timedelta(offset), [])
        }
        assert daily_estimate == pytest.approx(len(users_by_day[day]), rel=0.05, abs=2)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_daily_sketches_estimate_users_in_arbitrary_period(spark, data_dir, exact):
    sketches = audience.build_daily_user_sketches(
        read_table(spark, data_dir, "site_events")
    )
    [(estimate,)] = collect_sorted_rows(
        audience.estimate_users_in_period(
            sketches, date(2024, 1, 12), date(2024, 1, 15)
        )
    )
    [(user_count,)] = exact(
        "SELECT count(DISTINCT user_id) FROM site_events "
        "WHERE ts >= '2024-01-12' AND ts < '2024-01-15'"
    )
    assert estimate == pytest.approx(user_count, rel=0.05, abs=2)


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir, exact):
    groups = exact(
        f"SELECT step, fetched_at::DATE, list(duration_s) FROM ({load_sql('_calls')}) "
        "WHERE error_text IS NULL AND isfinite(duration_s) GROUP BY 1, 2"
    )
    result = collect_sorted_rows(social_reports.approx_step_latency(spark, data_dir))
    for row, (step, day, durations) in zip(result, groups, strict=True):
        assert row[:3] == (step, day, len(durations))
        assert_quantiles(row[3:], durations, [0.5, 0.95, 0.99])


def test_engagement_quantiles_are_within_rank_error_bound(spark, data_dir, exact):
    groups = exact(
        "SELECT strftime(create_time, '%Y-%m'), list(score) "
        f"FROM (SELECT *, {load_sql('_score')} AS score FROM videos) "
        "WHERE create_time IS NOT NULL AND view_count > 0 AND score IS NOT NULL GROUP BY 1"
    )
    result = collect_sorted_rows(
        social_reports.approx_engagement_quantiles(spark, data_dir)
    )
    for row, (month, scores) in zip(result, groups, strict=True):
        assert row[:2] == (month, len(scores))
        assert_quantiles(row[2:], scores, [0.5, 0.9, 0.99])


@pytest.mark.parametrize("column", ["user_id", "course_id"])
def test_hot_keys_include_all_frequent_and_no_rare_values(
    spark, data_dir, exact, column
):
    counts = dict(
        exact(
            f"SELECT {column}, count(*) FROM site_events WHERE {column} IS NOT NULL GROUP BY 1"
        )
    )
    total = sum(counts.values())
    result = collect_sorted_rows(event_reports.approx_hot_keys(spark, data_dir))
    estimates = {value: estimate for name, value, estimate in result if name == column}
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * total
        assert abs(estimate - counts[value]) <= 0.005 * total


def test_seen_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, exact
):
    is_seen = dict(
        exact(
            "SELECT DISTINCT id, id IN (SELECT id FROM videos) "
            f"FROM ({load_sql('flatten_video_payload')})"
        )
    )
    result = collect_sorted_rows(ingest.approx_seen_filter(spark, data_dir))
    assert [video_id for video_id, _ in result] == sorted(is_seen)
    assert all(maybe_seen for video_id, maybe_seen in result if is_seen[video_id])
    unseen_id_flags = [
        maybe_seen for video_id, maybe_seen in result if not is_seen[video_id]
    ]
    assert sum(unseen_id_flags) <= 0.02 * len(unseen_id_flags) + 3


def test_published_messages_preserve_all_column_values(spark, data_dir):
    published = topic.publish_messages(spark, data_dir).toArrow().to_pylist()
    messages_by_key = {
        (message["msg_type"], message["msg_key"]): message for message in published
    }
    assert len(messages_by_key) == len(published)
    message_specs = [
        ("user_data", "social_users", "username", "bio", "updated_at"),
        ("video_data", "videos", "id", "caption", "collected_at"),
    ]
    for msg_type, table, key_col, text_col, time_col in message_specs:
        for row in run_sql(f"FROM {table}", data_dir).to_pylist():
            message = messages_by_key.pop((msg_type, row[key_col]))
            payload = json.loads(message["msg_value"])
            for name, value in row.items():
                if isinstance(value, datetime):
                    payload["data"][name] = datetime.fromisoformat(
                        payload["data"][name]
                    )
            assert payload == {"type": msg_type, "data": row}
            decoded = message["data_id"], message["data_text"], message["data_time"]
            assert decoded == (row["id"], row[text_col], row[time_col])
    assert not messages_by_key


def test_dedup_drops_all_redeliveries_within_horizon(spark, data_dir, exact):
    deduplicated = collect_sorted_rows(
        event_streams.stream_dedup_within_horizon(spark, data_dir)
    )
    assert len(set(deduplicated)) == len(deduplicated)
    assert set(deduplicated) <= set(
        exact("SELECT delivery_id, event_id, received_at FROM site_events")
    )
    event_counts = Counter(event_id for _, event_id, _ in deduplicated)
    for event_id, within_horizon in exact(
        "SELECT event_id, max(received_at) < min(received_at) + INTERVAL 1 HOUR "
        "FROM site_events GROUP BY 1"
    ):
        assert (
            event_counts[event_id] == 1
            if within_horizon
            else event_counts[event_id] >= 1
        )


def test_watermarked_windows_account_for_every_delivery(spark, data_dir, exact):
    result = collect_sorted_rows(
        event_streams.stream_watermarked_windows(spark, data_dir)
    )
    all_windows = exact(
        "SELECT date_trunc('hour', least(ts, received_at)), event_type, count(*) "
        "FROM site_events WHERE ts IS NOT NULL GROUP BY 1, 2"
    )
    closed_windows = [
        window
        for window in all_windows
        if window[0] + timedelta(hours=2) <= all_windows[-1][0]
    ]
    assert [
        (start, event_type, count + dropped)
        for start, event_type, count, _, dropped in result
    ] == closed_windows
    [(late_count,)] = exact(
        "SELECT count(*) FROM site_events WHERE received_at > ts + INTERVAL 1 HOUR"
    )
    assert 0 < sum(row[4] for row in result) <= late_count


def test_load_logs_every_step(spark, data_dir, exact):
    log = (
        order_loads.load_throughput_metrics(spark, data_dir)
        .orderBy("progress")
        .collect()
    )
    [(loaded, rejected)] = exact(
        "SELECT sum(loaded_rows)::BIGINT, sum(rejected_rows)::BIGINT "
        f"FROM ({load_sql('orders_load_summary')})"
    )
    assert [(step.step, step.progress, step.row_count) for step in log] == [
        ("read", 0.25, loaded + rejected),
        ("quarantine", 0.5, rejected),
        ("lookups", 0.75, loaded + rejected),
        ("orders", 1.0, loaded),
    ]
    for step in log:
        assert step.rows_per_second == pytest.approx(step.row_count / step.duration_s)


def test_ingest_logs_steps_for_both_attempts(spark, data_dir, exact):
    log = {
        row[:2]: row[3:]
        for row in collect_sorted_rows(ingest.social_ingest_step_log(spark, data_dir))
    }
    [(_, user_count, video_count, _)] = exact(load_sql("run_summary"))
    row_counts = {"extract_users": user_count, "extract_videos": video_count}
    assert {key: entry[:2] for key, entry in log.items()} == {
        (attempt, step): (
            attempt == 1 and step in ("load", "pipeline"),
            row_counts.get(step),
        )
        for attempt in (1, 2)
        for step in (*row_counts, "transform", "load", "pipeline")
    }
    for (attempt, _), (failed, _, duration_s, error_text) in log.items():
        assert (
            failed == bool(error_text)
            and 0 <= duration_s <= log[attempt, "pipeline"][2]
        )


def test_compaction_preserves_deliveries_and_reduces_file_count(spark, data_dir, exact):
    result = collect_sorted_rows(event_streams.compact_event_archive(spark, data_dir))
    assert [group[:5] for group in result] == exact(
        "SELECT event_date, event_type, count(*), count(DISTINCT event_id), "
        "count(*) FILTER (greatest(event_date, received_at) < '2024-01-26') "
        f"FROM ({load_sql('stream_archive_events')}) GROUP BY 1, 2"
    )
    assert all(
        files_after == (1 if compacted else files_before)
        for *_, compacted, files_before, files_after in result
    )
    assert any(files_after < files_before for *_, files_before, files_after in result)


def test_forecast_outperforms_yearly_average_baseline(spark, data_dir, exact):
    result = collect_sorted_rows(predictions.course_sales_forecast(spark, data_dir))
    assert [
        (course_id, actual, baseline) for course_id, _, actual, baseline in result
    ] == exact(
        "SELECT course_id, count(*) FILTER (strftime(order_date, '%Y-%m') = '2024-01'), "
        "count(*) FILTER (year(order_date) = 2023) / 12 "
        "FROM courses LEFT JOIN course_orders USING (course_id) GROUP BY 1"
    )
    _, predicted, actual, baseline = np.array(result).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if actual.sum() >= 500:
        max_error_ratio = 0.7 if actual.sum() >= 5000 else 0.95
        assert (
            abs(predicted - actual).sum()
            <= max_error_ratio * abs(baseline - actual).sum()
        )


def test_views_model_outperforms_training_mean_baseline(spark, data_dir, exact):
    result = collect_sorted_rows(predictions.video_views_model(spark, data_dir))
    viewed_videos_sql = "FROM videos WHERE view_count > 0 AND create_time"
    holdout = exact(f"SELECT id, ln(view_count) {viewed_videos_sql} >= '2023-10-01'")
    [(training_mean,)] = exact(
        f"SELECT avg(ln(view_count)) {viewed_videos_sql} < '2023-10-01'"
    )
    assert {video_id: actual for video_id, actual, _ in result} == pytest.approx(
        dict(holdout)
    )
    actual, predicted = np.array([row[1:] for row in result]).T
    assert len(actual) == len(holdout) and np.isfinite(predicted).all()
    if len(actual) >= 200:
        assert np.linalg.norm(predicted - actual) <= 0.85 * np.linalg.norm(
            training_mean - actual
        )


def test_propensity_ranks_buyers_above_non_buyers(spark, data_dir, exact):
    result = collect_sorted_rows(predictions.purchase_propensity(spark, data_dir))
    assert [row[:3] for row in result] == exact(
        "SELECT user_id, count(*) FILTER (ts < '2024-01-25') AS prior, count(*) FILTER "
        "(event_type = 'purchase' AND ts >= '2024-01-25' AND ts < '2024-02-01') > 0 "
        f"FROM ({load_sql('_events')}) WHERE user_id IS NOT NULL GROUP BY 1 HAVING prior > 0"
    )
    assert all(0 <= row[3] <= 1 for row in result)
    buyer_scores = np.array([score for _, _, purchased, score in result if purchased])
    non_buyer_scores = np.array(
        [score for _, _, purchased, score in result if not purchased]
    )
    minority_class_size = min(len(buyer_scores), len(non_buyer_scores))
    if minority_class_size >= 50:
        area_under_roc = (
            np.sign(buyer_scores[:, None] - non_buyer_scores).mean() + 1
        ) / 2
        assert area_under_roc >= (0.66 if minority_class_size >= 500 else 0.55)
