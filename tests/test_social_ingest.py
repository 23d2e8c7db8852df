"""Tests for the social ingest job, using small sets of synthetic API responses."""

import json
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from chalkline import schemas
from chalkline.jobs.social_ingest import (
    SocialIngest,
    record_seen_ids,
    set_accounts,
    update_hourly_metrics,
)
from chalkline.plans.social import accounts, payloads
from chalkline.sources.responses import (
    read_responses,
    unreadable_responses,
    write_responses,
)
from chalkline.sources.topics import FolderTopic
from tests.support import (
    at,
    list_parquet_files,
    create_df,
    collect_sorted_rows,
    stopping_after,
)

RUN_TS = at("12:00")


def make_profile_call(call_id, username, fetched_at, user_id, bio=None):
    user_info = {"profile": {"id": user_id, "signature": bio}}
    return call_id, username, "extract_users", at(fetched_at), user_info


def make_video_page_call(call_id, username, fetched_at, *videos):
    page = [
        video and {"id": video[0], "stats": {"play_count": video[1]}}
        for video in videos
    ]
    return call_id, username, "extract_videos", at(fetched_at), None, page


def create_api_responses_df(spark, *calls):
    return create_df(spark, calls, schemas.API_RESPONSES)


class UnreachableTopic:
    def publish(self, messages):
        raise ConnectionError("The broker is down.")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


def test_account_refresh_is_due_after_at_least_one_hour(spark):
    refresh_times = {
        "never": None,
        "hour": at("11:00"),
        "less": at("11:00:00.000001"),
        "future": at("13:00"),
    }
    accounts_df = create_df(
        spark,
        [(name, None, ts) for name, ts in refresh_times.items()],
        schemas.ACCOUNTS,
    )
    assert collect_sorted_rows(
        accounts_df.filter(accounts.is_due(RUN_TS)).select("username")
    ) == [("hour",), ("never",)]


def test_null_entries_count_toward_twenty_video_limit(spark):
    page = [None, (None, 1), *((f"v{n}", None) for n in range(3, 26))]
    rows = collect_sorted_rows(
        payloads.explode_videos(
            create_api_responses_df(
                spark, make_video_page_call(1, "ann", "10:00", *page)
            )
        )
    )
    assert [(row[1], row[4]) for row in rows] == [(n, f"v{n}") for n in range(3, 21)]
    assert rows[0][5:] == ("", at("1970-01-01"), 0, 0, 0, 0)


def test_response_round_trip_distinguishes_null_and_empty_values(spark, tmp_path):
    pages = [
        None,
        [],
        [None],
        [{}],
        [{"stats": {}}],
        [{"description": 'a"\n😀', "create_time": "7"}],
    ]
    fetched_at = at("10:00:00.000001")
    responses_df = create_api_responses_df(
        spark, *((n, "ann", "s", fetched_at, {}, page) for n, page in enumerate(pages))
    )
    write_responses(responses_df, str(tmp_path))
    (tmp_path / "broken.json").write_text(
        'junk\n{"call_id": 0, "username": "ann", "step": "s", '
        '"fetched_at": "2024-01-01T10:00:00Z", "video_page": [{"id": "cut off'
    )
    assert collect_sorted_rows(
        read_responses(spark, str(tmp_path), landed_after=at("2000-01-01"))
    ) == collect_sorted_rows(responses_df)
    assert read_responses(spark, str(tmp_path), landed_after=at("2999-01-01")).isEmpty()
    dead_letters = collect_sorted_rows(
        unreadable_responses(spark, str(tmp_path)).select("line_text")
    )
    assert dead_letters == list(
        zip((tmp_path / "broken.json").read_text().splitlines())
    )


def test_verbatim_read_accepts_raw_api_field_names(spark, tmp_path):
    response = {
        "call_id": 1,
        "username": "ann",
        "fetched_at": "2024-01-01T10:00:00Z",
        "userInfo": {"user": {"id": "u"}, "stats": {"followerCount": 5}},
        "videos": [
            {
                "id": "v",
                "desc": "hi",
                "createTime": 60,
                "stats": {"diggCount": 1, "playCount": 9},
            }
        ],
    }
    (tmp_path / "response.json").write_text(json.dumps(response))
    responses_df = read_responses(spark, str(tmp_path), verbatim=True)
    assert collect_sorted_rows(
        payloads.profiles(responses_df).select("id", "follower_count")
    ) == [("u", 5)]
    assert collect_sorted_rows(payloads.explode_videos(responses_df))[0][4:] == (
        "v",
        "hi",
        at("1970-01-01 00:01"),
        1,
        0,
        9,
        0,
    )


def test_retry_publishes_videos_stored_by_failed_run(spark, warehouse, topic):
    recent_ts = RUN_TS - timedelta(minutes=10)
    account_rows = [
        ("old_name", "/@ann", None),
        ("twin", "/@ann", recent_ts),
        ("bo", None, recent_ts),
        ("cy",),
    ]
    warehouse.accounts.write_version(create_df(spark, account_rows, schemas.ACCOUNTS))
    responses_df = create_api_responses_df(
        spark,
        make_profile_call(1, "ann", "10:00", "u", "old bio"),
        make_profile_call(2, "ann", "10:00", "u"),
        make_video_page_call(4, "ann", "10:00", ("v", 1), ("v", 2)),
        make_video_page_call(3, "ann", "11:00", ("v", 3)),
        make_profile_call(5, "bo", "10:00", "not due"),
        make_video_page_call(6, "bo", "10:00", ("not due", 1)),
        make_profile_call(7, "cy", "10:00", None),
        make_video_page_call(8, "cy", "10:00", ("no profile", 1)),
    )
    with pytest.raises(ConnectionError):
        SocialIngest(warehouse, UnreachableTopic()).run(responses_df, RUN_TS)
    assert (
        warehouse.seen_videos.read().isEmpty() and warehouse.ingest_log.read().isEmpty()
    )

    retry_ts = RUN_TS + timedelta(minutes=5)
    SocialIngest(warehouse, topic).run(responses_df, retry_ts)
    videos_df = warehouse.videos.read().select(
        "id", "user_id", "view_count", "collected_at"
    )
    assert collect_sorted_rows(videos_df) == [("v", "u", 1, RUN_TS)]
    assert collect_sorted_rows(warehouse.social_users.read()) == [
        ("u", "ann", *[None] * 4, RUN_TS, RUN_TS)
    ]
    assert collect_sorted_rows(topic.read().select("msg_key")) == [("v",)]
    refresh_times = {
        "old_name": retry_ts,
        "twin": recent_ts,
        "bo": recent_ts,
        "cy": None,
    }
    assert (
        dict(collect_sorted_rows(warehouse.accounts.read().drop("url")))
        == refresh_times
    )
    with pytest.raises(ValueError, match="before the last run"):
        SocialIngest(warehouse, topic).run(responses_df, RUN_TS)


def test_catch_up_resumes_after_last_logged_run(spark, warehouse, topic):
    set_accounts(
        warehouse, create_df(spark, [("ann", None)], "username string, url string")
    )
    responses_df = create_api_responses_df(
        spark,
        make_profile_call(1, "ann", "08:00", "u", "first"),
        make_video_page_call(2, "ann", "08:59:59.999999", ("a", 1)),
        make_video_page_call(3, "ann", "09:00", ("no profile in this hour", 1)),
        make_profile_call(4, "ann", "10:30", "u", "second"),
        make_video_page_call(5, "ann", "10:10", ("a", 2), ("b", 1)),
        make_profile_call(6, "ann", "13:00", "u", "second"),
        make_profile_call(7, "stranger", "13:00", "s"),
    )
    expected_log = [
        (at("09:00"), 1, 1, 1),
        (at("10:00"), 0, 0, 1),
        (at("11:00"), 1, 1, 2),
        (at("14:00"), 1, 0, 2),
    ]
    SocialIngest(warehouse, topic).catch_up(responses_df, until=at("10:45"))
    assert collect_sorted_rows(warehouse.ingest_log.read()) == expected_log[:2]
    SocialIngest(warehouse, topic).catch_up(responses_df)
    assert collect_sorted_rows(warehouse.ingest_log.read()) == expected_log

    users_df = warehouse.social_users.read().select("bio", "created_at", "updated_at")
    assert collect_sorted_rows(users_df) == [("second", at("09:00"), at("11:00"))]
    assert collect_sorted_rows(warehouse.seen_videos.read()) == [
        ("a", at("09:00")),
        ("b", at("11:00")),
    ]
    assert collect_sorted_rows(topic.read().select("msg_key")) == [("a",), ("b",)]
    set_accounts(
        warehouse,
        create_df(
            spark, [("ann", "/@ann"), ("bo", None)], "username string, url string"
        ),
    )
    assert collect_sorted_rows(warehouse.accounts.read()) == [
        ("ann", "/@ann", at("14:00")),
        ("bo", None, None),
    ]


def test_hourly_metrics_keep_latest_snapshot_across_loads(spark, warehouse):
    table = warehouse.video_metrics_hourly
    first_load = [
        make_video_page_call(1, "ann", "10:50", ("a", 90), ("a", 1), ("b", 5))
    ]
    second_load = [
        make_video_page_call(2, "ann", "10:05", ("a", 100)),
        make_video_page_call(3, "ann", "10:55", ("b", 4)),
    ]
    for calls in (first_load, second_load):
        update_hourly_metrics(table, create_api_responses_df(spark, *calls))
    assert collect_sorted_rows(
        table.read().select("video_id", "hour", "view_count", "month")
    ) == [
        ("a", at("10:00"), 90, "2024-01"),
        ("b", at("10:00"), 4, "2024-01"),
    ]
    files_before = list_parquet_files(table.path)
    update_hourly_metrics(
        table,
        create_api_responses_df(
            spark, make_video_page_call(4, "ann", "11:00", ("a", 95))
        ),
    )
    assert files_before < list_parquet_files(table.path) and table.read().count() == 3


def write_accounts(warehouse, *usernames):
    warehouse.accounts.write_version(
        create_df(warehouse.spark, zip(usernames), schemas.ACCOUNTS)
    )


@pytest.mark.parametrize(
    ("mode", "table"),
    [
        *(
            ("run", name)
            for name in ("social_users", "videos", "ingest_log", "accounts")
        ),
        *(("catch_up", name) for name in ("seen_videos", "accounts")),
    ],
)
def test_retry_after_failure_at_any_write_matches_uninterrupted_run(
    spark, warehouse, topic, mode, table
):
    write_accounts(warehouse, "ann")
    responses_df = create_api_responses_df(
        spark,
        make_profile_call(1, "ann", "11:10", "u"),
        make_video_page_call(2, "ann", "11:10", ("v", 1)),
    )
    run_ingest = getattr(SocialIngest(warehouse, topic), mode)
    with stopping_after(warehouse.tables[table]):
        run_ingest(responses_df, RUN_TS)
    run_ingest(responses_df, RUN_TS)
    assert collect_sorted_rows(warehouse.ingest_log.read()) == [(RUN_TS, 1, 1, 1)]
    assert collect_sorted_rows(warehouse.social_users.read()) == [
        ("u", "ann", *[None] * 4, RUN_TS, RUN_TS)
    ]
    assert collect_sorted_rows(warehouse.accounts.read()) == [("ann", None, RUN_TS)]
    assert collect_sorted_rows(warehouse.seen_videos.read()) == [("v", RUN_TS)]
    assert warehouse.videos.read().count() == topic.read().count() == 1
    failed_steps_df = warehouse.ingest_step_log.read().filter(
        "error_text LIKE 'PlannedStop%'"
    )
    assert collect_sorted_rows(failed_steps_df.select("attempt", "step")) == [
        (1, "load"),
        (1, "pipeline"),
    ]


def test_incremental_runs_skip_backfills_store_late_calls_and_write_only_changes(
    spark, warehouse, topic
):
    write_accounts(warehouse, "ann", "bo")
    initial_calls = [
        make_profile_call(1, "ann", "08:00", "a"),
        make_profile_call(2, "bo", "08:00", "b"),
    ]
    SocialIngest(warehouse, topic).catch_up(
        create_api_responses_df(spark, *initial_calls)
    )
    backfill_df = create_df(
        spark, [{"id": "old", "collected_at": at("09:30")}], schemas.VIDEOS
    )
    warehouse.videos.append(backfill_df)
    record_seen_ids(warehouse.seen_videos, backfill_df)
    files_before = list_parquet_files(warehouse.social_users.path)

    late_call = make_video_page_call(3, "ann", "08:30", ("late", 1))
    new_calls = [
        make_profile_call(4, "ann", "10:00", "a"),
        make_profile_call(5, "bo", "10:00", "b", "new bio"),
    ]
    new_calls += [
        make_video_page_call(6, "ann", "10:00", ("old", 1), ("new", 1)),
        late_call,
        late_call,
    ]
    for _ in range(2):
        SocialIngest(warehouse, topic).catch_up(
            create_api_responses_df(spark, *initial_calls, *new_calls)
        )
    assert collect_sorted_rows(warehouse.ingest_log.read()) == [
        (at("09:00"), 2, 0, 0),
        (at("11:00"), 2, 1, 2),
    ]
    assert collect_sorted_rows(topic.read().select("msg_key")) == [("new",)]
    assert collect_sorted_rows(warehouse.late_calls.read()) == collect_sorted_rows(
        create_api_responses_df(spark, late_call)
    )
    new_files = map(str, list_parquet_files(warehouse.social_users.path) - files_before)
    assert collect_sorted_rows(spark.read.parquet(*new_files).select("id", "bio")) == [
        ("b", "new bio")
    ]


def create_single_video_responses_df(spark, video_id):
    return create_api_responses_df(
        spark,
        make_profile_call(1, "ann", "11:10", "u"),
        make_video_page_call(2, "ann", "11:10", (video_id, 1)),
    )


def test_publish_does_not_scan_new_files_or_backfilled_ids(spark, warehouse, new_plans):
    write_accounts(warehouse, "ann")
    published_dfs = []
    job = SocialIngest(warehouse, SimpleNamespace(publish=published_dfs.append))
    job.run(create_single_video_responses_df(spark, "a"), RUN_TS)
    assert published_dfs[0].inputFiles() == []

    list(new_plans())
    job.run(create_single_video_responses_df(spark, "b"), at("13:00"))
    assert not any("isnull(seen_at" in plan for plan in new_plans())
    assert [collect_sorted_rows(df.select("msg_key")) for df in published_dfs] == [
        [("a",)],
        [("b",)],
    ]


def test_retry_reads_only_videos_collected_since_failed_run(
    spark, warehouse, topic, new_plans
):
    write_accounts(warehouse, "ann")
    with stopping_after(warehouse.videos):
        SocialIngest(warehouse, topic).run(
            create_single_video_responses_df(spark, "a"), RUN_TS
        )
    list(new_plans())
    SocialIngest(warehouse, topic).run(
        create_single_video_responses_df(spark, "b"), at("12:05")
    )
    [publish_plan] = [plan for plan in new_plans() if "msg_value" in plan]
    assert "GreaterThanOrEqual(collected_at" in publish_plan
    assert collect_sorted_rows(topic.read().select("msg_key")) == [("a",), ("b",)]


@pytest.mark.parametrize("time", [None, at("09:00")])
def test_unseen_videos_allow_null_ids_null_timestamps_and_duplicates(
    spark, warehouse, topic, time
):
    stored_rows = [(None, time), ("no time", None), ("twice", None), ("twice", time)]
    videos = [
        {"id": video_id, "collected_at": collected_at}
        for video_id, collected_at in stored_rows
    ]
    warehouse.videos.append(create_df(spark, videos, schemas.VIDEOS))
    SocialIngest(warehouse, topic).run(create_api_responses_df(spark), RUN_TS)
    assert collect_sorted_rows(topic.read().select("msg_key")) == [
        ("no time",),
        ("twice",),
        ("twice",),
    ]
    assert collect_sorted_rows(warehouse.seen_videos.read()) == stored_rows


def test_run_parses_responses_once(spark, warehouse, topic, new_plans, tmp_path):
    write_accounts(warehouse, "ann")
    write_responses(create_single_video_responses_df(spark, "a"), f"{tmp_path}/landed")
    responses_df = read_responses(spark, f"{tmp_path}/landed")
    list(new_plans())
    SocialIngest(warehouse, topic).run(responses_df, RUN_TS)
    json_scan_plans = [plan for plan in new_plans() if "FileScan json" in plan]
    assert json_scan_plans and all(
        "StorageLevel(disk, 1 replicas)" in plan for plan in json_scan_plans
    )
    assert not payloads.select_calls_with_payload(responses_df).storageLevel.useDisk


def test_read_failure_logs_failed_step_and_unpersists_responses(
    spark, warehouse, topic
):
    write_accounts(warehouse, "ann")
    failing_col = raise_error("The store is down.").cast("string")
    responses_df = (
        create_single_video_responses_df(spark, "a")
        .checkpoint()
        .withColumn("username", failing_col)
    )
    with pytest.raises(Exception, match="The store is down"):
        SocialIngest(warehouse, topic).run(responses_df, RUN_TS)
    failed_steps_df = warehouse.ingest_step_log.read().dropna(subset=["error_text"])
    assert collect_sorted_rows(failed_steps_df.select("step")) == [
        ("extract_users",),
        ("pipeline",),
    ]
    assert not payloads.select_calls_with_payload(responses_df).storageLevel.useDisk


def test_run_handles_duplicate_empty_oversized_and_malformed_responses(
    spark, warehouse, topic, tmp_path
):
    write_accounts(warehouse, "ann", "bo")
    # The malformed page and counter are synthetic test data.
    responses = [
        (
            "ann",
            {
                "video_page": ["junk", {"id": "lost"}],
                "user_info": {"profile": {"id": "u"}},
            },
        ),
        (
            "ann",
            {"video_page": [None, {}, *({"id": f"v{n:02}"} for n in range(3, 26))]},
        ),
        ("ann", {"video_page": [{"id": "w", "stats": {"play_count": "many"}}]}),
        ("ann", {"video_page": []}),
        ("ann", {}),
        ("bo", {"user_info": {"profile": {}}, "video_page": [{"id": "no profile"}]}),
        (None, {"user_info": {"profile": {"id": "no handle"}}}),
    ]
    lines = [
        json.dumps(
            {
                "call_id": n,
                "username": name,
                "fetched_at": "2024-01-01T10:00:00Z",
                **payload,
            }
        )
        for n, (name, payload) in enumerate(responses)
    ]
    (tmp_path / "landed.json").write_text("\n".join(lines * 2))
    SocialIngest(warehouse, topic).run(
        read_responses(spark, f"{tmp_path}/landed.json"), RUN_TS
    )
    expected_ids = [*(f"v{n:02}" for n in range(3, 21)), "w"]
    videos_df = warehouse.videos.read().select("id", "user_id", "caption", "view_count")
    assert collect_sorted_rows(videos_df) == [
        (video_id, "u", "", 0) for video_id in expected_ids
    ]
    assert collect_sorted_rows(warehouse.ingest_log.read()) == [(RUN_TS, 1, 19, 19)]


def test_constraints_reject_invalid_users_and_videos(spark, warehouse, topic):
    write_accounts(warehouse, "ann", "anna", "bo")
    warehouse.social_users.write_version(
        create_df(spark, [("a", "ann")], schemas.SOCIAL_USERS)
    )
    responses_df = create_api_responses_df(
        spark,
        make_profile_call(1, "anna", "10:00", "a"),
        make_profile_call(2, "ann", "10:00", "takes the old name"),
        make_profile_call(3, "bo", "10:00", "x" * 256),
        make_profile_call(4, "bo", "10:00", "b"),
        make_video_page_call(5, "ann", "10:00", ("orphan", 1)),
        make_video_page_call(6, "bo", "10:00", ("sound", 1), ("v" * 256, 1)),
    )
    SocialIngest(warehouse, topic, enforce_constraints=True).run(responses_df, RUN_TS)
    assert collect_sorted_rows(warehouse.rejected_rows.read().drop("row_json")) == [
        ("social_users", "takes the old name", ["username_taken"]),
        ("social_users", "x" * 256, ["id_too_long", "username_taken"]),
        ("videos", "orphan", ["unknown_owner"]),
        ("videos", "v" * 256, ["id_too_long"]),
    ]
    users_df = warehouse.social_users.read().select("id", "username")
    assert collect_sorted_rows(users_df) == [("a", "anna"), ("b", "bo")]
    assert collect_sorted_rows(warehouse.seen_videos.read()) == [("sound", RUN_TS)]
    assert collect_sorted_rows(topic.read().select("msg_key")) == [("sound",)]
