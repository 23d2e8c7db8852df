"""Tests for encoding and decoding topic messages. The corrupt messages are synthetic."""

import json
import random

from chalkline.plans.social import messages
from chalkline.schemas import TOPIC_MESSAGES, VIDEOS
from chalkline.sources.batching import has_batch_limit, load_stream
from chalkline.sources.events import deliveries_from_messages
from chalkline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows


def create_topic_df(spark, values):
    return create_df(
        spark,
        [(n, at("00:00"), None, text) for n, text in enumerate(values)],
        TOPIC_MESSAGES,
    )


def collect_routes(spark, values):
    return dict(
        collect_sorted_rows(
            messages.route_messages(create_topic_df(spark, values)).select(
                "msg_value", "route"
            )
        )
    )


def parse_field(spark, field, json_texts):
    """Map each JSON text to its parsed `field` value, asserting adjacent fields are unaffected."""
    values = [
        f'{{"data": {{"user_id": "u", "{field}": {text}, "share_count": 1}}, "type": "video_data"}}'
        for text in json_texts
    ]
    decoded = messages.video_messages(create_topic_df(spark, values))
    result = collect_sorted_rows(
        decoded.select("message_id", "user_id", "share_count", field)
    )
    assert [row[1:3] for row in result] == [("u", 1)] * len(values)
    return {text: row[3] for text, row in zip(json_texts, result)}


def reference_route(text):
    try:
        document = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    return (
        document["type"]
        if document.get("type") in ("video_data", "user_data")
        else "other"
    )


def test_routes_messages_by_type_and_validity(spark):
    video = '{"type": "video_data"}'
    unknown_types = [
        "{}",
        '{"type": null}',
        '{"type": "Video_data"}',
        '{"TYPE": "video_data"}',
    ]
    malformed = [
        None,
        "",
        "42",
        "null",
        '"x"',
        f"[{video}]",
        video[:-1],
        video.replace('"', "'"),
    ]
    trailing_data = [
        f"{video} x",
        f"{video}}}",
        f"{video},{video}",
        f"{video}]",
        f'{video},"a":1',
    ]
    trailing_data += [
        f'{video}],"x":[1',
        f'{video}],"closed":true}} junk',
        f'1],"values":[{video}',
    ]
    expected = {
        f" {video}\n": "video_data",
        '{"data": [1], "type": "user_data"}': "user_data",
        **dict.fromkeys(
            [*unknown_types, f'{{"data": {video}}}', '{"type": ["video_data"]}'],
            "other",
        ),
        **dict.fromkeys(
            [*malformed, *trailing_data, '{"type": "video_data", "a": NaN}'],
            "malformed",
        ),
    }
    assert collect_routes(spark, expected) == expected


def test_corrupt_message_routing_matches_strict_json_parser(spark):
    data = {
        "id": "v",
        "caption": 'a\n"é',
        "like_count": 10,
        "create_time": 5,
        "x": [{"y": None}],
    }
    rng, values = random.Random(1), set()
    for document in (
        {"type": "video_data", "data": data},
        {"data": data, "type": "user_data"},
    ):
        for _ in range(10_000):
            text = json.dumps(document)
            for _ in range(rng.randint(1, 2)):
                index = rng.randrange(len(text))
                replacement = rng.choice(["", *'{}[]",:\\0x\n'])
                text = (
                    text[:index]
                    + replacement
                    + text[index + rng.choice([0, 0, 1, 1, 7]) :]
                )
            values.add(text)
    routes = collect_routes(spark, values)
    assert {
        text: routes[text] for text in values if routes[text] != reference_route(text)
    } == {}


def test_counts_must_be_json_integers(spark):
    invalid_counts = [
        '"7"',
        "7.0",
        "7e1",
        "true",
        "null",
        "[7]",
        '{"n": {"m": 7}}',
        str(2**63),
        '""',
    ]
    expected = {"-7": -7, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(invalid_counts)}
    assert parse_field(spark, "like_count", expected) == expected


def test_string_fields_keep_non_string_values_as_json_text(spark):
    expected = {
        '""': "",
        '"\\u044f"': "я",
        "7" * 25: "7" * 25,
        "true": "true",
        "[1]": "[1]",
        "null": None,
    }
    assert parse_field(spark, "id", expected) == expected


def test_string_fields_preserve_number_formatting(spark):
    numbers = ["1.50", "1e3", "-1E+400", "12345678901234567890.5", "-0", "0"]
    expected = {number: number for number in numbers} | {'"2.50"': "2.50"}
    assert parse_field(spark, "id", expected) == expected
    long_message = json.dumps(
        {"type": "video_data", "a": '"-1\\' * 50_000, "data": {"id": 0}}
    )
    decoded = messages.video_messages(
        create_topic_df(spark, [long_message.replace(": 0", ": 1.50")])
    )
    assert collect_sorted_rows(decoded.select("id")) == [("1.50",)]


def test_timestamps_must_be_iso_strings_or_epoch_seconds(spark):
    invalid_timestamps = [
        '"1704103200"',
        "1704103200.0",
        "9" * 18,
        "9" * 30,
        '"soon"',
        "true",
        "{}",
        "null",
    ]
    expected = {
        '"2024-01-01T10:00:00.000001"': at("10:00:00.000001"),
        '"2024-01-01T13:00:00+03:00"': at("10:00"),
        "1704103200": at("10:00"),
        "-1": at("1969-12-31 23:59:59"),
        **dict.fromkeys(invalid_timestamps),
    }
    assert parse_field(spark, "create_time", expected) == expected


def test_videos_round_trip_through_topic_and_are_parsed_once(spark, tmp_path):
    videos = [
        (
            "a",
            None,
            'x"\\\n😀',
            at("10:00:00.000001"),
            2**63 - 1,
            -1,
            0,
            None,
            at("1900-01-01"),
        ),
        ("b", "", "", *[None] * 6),
    ]
    topic = FolderTopic(spark, str(tmp_path))
    for video in videos:
        topic.publish(messages.encode_videos(create_df(spark, [video], VIDEOS)))
    decoded = messages.video_messages(topic.read())
    assert collect_sorted_rows(decoded.select(*VIDEOS.names)) == videos
    assert [
        key for _, key in collect_sorted_rows(decoded.select("message_id", "msg_key"))
    ] == ["a", "b"]
    assert get_physical_plan(decoded).count("StructField(caption") == 1


def test_messages_map_to_and_from_kafka_records(spark):
    encoded = to_kafka_records(
        create_df(spark, [("я", "{}"), (None, "")], "msg_key string, msg_value string")
    )
    assert collect_sorted_rows(encoded) == [(None, b""), ("я".encode(), b"{}")]
    records = [
        (0, 5, at("10:00"), "я".encode(), b"{}"),
        (1, 5, at("11:00"), None, None),
    ]
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    assert collect_sorted_rows(
        from_kafka_records(create_df(spark, records, schema))
    ) == [
        (5, at("10:00"), "я", "{}"),
        (2**48 + 5, at("11:00"), None, None),
    ]


def test_open_topic_resolves_kafka_urls_and_paths(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/videos")
    assert isinstance(topic, KafkaTopic) and topic.name == "videos"
    assert topic.options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092"
    }
    assert isinstance(open_topic(spark, "/topics/videos"), FolderTopic)


def test_parses_event_messages_into_deliveries(spark):
    values = [
        "{broken",
        '{"event_id": 9, "ts": "2024-01-01T10:00:00Z", "props": {"k": 1}}',
    ]
    deliveries = deliveries_from_messages(create_topic_df(spark, values))
    assert collect_sorted_rows(deliveries) == [
        (0, None, None, at("00:00"), None, None, None, None, "{broken"),
        (1, 9, at("10:00"), at("00:00"), None, None, None, None, '{"k":1}'),
    ]


def test_batch_limit_propagates_from_kafka_records_to_messages_and_deliveries(
    spark, tmp_path
):
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    for limit in (None, 5):
        reader = (
            spark.readStream.format("parquet")
            .schema(schema)
            .option("path", str(tmp_path))
        )
        stream = from_kafka_records(load_stream(reader, limit))
        assert (
            has_batch_limit(stream)
            == has_batch_limit(deliveries_from_messages(stream))
            == bool(limit)
        )
