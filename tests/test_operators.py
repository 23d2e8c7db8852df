"""Compare generic operators with brute-force results on random rows with ties, nulls and skew."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from chalkline.operators.asof import join_asof
from chalkline.operators.components import group_by_shared_values
from chalkline.operators.constraints import (
    filter_accepted_rows,
    rejected_rows,
    with_rejection_reasons,
)
from chalkline.operators.numbering import number_rows, with_running_total
from chalkline.operators.sessions import merge_session_spans, build_bucket_spans
from chalkline.operators.sketches import (
    build_bloom_filter,
    find_frequent_values,
    probe_bloom_filter,
)
from chalkline.operators.throttle import throttle
from chalkline.operators.upsert import merge_history, build_new_lookup_entries
from tests.support import at, create_df, sort_rows, collect_sorted_rows, settings

HOUR = timedelta(hours=1)
TIMESTAMPED_SCHEMA = "id bigint, key string, ts timestamp"


def make_timestamped_rows(seed, count, keys=("hot", "hot", "hot", "a", "b"), slots=200):
    """Generate rows on a ten-minute grid with one microsecond of jitter to exercise boundaries."""
    rng = random.Random(seed)
    start = at("1969-12-31 12:00")
    return [
        (
            row_id,
            rng.choice(keys),
            start
            + timedelta(
                minutes=10 * rng.randrange(slots), microseconds=rng.randint(-1, 1)
            ),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_contiguous_regardless_of_partitioning(spark, partitions):
    values = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    unsorted = create_df(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(partitions)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(unsorted, "id", ["value"], start=2**40)
    assert (numbered.rdd.getNumPartitions() > 1) == (partitions > 1)
    assert collect_sorted_rows(numbered) == [
        (value, 2**40 + index) for index, value in enumerate(sorted(values))
    ]


def test_running_total_accumulates_across_partitions(spark):
    numbers = spark.range(1, 20_000).select(nullif("id", lit(1)).alias("place"), "id")
    totals = with_running_total(numbers.repartition(5), "id", "place", "total")
    assert collect_sorted_rows(totals.drop("place")) == [
        (n, n * (n + 1) // 2) for n in range(1, 20_000)
    ]


def test_new_lookup_entries_get_ids_in_name_order(spark):
    lookup = create_df(spark, [(7, "Math"), (2, "Art")], "id bigint, name string")
    names = create_df(spark, [("math",), ("Math",), ("Biology",)], "name string")
    assert collect_sorted_rows(build_new_lookup_entries(lookup, names, "id", 8)) == [
        (8, "Biology"),
        (9, "math"),
    ]
    assert (
        collect_sorted_rows(
            build_new_lookup_entries(lookup, lookup.select("name"), "id", 8)
        )
        == []
    )


def test_every_row_is_accepted_or_rejected(spark):
    numbers = create_df(spark, [(None,), (1,), (2,), (-2,)], "n int")
    validated = with_rejection_reasons(
        numbers, {"negative": col("n") < 0, "even": col("n") % 2 == 0}
    )
    assert collect_sorted_rows(filter_accepted_rows(validated)) == [(None,), (1,)]
    assert collect_sorted_rows(rejected_rows(validated)) == [
        (-2, ["negative", "even"]),
        (2, ["even"]),
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, forward):
    left_rows = make_timestamped_rows(1, 300, ["hot", "hot", "a", "alone", None])
    right_rows = make_timestamped_rows(2, 300, ["hot", "hot", "a", "b", None])

    def find_match_id(key, ts):
        candidates = [
            (right_ts, right_id)
            for right_id, right_key, right_ts in right_rows
            if key
            and right_key == key
            and (right_ts >= ts if forward else right_ts <= ts)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    joined = join_asof(
        create_df(spark, left_rows, TIMESTAMPED_SCHEMA),
        create_df(spark, right_rows, TIMESTAMPED_SCHEMA),
        ["key"],
        "ts",
        forward=forward,
    )
    expected = [(row_id, find_match_id(key, ts)) for row_id, key, ts in left_rows]
    assert (
        collect_sorted_rows(joined.select("id", col("match.id").alias("match")))
        == expected
    )


def test_throttle_matches_sequential_reference(spark):
    attempts = [*make_timestamped_rows(3, 500), (500, "once", at("10:00"))]
    expected, last_accepted = [], {}
    for row_id, key, ts in sorted(attempts, key=lambda row: (row[2], row[0])):
        accepted = key not in last_accepted or ts >= last_accepted[key] + HOUR
        if accepted:
            last_accepted[key] = ts
        expected.append((row_id, key, ts, accepted, last_accepted[key]))

    result = throttle(
        create_df(spark, attempts, TIMESTAMPED_SCHEMA), "key", "ts", "id", HOUR
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_sessionization_matches_sequential_reference(spark):
    gap = timedelta(minutes=30)
    events = make_timestamped_rows(4, 400, slots=500)
    expected = []
    for key, ts in sorted((key, ts) for _, key, ts in events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))

    first_spans, second_spans = (
        build_bucket_spans(
            create_df(spark, batch, TIMESTAMPED_SCHEMA),
            ["key"],
            "ts",
            gap,
            F.count("*").alias("events"),
        )
        for batch in (events[:200], events[200:])
    )
    assert (
        collect_sorted_rows(
            merge_session_spans(first_spans.union(second_spans), ["key"], gap)
        )
        == expected
    )


def test_connected_components_match_iterative_set_merging(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 60)
    edges = {
        (member, -link)
        for link in range(1, 60)
        for member in chain[link - 1 : link + 1]
    }
    edges |= {(member, 0) for member in range(3000, 3200)}
    edges |= {(rng.randrange(300), rng.randrange(1, 300)) for _ in range(280)}

    components = {member: {member} for member, _ in edges}
    for value in {value for _, value in edges}:
        merged = set().union(
            *(
                components[member]
                for member, member_value in edges
                if member_value == value
            )
        )
        components.update(dict.fromkeys(merged, merged))

    result = group_by_shared_values(
        create_df(spark, edges, "member int, value int"), "member", "value"
    )
    assert collect_sorted_rows(result) == sorted(
        (member, value, min(components[member])) for member, value in edges
    )


def test_merge_history_matches_sequential_upserts(spark):
    rng, old_ts = random.Random(6), at("1960-01-01")
    existing = {
        f"k{n}": (rng.choice(["x", None]), rng.choice([old_ts, None]), None)
        for n in range(40)
    }
    keys = [f"k{n}" for n in range(10, 70)] + ["k10"] * 30
    updates = [
        (*row, rng.choice(["x", "x", "y", None]))
        for row in make_timestamped_rows(7, 200, keys, slots=5)
    ]

    expected = dict(existing)
    for _, key, ts, value in sorted(updates, key=lambda row: (row[2], row[0])):
        if key not in expected:
            expected[key] = (value, ts, ts)
        elif expected[key][0] != value:
            expected[key] = (value, expected[key][1], ts)

    target_schema = (
        "key string, value string, created_at timestamp, updated_at timestamp"
    )
    merged = merge_history(
        create_df(spark, [(key, *row) for key, row in existing.items()], target_schema),
        create_df(spark, updates, f"{TIMESTAMPED_SCHEMA}, value string"),
        "key",
        ["ts", "id"],
    )
    assert collect_sorted_rows(merged) == sort_rows(
        (key, *row) for key, row in expected.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    bloom_filter = build_bloom_filter(keys.filter("id < 50000"), "key")
    positives = probe_bloom_filter(keys, "key", bloom_filter, "maybe").filter("maybe")
    assert bloom_filter.count() <= 12_500
    assert positives.filter("id < 50000").count() == 50_000
    assert positives.filter("id >= 50000").count() < 0.01 * 50_000


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({-1: 100_000, -2: 3_000, -3: 1_499})
    counts.update(range(300_000 - counts.total()))
    values = list(counts.elements())
    random.Random(8).shuffle(values)
    df = create_df(
        spark, [("all", value) for value in values], "kind string, value bigint"
    )
    estimates = {
        row[1]: row[2]
        for row in collect_sorted_rows(find_frequent_values(df, "kind", "value", 0.01))
    }
    assert estimates == pytest.approx({-1: 100_000, -2: 3_000}, abs=0.0025 * 300_000)
