"""Tests for query plan scalability: pruning, broadcast size checks and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from chalkline.operators.joins import broadcast_if_small, join_skewed
from chalkline.plans.integrity import validate_constraints
from chalkline.plans.social.engagement import video_engagement
from chalkline.plans.social.ingest import validate_videos
from chalkline.plans.social.payloads import fetched_video_ids
from chalkline.queries import sales, social_reports
from chalkline.schemas import LONG, VIDEOS, build_struct
from chalkline.sources.inputs import read_table
from chalkline.sources.tables import ParquetTable
from chalkline.streaming.job import BatchedJob
from tests.support import list_parquet_files, get_physical_plan, settings

# Lower the thresholds so that a few hundred thousand rows behave like a large table.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    with settings(spark, SKEW_JOIN_CONF):
        yield spark.range(300_000, numPartitions=8).select(
            key.alias("key"), xxhash64("id").alias("n")
        )


def uses_skew_join(df):
    joined = join_skewed(df, df.groupBy("key").count(), "key").agg(
        F.max("n"), F.max("count")
    )
    joined.collect()
    return "skew=true" in get_physical_plan(joined)


def test_hot_key_triggers_skew_join(skewed):
    assert uses_skew_join(skewed)


def test_hot_key_triggers_skew_join_in_stateful_stream(spark, skewed, tmp_path):
    source = ParquetTable(spark, f"{tmp_path}/inbox", build_struct(key=LONG, n=LONG))
    source.append(skewed)
    skew_join_flags = []

    class SkewJoinCheckJob(BatchedJob):
        def prepare(self, stream):
            return stream.dropDuplicates(["n"])

        def write_batch(self, batch, batch_id):
            skew_join_flags.append(uses_skew_join(batch.checkpoint()))

        def read(self):
            return spark.range(0)

    SkewJoinCheckJob().catch_up(source.read_stream(), f"{tmp_path}/checkpoint")
    assert skew_join_flags == [True]


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), build_struct(key=LONG, n=LONG), partition_by=["key"]
    )
    table.append(skewed.withColumn("key", col("key") % 10))
    assert len(list_parquet_files(tmp_path / "key=0")) >= 8


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    facts = spark.range(10**6)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for key_count, expected in ((100, True), (5000, False)):
            lookup = broadcast_if_small(
                facts.select((col("id") % key_count).alias("id")).distinct()
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(facts.join(lookup, "id"))
            ) == expected


def test_uses_skew_join_when_too_large_to_broadcast(skewed):
    counts = broadcast_if_small(skewed.groupBy("key").count())
    joined = skewed.join(counts, "key").agg(F.max("n"), F.max("count"))
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_engagement_view_uses_skew_join_for_hot_user_id(spark, skewed):
    video_columns = dict.fromkeys(VIDEOS.names, col("n")) | {"user_id": col("key")}
    users = spark.range(1000).withColumn("username", lit("ann"))
    view = video_engagement(skewed.withColumns(video_columns), users).agg(
        F.max("engagement_score")
    )
    view.collect()
    assert "skew=true" in get_physical_plan(view)


def test_foreign_key_checks_use_skew_join_for_hot_user_id(spark, skewed):
    videos = skewed.selectExpr("string(n) AS id", "string(key) AS user_id")
    users = spark.range(1000).selectExpr("string(id) AS id")
    bootstrap_validated = validate_constraints(
        "videos", videos, {"social_users": users}
    )
    for validated in (bootstrap_validated, validate_videos(videos, users)):
        summary = validated.agg(F.max("reasons"), F.max("id"))
        summary.collect()
        assert "skew=true" in get_physical_plan(summary)


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    plan = get_physical_plan(social_reports.top_videos_per_creator(spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        period_plan = get_physical_plan(sales.top_courses_in_period(spark, data_dir))
        video_ids_plan = get_physical_plan(
            fetched_video_ids(read_table(spark, data_dir, "api_calls"))
        )
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in period_plan
    assert (
        "struct<course_id:bigint,order_date:date,amount:decimal(10,2)>" in period_plan
    )
    assert "ReadSchema: struct<video_page:array<struct<id:string>>>" in video_ids_plan
