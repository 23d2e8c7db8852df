"""Per-key throttling with a cooldown, where each decision depends on the previous one."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from chalkline.functions.dates import time_bucket_start
from chalkline.operators.asof import join_asof
from chalkline.operators.joins import join_skewed
from chalkline.session import checkpoint_df


def throttle(
    df: DataFrame, key: str, time_column: str, id_column: str, cooldown: timedelta
) -> DataFrame:
    """Add `accepted` and `accepted_at`, the time of the latest accepted row at or before each row.

    Each key's rows are ordered by time, then by their unique id. The first row is accepted, as is
    any row at least `cooldown` after the last accepted one.
    """
    attempts = df.select(
        key,
        struct(col(time_column).alias("at"), col(id_column).alias("id")).alias(
            "attempt"
        ),
    )
    accepted = _throttle_by_pointer_doubling(attempts, key, cooldown)

    # A time bucket holds at most one accepted attempt, and a row's last accepted attempt is in
    # the same bucket or the previous one.
    bucket = time_bucket_start("attempt.at", cooldown)
    candidates = (
        accepted.withColumn("slot", explode(array(bucket, bucket + lit(cooldown))))
        .groupBy(key, "slot")
        .agg(F.min("attempt").alias("earlier"), F.max("attempt").alias("later"))
    )
    bucketed = df.withColumn("slot", time_bucket_start(time_column, cooldown))
    use_later_attempt = col("later.at") <= col(time_column)
    last_accepted = when(use_later_attempt, col("later")).otherwise(col("earlier"))
    return join_skewed(bucketed, candidates, [key, "slot"]).select(
        *df.columns,
        (last_accepted["id"] == col(id_column)).alias("accepted"),
        last_accepted["at"].alias("accepted_at"),
    )


def _throttle_by_pointer_doubling(
    attempts: DataFrame, key: str, cooldown: timedelta
) -> DataFrame:
    """Find the accepted attempts in histories of any length using pointer doubling.

    Each distinct timestamp of a key is a node pointing to the one that would be accepted next.
    Each iteration follows the pointers from the nodes reached so far and then doubles their
    stride, so a chain of n accepted attempts takes log2(n) iterations of ordinary joins.
    """
    nodes = checkpoint_df(
        attempts.groupBy(key, col("attempt.at").alias("at")).agg(
            F.min("attempt.id").alias("id")
        )
    )
    probes = nodes.select(
        key, col("at").alias("origin"), (col("at") + lit(cooldown)).alias("at")
    )
    pointers = checkpoint_df(
        join_asof(probes, nodes.select(key, "at"), [key], "at", forward=True)
        .filter(col("match").isNotNull())
        .select(key, col("origin").alias("at"), col("match.at").alias("target"))
    )
    reached = nodes.groupBy(key).agg(F.min("at").alias("at"))
    while not pointers.isEmpty():
        newly_reached = pointers.join(reached, [key, "at"]).select(
            key, col("target").alias("at")
        )
        reached = checkpoint_df(reached.unionByName(newly_reached).hint("rebalance"))
        next_hops = pointers.select(
            key, col("at").alias("target"), col("target").alias("beyond")
        )
        doubled = pointers.join(next_hops, [key, "target"])
        pointers = checkpoint_df(
            doubled.select(key, "at", col("beyond").alias("target"))
        )
    return nodes.join(reached, [key, "at"]).select(
        key, struct("at", "id").alias("attempt")
    )
