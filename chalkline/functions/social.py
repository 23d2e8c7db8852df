"""Column expressions for social accounts and video metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

# Weight of each interaction type in the engagement score.
LIKE_WEIGHT = 2.0
COMMENT_WEIGHT = 3.0
SHARE_WEIGHT = 5.0


def handle_from_url(url: Column, fallback: Column) -> Column:
    """Extract the handle after the first `@`, up to `@`, `?` or `/`; use `fallback` if missing."""
    return coalesce(nullif(regexp_extract(url, "@([^@?/]*)", 1), lit("")), fallback)


def engagement_score(
    likes_col: str = "like_count",
    comments_col: str = "comment_count",
    views_col: str = "view_count",
    shares_col: str = "share_count",
    *,
    guarded: bool,
) -> Column:
    """Compute weighted interactions per view, or null if any interaction count is null.

    The guarded score, used for stored videos, is 0 unless views are positive. The unguarded score,
    used in streaming, is null for zero or null views and negative for negative views.
    """
    weighted_interactions = (
        col(likes_col) * LIKE_WEIGHT
        + col(comments_col) * COMMENT_WEIGHT
        + col(shares_col) * SHARE_WEIGHT
    )
    score = try_divide(weighted_interactions, col(views_col))
    return when(col(views_col) > 0, score).otherwise(0.0) if guarded else score
