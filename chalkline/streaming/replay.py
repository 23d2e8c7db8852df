"""Feeding stored history to a streaming job, to rebuild its outputs or rehearse its recovery."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from chalkline.sources.tables import ParquetTable
from chalkline.streaming.job import BatchedJob, StreamJob


def split_by_arrival_time(
    history: DataFrame, time_column: str, count: int
) -> list[DataFrame]:
    """Cut the rows into `count` consecutive periods of about equal size."""
    shares = [index / count for index in range(1, count + 1)]
    ends = history.agg(
        percentile_approx(unix_micros(time_column), shares, 100)
    ).first()[0]
    cuts = [timestamp_micros(lit(micros)) for micros in (ends or [0] * count)[:-1]]
    slices = []
    for start, end in pairwise([None, *cuts, None]):
        rows = history if start is None else history.filter(col(time_column) > start)
        slices.append(rows if end is None else rows.filter(col(time_column) <= end))
    return slices


def replay(
    job: StreamJob, slices: Iterable[DataFrame], inbox: ParquetTable, checkpoint: str
) -> None:
    """Let the slices arrive in `inbox` one by one, starting and stopping the job for each."""
    for arrivals in slices:
        inbox.append(arrivals)
        job.catch_up(inbox.read_stream(), checkpoint)


def stop_before_commit(job: BatchedJob, stream: DataFrame, checkpoint: str) -> None:
    """Stop the job at the worst moment: its next batch is written, but not recorded as done."""

    def write_and_stop(batch: DataFrame, batch_id: int) -> None:
        job.write_batch(batch, batch_id)
        raise PlannedStop(f"Stopping on purpose after batch {batch_id}")

    interrupted = copy.copy(job)
    interrupted.write_batch = write_and_stop
    try:
        interrupted.catch_up(stream, checkpoint)
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise


class PlannedStop(Exception):
    """Ends a job in the middle of its work, to rehearse its recovery."""
