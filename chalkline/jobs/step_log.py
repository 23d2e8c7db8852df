"""Record per-step job timings in a table for monitoring."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from chalkline.functions.dates import as_utc
from chalkline.sources.tables import ParquetTable, create_small_df

logger = logging.getLogger(__name__)


@dataclass
class Step:
    """Metrics for one step of a run. The caller may set `row_count` once it is known."""

    step: str
    progress: float
    row_count: int | None
    duration_s: float = 0.0
    error_text: str | None = None


class StepLog:
    """Times the steps of one run and appends them to `table` on exit, even if the run fails.

    Runs with the same `run_ts` get consecutive attempt numbers, starting at 1.
    """

    def __init__(self, table: ParquetTable, run_ts: datetime | None, step_count: int):
        self.table = table
        self.run_ts = run_ts and as_utc(run_ts)
        self.step_count = step_count
        self.steps: list[Step] = []
        self.finished: list[Step] = []

    def __enter__(self) -> StepLog:
        return self

    def __exit__(self, *exc_info: object) -> None:
        entries = ({"run_ts": self.run_ts, **asdict(step)} for step in self.steps)
        prior_attempts = self.table.read().filter(col("run_ts").eqNullSafe(self.run_ts))
        derived_columns = {
            "attempt": coalesce(prior_attempts.agg(F.max("attempt")).scalar(), lit(0))
            + 1,
            "rows_per_second": try_divide("row_count", "duration_s"),
        }
        df = create_small_df(self.table.spark, entries, self.table.schema)
        self.table.append(df.withColumns(derived_columns))

    @property
    def duration_s(self) -> float:
        """Total duration of the completed steps, in seconds."""
        return sum(step.duration_s for step in self.finished)

    @contextmanager
    def step(self, name: str, row_count: int | None = None) -> Iterator[Step]:
        """Open a `span` that counts toward the run's progress."""
        with self.span(name, row_count) as step:
            yield step
            self.finished.append(step)

    @contextmanager
    def span(self, name: str, row_count: int | None = None) -> Iterator[Step]:
        """Time a block, which may contain nested steps. Exceptions are recorded and re-raised."""
        step = Step(name, 0.0, row_count)
        self.steps.append(step)
        start_time = time.monotonic()
        try:
            yield step
        except Exception as error:
            step.error_text = f"{type(error).__name__}: {error}"
            raise
        finally:
            step.duration_s = time.monotonic() - start_time
            step.progress = len(self.finished) / self.step_count
        logger.info("%s", step)
