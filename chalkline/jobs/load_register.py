"""Registry of order loads, used to resume an interrupted load without duplicating orders.

Each load reserves its order ID range here before writing any orders. A retry assigns the same IDs
to the same orders, so it can identify those that were already written.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest

from chalkline.functions.dates import as_utc
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.sets import union_all
from chalkline.sources.tables import create_small_df


@dataclass(frozen=True)
class Load:
    """Metadata for one load of `source`, whose order IDs are `range(first_id, end_id)`."""

    load_id: int
    source: str
    run_ts: datetime
    checksum: str
    first_id: int
    end_id: int
    finished: bool = False


class LoadRegistry:
    """Tracks loads in `order_loads`, with one row when a load starts and one when it finishes."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.order_loads
        self.orders = warehouse.course_orders

    def latest(self, source: str) -> Load | None:
        """Return the latest load of `source`, or None if there is none."""
        loads_df = self.table.read().filter(col("source") == source)
        rows = (
            loads_df.orderBy(desc("load_id"), desc("finished"))
            .limit(1)
            .toArrow()
            .to_pylist()
        )
        return Load(**rows[0]) if rows else None

    def start(
        self, source: str, run_ts: datetime, checksum: str, order_count: int
    ) -> Load:
        """Register a new load, reserving order IDs above all existing or reserved IDs."""
        max_ids_df = union_all(
            [self.table.read(), self.orders.read().select("order_id")]
        ).agg(F.max("load_id"), greatest(F.max("order_id"), F.max("end_id") - 1))
        load_id, first_id = ((max_id or 0) + 1 for max_id in max_ids_df.first())
        load = Load(
            load_id, source, as_utc(run_ts), checksum, first_id, first_id + order_count
        )
        self._enter(load)
        return load

    def finish(self, load: Load) -> None:
        """Record that all of a load's writes have completed."""
        self._enter(replace(load, finished=True))

    def _enter(self, load: Load) -> None:
        self.table.append(
            create_small_df(self.table.spark, [asdict(load)], self.table.schema)
        )
