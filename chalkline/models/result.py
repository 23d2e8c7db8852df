"""Result type shared by the models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chalkline.sources.tables import ParquetTable, create_small_df


@dataclass(frozen=True)
class ModelResult:
    """Holdout predictions and their evaluation metrics.

    A metric is None when it is undefined, for example when the holdout set is empty.
    """

    predictions: DataFrame
    metrics: dict[str, float | None]

    def save_metrics(self, table: ParquetTable, model_name: str) -> None:
        """Append one row per metric to a table with the MODEL_METRICS schema."""
        records = (
            {"model": model_name, "metric": name, "value": value}
            for name, value in self.metrics.items()
        )
        table.append(create_small_df(table.spark, records, table.schema))
