"""Token totals by source, language and tokenizer, updated incrementally from signed deltas.

A delta is a document's signed counts: positive for an insert, negative for a delete, and one of
each for an update. The totals are additive, so the cost of a batch depends on its own size and
never includes a full recount.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline_outer,
    lit,
    octet_length,
    regexp_count,
    struct,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chalkline.sources import files
from chalkline.sources.tables import create_empty_df

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = StructType(
    [StructField(key, StringType()) for key in KEYS]
    + [StructField(measure, LongType()) for measure in MEASURES]
)


def count_tokens(
    documents: DataFrame, tokenizers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return `doc_id`, the KEYS and the MEASURES for each input row and tokenizer.

    These rows are the insert deltas for the documents. Store them to delete or update a document
    later without its text. Null texts count as empty, and long texts are not truncated. A null
    source or language is a separate grouping key, and duplicate rows are counted each time. Other
    columns are ignored.
    """
    text = coalesce("text", lit(""))
    counts = (
        struct(
            lit(name).alias("tokenizer"), count_fn(text).cast("long").alias("n_tokens")
        )
        for name, count_fn in tokenizers.items()
    )
    return documents.select(
        "doc_id",
        "source",
        "lang",
        lit(1).cast("long").alias("n_docs"),
        octet_length(text).cast("long").alias("n_bytes"),
        inline_outer(array(*counts)),
    ).select("doc_id", *KEYS, *MEASURES)


def count_words(text: Column) -> Column:
    """Count the tokens in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract `counts` from the totals."""
    return counts.withColumns({measure: -col(measure) for measure in MEASURES})


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas that replace old counts with new ones; a document's keys may change too."""
    return build_delete_deltas(old_counts).unionByName(new_counts)


class TokenLedger:
    """Token totals stored in a directory. Supports only one writer at a time.

    Each commit writes the new totals to `commit=<number>-<batch id>`. Spark's `_SUCCESS` marker
    commits the totals and the batch id atomically, so a crash cannot record one without the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def totals(self) -> DataFrame:
        """Return the KEYS and MEASURES as of the latest commit, or no rows if there is none."""
        latest = next(filter(self._is_complete, reversed(self._commits())), None)
        if latest is None:
            return create_empty_df(self.spark, _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.path}/commit={latest}"
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply `deltas` idempotently, returning False if the batch was already committed.

        Batches may be empty or arrive out of order. Keys whose measures are all 0 are dropped. A
        delete that arrives before its insert shows as a negative total until the insert arrives.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                f"The batch id {batch_id!r} cannot be part of a folder name."
            )
        commits = self._commits()
        attempts = (name for name in commits if name.partition("-")[2] == batch_id)
        if any(map(self._is_complete, attempts)):
            return False
        sums = (coalesce(F.sum(measure), lit(0)).alias(measure) for measure in MEASURES)
        combined = self.totals().unionByName(
            deltas.select(*KEYS, *MEASURES).to(_TOTALS_SCHEMA)
        )
        totals = (
            combined.groupBy(*KEYS)
            .agg(*sums)
            .filter(greatest(*map(F.abs, MEASURES)) > 0)
        )
        commit_number = int(commits[-1].partition("-")[0]) + 1 if commits else 1
        writer = totals.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/commit={commit_number:012d}-{batch_id}")
        return True

    def _commits(self) -> list[str]:
        return sorted(files.list_partition_values(self.spark, self.path, "commit"))

    def _is_complete(self, commit: str) -> bool:
        return files.exists(self.spark, f"{self.path}/commit={commit}/_SUCCESS")
