"""Convert raw documents to token ids: filter, deduplicate twice, decontaminate and encode.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input
tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chalkline.llm.bpe import Tokenizer
from chalkline.llm.decontamination import drop_leaks, find_leaks
from chalkline.llm.quality_rules import keep_good, learn_rules
from chalkline.llm.queries import VOCABULARY, read_corpus_table
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.suffix_dedup import remove_repeats
from chalkline.session import scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that fail the rules learned from `labels`.

    Each row is evaluated on its own full text, so duplicate rows and null ids pass through.
    """
    return keep_good(
        docs, learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near duplicates, choosing the smallest id.

    Null and empty texts form one cluster. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and update `n_chars`.

    Documents with no remaining text are dropped. Null and empty texts and rows with a null id are
    unchanged, and duplicate rows are trimmed identically.
    """
    trimmed_df = remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a `benchmark` item, verbatim or edited.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its id is null or
    duplicated.
    """
    return drop_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens`, and digests of the token ids and decoded bytes.

    There is one output row per input row, and a null or empty text has no tokens.
    """
    tokenizer = Tokenizer.load(spark, VOCABULARY)
    audit_col = tokenizer.audit(tokenizer.encode("text"), keep_ids=True)
    return docs.select("doc_id", audit_col.alias("audit")).select("doc_id", "audit.*")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the STAGES to `documents`, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
