"""Predefined corpus queries, each taking a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from chalkline.llm.bpe import Tokenizer
from chalkline.llm.decontamination import find_leaks, mark_leaks
from chalkline.llm.language_model import score_texts, train_language_model
from chalkline.llm.quality_classifier import score_quality, train_classifier
from chalkline.llm.quality_rules import apply_quality_rules, learn_rules
from chalkline.llm.simhash import group_near_duplicates
from chalkline.llm.suffix_dedup import find_repeats, remove_byte_ranges
from chalkline.llm.training_shards import write_shards
from chalkline.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_PATTERNS,
    filter_urls,
    pattern_rule,
    site_rule,
)
from chalkline.session import configure, scratch_folder

VOCABULARY = "byte_bpe_50k"

# Allow and block rules for the crawl, by domain and path prefix.
SITE_POLICY = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session and read the `documents`, `labels`, `benchmark` or `pages` table."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and verdict."""
    texts_df = _read_texts(spark, data_dir)
    rules = learn_rules(texts_df, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(texts_df, rules).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining text.

    A passage is a duplicate if it is at least 50 bytes long and occurs in an earlier document.
    """
    repeats = col("repeats")
    zero = lit(0).cast("long")
    num_removed = aggregate(
        repeats, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_repeats(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size(repeats).cast("long").alias("n_spans"),
        sha2(remove_byte_ranges(col("text"), repeats), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, with a third of the labels held out from training."""
    texts_df = _read_texts(spark, data_dir)
    is_held_out = _in_fold(3, 1)
    model = train_classifier(
        texts_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (col("score") >= 0.5).cast("int")
    return score_quality(texts_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and decoded bytes."""
    tokenizer = Tokenizer.load(spark, VOCABULARY)
    audit_df = _read_texts(spark, data_dir).withColumn(
        "audit", tokenizer.audit(tokenizer.encode("text"))
    )
    return audit_df.select(
        "doc_id", "audit.n_tokens", "audit.ids_sha256", "audit.decoded_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, radius=4
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site policy, falling back to the blocklist patterns."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = [
        *SITE_POLICY,
        *(pattern_rule(BLOCK, pattern) for pattern in BLOCKLIST_PATTERNS),
    ]
    return filter_urls(pages_df, rules).select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the best alignment for each."""
    texts_df = _read_texts(spark, data_dir)
    leaks_df = find_leaks(texts_df, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = get("leaks", 0)
    return mark_leaks(texts_df, leaks_df).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        size("leaks").alias("n_items"),
        coalesce(best_match["score"], lit(0.0)).alias("score"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "start_word", "end_word")
        ),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with a seventh of them held out from training."""
    texts_df = _read_texts(spark, data_dir)
    is_held_out = _in_fold(7, 2)
    model = train_language_model(texts_df.filter(~is_held_out))
    return score_texts(texts_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards, then read them back as one row per sequence."""
    tokenizer = Tokenizer.load(spark, VOCABULARY)
    output_dir = scratch_folder(spark, "shards")
    shards = write_shards(
        _read_texts(spark, data_dir), tokenizer, output_dir, key="epoch-1"
    )
    return shards.to_frame(spark).withColumn("ids_sha256", sha2("ids", 256)).drop("ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` equals `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
