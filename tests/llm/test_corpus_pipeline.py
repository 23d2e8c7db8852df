"""Test the pipeline on a synthetic corpus with one case targeting each stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    junk,
    make_labelled_texts,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import compute_digests, library
from tests.support import create_arrow_table, collect_sorted_rows

ITEM, PASSAGE = prose(501, 25), prose(502, 60)
LABELLED_EXAMPLES = make_labelled_texts(120)
EDGE_CASE_DOCUMENTS = [
    (200, junk(600, 80)),
    (201, None),
    (202, ""),
    (203, prose(503, 20_000)),
    (204, prose(503, 19_999)),
    (205, f"{prose(504, 70)} ({PASSAGE})"),
    (206, f"{prose(505, 70)} [{PASSAGE}]"),
    (207, f"{prose(506, 70)} {ITEM}"),
    (208, prose(507, 40)),
    (208, prose(507, 40)),
    (None, prose(508, 40)),
]
CORPUS = [row[:2] for row in LABELLED_EXAMPLES] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("corpus")
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, CORPUS),
        (
            "labels",
            "doc_id long, quality int",
            [(doc_id, quality) for doc_id, _, quality in LABELLED_EXAMPLES],
        ),
        ("benchmark", "item_id long, text string", [(1, ITEM)]),
    ):
        pq.write_table(
            create_arrow_table(rows, StructType.fromDDL(schema)),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def test_run_applies_every_stage_and_preserves_clean_documents(spark, corpus_dir):
    expected_docs = [
        (doc_id, text) for doc_id, text, quality in LABELLED_EXAMPLES if quality
    ]
    expected_docs += [
        EDGE_CASE_DOCUMENTS[3],
        EDGE_CASE_DOCUMENTS[5],
        (206, f"{prose(505, 70)} []"),
        EDGE_CASE_DOCUMENTS[8],
    ]
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == [
        (doc_id, *compute_digests(text), library().encode_ordinary(text))
        for doc_id, text in expected_docs
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    input_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result_df = stage(spark, input_df, corpus_dir)
    dropped_count = {
        "quality_rules": 2,
        "simhash_near_dedup": 4,
        "byte_level_bpe": 0,
    }.get(name, 1)
    assert (
        len(collect_sorted_rows(result_df)) == len(EDGE_CASE_DOCUMENTS) - dropped_count
    )
    assert name == "byte_level_bpe" or result_df.dtypes == input_df.dtypes
    assert stage(spark, create_documents_df(spark, []), corpus_dir).collect() == []
