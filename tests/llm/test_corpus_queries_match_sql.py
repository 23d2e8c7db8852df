"""Test that corpus queries with a plain SQL equivalent return the same rows as that SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkline.llm import plain_sql, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import assert_matches_sql

# Synthetic test URLs.
EDGE_CASE_URLS = (
    None,
    "example.org/es/",
    "HTTP://É.Example.ORG/es/a?b#c",
    "http://myexample.org/es/",
    "http://casino.org/",
    "http://m.Casino-x.net/wp-admin/",
    "http://casinos.net/casino",
    "http://a.net?next=/logout#",
    "://\n.com/de/\n",
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write tables with nulls, duplicate rows and duplicate ids, and return their directory."""
    tables_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [*EDGE_CASE_TEXTS, prose(1, 40), f"é{prose(1, 20)}é{prose(1, 30)}"] * 3
    for table, id_col, value_col, values in (
        ("documents", "doc_id", "text", texts),
        ("pages", "page_id", "url", list(EDGE_CASE_URLS)),
    ):
        ids = [i // 2 if i % 7 else None for i in range(len(values))]
        pq.write_table(
            pa.table({id_col: ids * 2, value_col: values * 2}),
            tables_dir / f"{table}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES, "documents"),
        (queries.url_verdicts, plain_sql.URL_VERDICTS, "pages"),
    ],
    ids=["repeated_passages", "url_verdicts"],
)
def test_query_matches_reference_sql(
    request, spark, data_dir, tables, query, sql, table
):
    tables_dir = request.getfixturevalue(tables)
    view_ddl = (
        f"CREATE VIEW {table} AS FROM read_parquet('{tables_dir}/{table}.parquet');"
    )
    assert_matches_sql(query(spark, tables_dir).toArrow(), view_ddl + sql, data_dir)
