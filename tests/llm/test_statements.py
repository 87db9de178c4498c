"""Tests for the built-in corpus queries against their reference SQL."""

import duckdb
import pyarrow as pa
import pytest

from matinee.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        pytest.param(
            queries.warc_captures,
            queries.WARC_CAPTURES_SQL,
            "pages",
            id="warc_captures",
        ),
        pytest.param(
            queries.substring_dedup,
            queries.SUBSTRING_DEDUP_SQL,
            "documents",
            id="substring_dedup",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    assert_same_rows(query(spark, corpus), pa.table(connection.sql(statement)))
