"""Queries over the tables, against SQL where it can state the result."""

from __future__ import annotations

import duckdb
import pytest

from jobsift.llm import queries
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_duplicate_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    got = queries.exact_duplicate_documents(spark, data_dir)
    assert_same_rows(spark_rows(got), duck_rows(con, queries.EXACT_DUPLICATE_DOCUMENTS_SQL, got.columns))
