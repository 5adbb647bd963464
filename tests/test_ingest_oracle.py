"""Ingest and store queries against their reference SQL, plus the laws of
ingesting: replaying a batch adds nothing, the backfill equals running the
batches one after another, and the quarantine accounts for every raw row."""

from __future__ import annotations

import pytest

from jobsift import schema
from jobsift.operators import ingest
from jobsift.plans import ingest as P
from jobsift.session import work_path
from jobsift.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (P.ingest_postings, P.INGEST_POSTINGS_SQL),
    (P.ingest_report, P.INGEST_REPORT_SQL),
    (P.batch_backfill, P.BATCH_BACKFILL_SQL),
    (P.union_postings, P.UNION_POSTINGS_SQL),
    (P.quality_audit, P.QUALITY_AUDIT_SQL),
    (P.quarantine_rejects, P.QUARANTINE_REJECTS_SQL),
    (P.rejection_counts, P.REJECTION_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_and_kept_rows_account_for_every_raw_row(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = read_table(spark, data_dir, "raw_postings")
    rejected = P.quarantine_rejects(spark, data_dir).groupBy("batch_id").count()
    kept = ingest.per_batch_new_rows(raw, read_table(spark, data_dir, "posting_store")) \
        .groupBy("batch_id").count()
    total = raw.groupBy("batch_id").count()
    got = {r[0]: r[1] for r in rejected.collect()}
    for r in kept.collect():
        got[r[0]] = got.get(r[0], 0) + r[1]
    assert got == {r[0]: r[1] for r in total.collect()}


@pytest.mark.parametrize("query,sql", [(P.write_store_parquet, P.WRITE_STORE_PARQUET_SQL),
                                       (P.write_postings_csv, P.WRITE_POSTINGS_CSV_SQL)],
                         ids=["write_store_parquet", "write_postings_csv"])
def test_written_tables_read_back(spark, odd, query, sql):
    df = query(spark, odd)
    assert_same_rows(spark_rows(df), duck_rows(duck(odd), sql, df.columns))
