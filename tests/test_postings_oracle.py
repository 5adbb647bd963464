"""Raw-posting and cleaning queries against their reference SQL."""

from __future__ import annotations

import pytest

from jobsift.plans import postings as P
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (P.clean_postings, P.CLEAN_POSTINGS_SQL),
    (P.dedup_postings, P.DEDUP_POSTINGS_SQL),
    (P.require_fields, P.REQUIRE_FIELDS_SQL),
    (P.fill_defaults, P.FILL_DEFAULTS_SQL),
    (P.normalize_text, P.NORMALIZE_TEXT_SQL),
    (P.strip_currency, P.STRIP_CURRENCY_SQL),
    (P.default_timestamp, P.DEFAULT_TIMESTAMP_SQL),
    (P.valid_timestamp, P.VALID_TIMESTAMP_SQL),
    (P.relative_links, P.RELATIVE_LINKS_SQL),
    (P.enforce_max_lengths, P.ENFORCE_MAX_LENGTHS_SQL),
    (P.new_postings, P.NEW_POSTINGS_SQL),
    (P.late_sightings, P.LATE_SIGHTINGS_SQL),
    (P.posting_lifespan, P.POSTING_LIFESPAN_SQL),
    (P.category_overlap, P.CATEGORY_OVERLAP_SQL),
    (P.staged_company_counts, P.STAGED_COMPANY_COUNTS_SQL),
    (P.posting_history, P.POSTING_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))
