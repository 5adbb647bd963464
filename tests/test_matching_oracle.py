"""Matching queries against their reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from jobsift.operators import matching
from jobsift.plans import matching as P
from jobsift.sources.resumes import resume_text
from jobsift.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (P.resume_text, P.RESUME_TEXT_SQL),
    (P.reject_empty_resumes, P.REJECT_EMPTY_RESUMES_SQL),
    (P.pair_resumes, P.PAIR_RESUMES_SQL),
    (P.match_details, P.MATCH_DETAILS_SQL),
    (P.matched_keywords, P.MATCHED_KEYWORDS_SQL),
    (P.unmatched_keywords, P.UNMATCHED_KEYWORDS_SQL),
    (P.match_percentage, P.MATCH_PERCENTAGE_SQL),
    (P.format_percentage, P.FORMAT_PERCENTAGE_SQL),
    (P.check_resume, P.CHECK_RESUME_SQL),
    (P.result_projection, P.RESULT_PROJECTION_SQL),
    (P.display_projection, P.DISPLAY_PROJECTION_SQL),
    (P.request_errors, P.REQUEST_ERRORS_SQL),
    (P.best_matches, P.BEST_MATCHES_SQL),
    (P.skill_gaps, P.SKILL_GAPS_SQL),
    (P.filter_category, P.FILTER_CATEGORY_SQL),
    (P.filter_category_ignore_case, P.FILTER_CATEGORY_IGNORE_CASE_SQL),
    (P.latest_postings, P.LATEST_POSTINGS_SQL),
    (P.latest_postings_all_categories, P.LATEST_POSTINGS_ALL_CATEGORIES_SQL),
    (P.preview_rows, P.PREVIEW_ROWS_SQL),
    (P.absolute_link, P.ABSOLUTE_LINK_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_results_json_parses_to_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.request_id: json.loads(r.body) for r in P.results_json(spark, data_dir).collect()}
    rows = duck(data_dir).execute(P.RESULTS_JSON_SQL).fetchall()
    expected = {rid: json.loads(body) for rid, body in rows}
    assert got == expected


def test_best_matches_do_not_depend_on_blocks(spark, sf0001, monkeypatch):
    """Small blocks and a very long keyword (made up for the test) change no score."""
    requests, store, resumes, lexicon, stopwords = (
        read_table(spark, sf0001, name) for name in ("match_requests", "posting_store", "resumes", "lexicon", "stopwords"))
    decoded = resume_text(resumes)

    def scores(postings):
        found = matching.best_matches(requests, postings, decoded, lexicon, stopwords, k=100_000)
        return spark_rows(found.select("resume_id", "category", "job_ID", "match_pct"))

    whole = scores(store)
    long_one = store.limit(1).withColumns({"job_ID": F.lit("job_long"), "job_description": F.lit("x" * 5000)})
    monkeypatch.setattr(matching, "BLOCK_POSTINGS", 3)
    monkeypatch.setattr(matching, "BLOCK_RESUMES", 5)
    found = scores(store.unionByName(long_one))
    assert whole and {r[3] for r in found if r[2] == "job_long"} == {0.0}
    assert_same_rows([r for r in found if r[2] != "job_long"], whole)
