"""Found and recommended postings, against SQL over all pairs and held-out applications."""

from __future__ import annotations

import random

import pytest

from jobsift.operators import recommend, related


def test_related_keywords_at_the_threshold(spark):
    rows = [(f"j{i:03}", ["a", "b", "b", ""] if i < 2 else ["c", "a"] if i == 2 else []) for i in range(200)]
    found = related.related_keywords(spark.createDataFrame(rows, "job_ID string, keywords array<string>")).collect()
    assert {(r.keyword, r.related, r.together) for r in found} == {("a", "b", 2), ("b", "a", 2)}
    assert related.related_keywords(spark.createDataFrame([], "job_ID string, keywords array<string>")).collect() == []


def test_few_postings_left_to_recommend(spark):
    at = "timestamp'2024-01-01 00:00:00'"
    applications = spark.sql(f"SELECT * FROM VALUES (1L, 'a', {at}), (1L, 'a', {at}), (1L, 'gone', {at}), (2L, 'gone', {at}), (3L, 'b', timestamp'2024-07-01 00:00:00') AS t(applicant_id, job_ID, applied_at)")
    store = spark.createDataFrame([("a",), ("b",), ("c",)], "job_ID string")
    got = sorted((r.applicant_id, r.job_ID) for r in recommend.recommend_postings(applications, store).collect())
    assert got == [(1, "b"), (1, "c"), (2, "a"), (2, "b"), (2, "c")]
    assert recommend.recommend_postings(applications.limit(0), store).collect() == []
