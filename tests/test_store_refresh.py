"""Refreshing stored postings, the learned lexicon and gaps between captures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.operators import crawl, refresh
from jobsift.operators.keywords import extract_keywords
from jobsift.plans import ingest, pages, pos_model
from jobsift.session import work_path
from jobsift.sources.html_pages import extract_cards
from jobsift.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_store(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = ingest.refresh_store(spark, data_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir), ingest.REFRESH_STORE_SQL, got.columns))
    assert 0 < got.filter("refreshed").count() < got.count()
    again = refresh.refresh_store(got.drop("refreshed"), read_table(spark, data_dir, "raw_postings"))
    assert again.filter("refreshed").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_build_lexicon(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = pos_model.build_lexicon(spark, data_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir), pos_model.BUILD_LEXICON_SQL, got.columns))
    postings = spark.createDataFrame([("j", "the team quickly needs python")], "job_ID string, job_description string")
    assert extract_keywords(postings, got, read_table(spark, data_dir, "stopwords")).first().n_keywords > 0


def expected_gaps(cards):
    """Capture by capture, as a crawler would go through them."""
    captures: dict = {}
    for url, at, job in cards:
        if job:
            captures.setdefault(url, {}).setdefault(at, set()).add(job)
    out = set()
    for url, times in captures.items():
        before, ever = None, set()
        for at in sorted(times):
            kept = len(times[at] & times[before]) if before else 0
            out.add((url, at, before, len(times[at]), len(times[at] - ever), kept, before is not None and not kept))
            before, ever = at, ever | times[at]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crawl_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    captures = read_table(spark, data_dir, "search_captures")
    cards = extract_cards(captures).join(captures.select("page_id", "url", "fetched_at"), "page_id").select("url", "fetched_at", "job_ID")
    got = [tuple(r) for r in pages.crawl_gaps(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_gaps(map(tuple, cards.collect()))


def test_gap_after_a_posting_returns(spark):
    rows = [("u", 1, "a"), ("u", 1, "a"), ("u", 1, "b"), ("u", 2, "c"), ("u", 3, "a"), ("u", 3, "c"), ("u", 4, ""), ("u", 5, "a"), ("v", 2, "a"), ("v", 3, None)]
    cards = spark.createDataFrame(rows, "url string, fetched_at int, job_ID string").withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    got = {tuple(r) for r in crawl.crawl_gaps(cards).collect()}
    assert got == expected_gaps(map(tuple, cards.collect())) and sum(r[-1] for r in got) == 1
