"""Shapes of physical plans: filters reach the scan, Python runs only where
pages and resumes are parsed, top-k never sorts globally."""

from __future__ import annotations

from jobsift.plans import ingest, matching, postings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_group_limit_not_global_sort(spark, sf001):
    plan = _plan(matching.latest_postings_all_categories(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_category_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(matching.filter_category(spark, sf001))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,data engineer)]" in plan


def test_store_anti_join_reads_only_ids(spark, sf001):
    plan = _plan(postings.new_postings(spark, sf001))
    assert "ReadSchema: struct<job_ID:string>" in plan


def test_flagship_ranks_once_and_broadcasts_candidates(spark, sf001):
    # The k newest per category are ranked once, before the plan is built
    # (checkpointed); the plan itself only fetches and broadcasts them.
    plan = _plan(matching.check_resume(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan


def test_flagship_reads_descriptions_of_recent_postings_only(spark, sf001):
    plan = _plan(matching.check_resume(spark, sf001))
    assert "GreaterThanOrEqual(timeScraped," in plan
