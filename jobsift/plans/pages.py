"""Queries over saved crawl pages: crawl requests, job cards, descriptions,
pages turned into staged postings, and the crawl cycle into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.operators import crawl, ingest
from jobsift.session import work_path
from jobsift.sources import html_pages, staging
from jobsift.sources.store import PostingStore
from jobsift.sources.tables import read_table

NOW = schema.DEFAULT_NOW


def _pages(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "search_pages"), read_table(spark, data_dir, "detail_pages")


def crawl_plan(spark: SparkSession, data_dir: str, base: str = schema.DEFAULT_SEARCH_BASE) -> DataFrame:
    """One search request per enabled crawl target and result page."""
    return crawl.crawl_plan(read_table(spark, data_dir, "crawl_targets"), base)


def detail_fetch_plan(spark: SparkSession, data_dir: str, link_prefix: str = schema.DEFAULT_LINK_PREFIX) -> DataFrame:
    """The posting pages that the crawler still has to fetch."""
    search, detail = _pages(spark, data_dir)
    return crawl.detail_fetch_plan(html_pages.extract_cards(search), detail, read_table(spark, data_dir, "posting_store"), link_prefix)


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job cards of the saved search pages."""
    search, _ = _pages(spark, data_dir)
    return html_pages.extract_cards(search)


def extract_salary(spark: SparkSession, data_dir: str, use_estimate: bool = False) -> DataFrame:
    """The salary snippet of every card."""
    search, _ = _pages(spark, data_dir)
    return html_pages.extract_salary(search, use_estimate)


def extract_date_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting-age text of every card."""
    search, _ = _pages(spark, data_dir)
    return html_pages.extract_date_posted(search)


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description of every saved posting page."""
    _, detail = _pages(spark, data_dir)
    return html_pages.extract_descriptions(detail)


def attach_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card with the description of its latest detail page."""
    search, detail = _pages(spark, data_dir)
    return html_pages.attach_descriptions(html_pages.extract_cards(search), detail).select(
        "page_id", "job_ID", "job_link", "job_title", "company", "location", "category",
        "timeScraped", "job_description")


def pages_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved pages to raw posting rows, staged as one pipe-separated batch;
    returns the staged rows read back (scrape time as TIMESTAMP)."""
    search, detail = _pages(spark, data_dir)
    rows = html_pages.pages_to_postings(search, detail)
    folder = work_path(spark, "staged-pages")
    staging.write_postings_csv(rows, folder, single_file=False)
    staged = staging.read_postings_csv(spark, folder).rows
    return staged.withColumn("timeScraped", F.col("timeScraped").cast("timestamp"))


def pages_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crawl cycle: pages to staged rows, cleaned as one batch, checked,
    new ids appended to the store; returns the appended rows."""
    staged = pages_to_postings(spark, data_dir)
    raw = staged.withColumn("timeScraped", F.date_format("timeScraped", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    store = PostingStore(spark, work_path(spark, "store"), base=read_table(spark, data_dir, "posting_store"))
    rows, _report = ingest.ingest_into_store(store, raw, NOW)
    return rows.select(*schema.POSTING_COLUMNS)


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of result pages that came too late to share a posting with the one before."""
    captures = read_table(spark, data_dir, "search_captures")
    # Cards carry their page's category; the url takes its place.
    cards = html_pages.extract_cards(captures.withColumn("category", F.col("url")))
    return crawl.crawl_gaps(cards.select(F.col("category").alias("url"), F.col("timeScraped").alias("fetched_at"), "job_ID"))


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each crawl target yields, from pages to postings not yet stored."""
    search, detail = _pages(spark, data_dir)
    cards = html_pages.attach_descriptions(html_pages.extract_cards(search), detail)
    return crawl.crawl_yield(read_table(spark, data_dir, "crawl_targets"), search, cards,
                             read_table(spark, data_dir, "posting_store"))
