"""Column names, types, limits and defaults of postings."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine posting columns, in staging-file order.
POSTING_COLUMNS = [
    "job_ID", "job_title", "company", "location", "job_link",
    "salary", "job_description", "category", "timeScraped",
]

TEXT_COLUMNS = POSTING_COLUMNS[:-1]

# Raw staged rows: all nine columns as text.
RAW_POSTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in POSTING_COLUMNS]
)

# Stored rows: text plus a parsed scrape time.
STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    + [T.StructField("timeScraped", T.TimestampType(), True)]
)

# Column length limits of the posting store, in characters.
MAX_LENGTHS = {
    "job_ID": 100,
    "job_title": 255,
    "company": 255,
    "location": 200,
    "job_link": 16_777_215,
    "salary": 45,
    "job_description": 4_294_967_295,
    "category": 45,
    "timeScraped": 50,
}

# Fill values for missing optional fields (before normalising).
DEFAULT_LOCATION = "Unknown"
DEFAULT_SALARY = "Not provided"
DEFAULT_DESCRIPTION = "Not provided"

# Columns that must be present for a raw row to be stored.
REQUIRED_COLUMNS = ["job_title", "job_link", "company"]

# Columns lower-cased and stripped to a small character set.
NORMALISED_COLUMNS = ["job_title", "company", "location", "job_description"]

# The run clock used when a staged row carries no scrape time.
DEFAULT_NOW = "2024-07-01 00:00:00"

# Site prefix put before stored relative links.
DEFAULT_LINK_PREFIX = "https://jobs.example.com"

# Base URL of the job search that crawl requests are built on.
DEFAULT_SEARCH_BASE = "https://jobs.example.com/jobs"
