"""Queries over staged raw postings: the cleaning steps one by one, the full
cleaning, and reports on what the crawl staged.

Every query takes ``(spark, data_dir)`` and reads whole tables from
``data_dir``.  The SQL constants state the same results for DuckDB over
views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions.text import normalize_text as normalize_expr
from jobsift.functions.text import parse_scrape_time
from jobsift.functions.text import strip_currency as strip_currency_expr
from jobsift.operators import cleaning, history, ingest
from jobsift.sources.tables import read_table

NOW = schema.DEFAULT_NOW


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")


# -- SQL building blocks ----------------------------------------------------

PARSED_TIME_SQL = (
    "CASE WHEN regexp_full_match(timeScraped, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?') "
    "THEN TRY_CAST(replace(timeScraped, 'T', ' ') AS TIMESTAMP) END"
)

NORMALIZE_SQL = "regexp_replace(lower({c}), '[^a-z0-9 \\t\\n\\x0B\\f\\r.,_-]', '', 'g')"

DEDUP_SQL = f"""
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY job_ID
    ORDER BY {PARSED_TIME_SQL} NULLS LAST, job_title NULLS LAST, company NULLS LAST,
             location NULLS LAST, job_link NULLS LAST, salary NULLS LAST,
             job_description NULLS LAST, category NULLS LAST, timeScraped NULLS LAST) AS rn
  FROM raw_postings) d
WHERE rn = 1
"""

CLEAN_POSTINGS_SQL = f"""
WITH d AS ({DEDUP_SQL}),
c AS (
  SELECT job_ID,
         {NORMALIZE_SQL.format(c="job_title")} AS job_title,
         {NORMALIZE_SQL.format(c="company")} AS company,
         {NORMALIZE_SQL.format(c="coalesce(location, 'Unknown')")} AS location,
         job_link,
         replace(coalesce(salary, 'Not provided'), '$', '') AS salary,
         {NORMALIZE_SQL.format(c="coalesce(job_description, 'Not provided')")} AS job_description,
         category,
         CASE WHEN timeScraped IS NULL THEN TIMESTAMP '{NOW}' ELSE {PARSED_TIME_SQL} END AS timeScraped
  FROM d
  WHERE job_title IS NOT NULL AND job_link IS NOT NULL AND company IS NOT NULL)
SELECT * FROM c WHERE timeScraped IS NOT NULL AND starts_with(job_link, '/')
"""

MAX_LENGTHS_SQL = " AND ".join(
    f"coalesce(length({'CAST(timeScraped AS VARCHAR)' if c == 'timeScraped' else c}) <= {n}, false)"
    for c, n in schema.MAX_LENGTHS.items()
)

ENFORCE_MAX_LENGTHS_SQL = f"SELECT * FROM ({CLEAN_POSTINGS_SQL}) c WHERE {MAX_LENGTHS_SQL}"

NEW_POSTINGS_SQL = f"""
SELECT * FROM ({ENFORCE_MAX_LENGTHS_SQL}) e
WHERE job_ID NOT IN (SELECT job_ID FROM posting_store)
"""

DEDUP_POSTINGS_SQL = DEDUP_SQL

REQUIRE_FIELDS_SQL = """
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped, batch_id
FROM raw_postings
WHERE job_title IS NOT NULL AND job_link IS NOT NULL AND company IS NOT NULL
"""

FILL_DEFAULTS_SQL = """
SELECT job_ID, coalesce(location, 'Unknown') AS location, coalesce(salary, 'Not provided') AS salary,
       coalesce(job_description, 'Not provided') AS job_description, batch_id
FROM raw_postings
"""

NORMALIZE_TEXT_SQL = f"""
SELECT job_ID, {NORMALIZE_SQL.format(c="job_title")} AS job_title, {NORMALIZE_SQL.format(c="company")} AS company,
       {NORMALIZE_SQL.format(c="location")} AS location,
       {NORMALIZE_SQL.format(c="job_description")} AS job_description
FROM raw_postings
"""

STRIP_CURRENCY_SQL = "SELECT job_ID, replace(salary, '$', '') AS salary FROM raw_postings"

DEFAULT_TIMESTAMP_SQL = f"""
SELECT job_ID, timeScraped AS raw_time,
       CASE WHEN timeScraped IS NULL THEN TIMESTAMP '{NOW}' ELSE {PARSED_TIME_SQL} END AS timeScraped
FROM raw_postings
"""

VALID_TIMESTAMP_SQL = f"""
SELECT job_ID, batch_id, {PARSED_TIME_SQL} AS timeScraped
FROM raw_postings
WHERE timeScraped IS NULL OR {PARSED_TIME_SQL} IS NOT NULL
"""

RELATIVE_LINKS_SQL = "SELECT job_ID, job_link, batch_id FROM raw_postings WHERE starts_with(job_link, '/')"

LATE_SIGHTINGS_SQL = f"""
SELECT job_ID, batch_id, t AS timeScraped, CAST(landed_at AS TIMESTAMP) AS landed_at,
       (epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us(t)) / 3600000000.0 AS lag_hours
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM raw_postings) r
WHERE job_ID IS NOT NULL AND t IS NOT NULL AND t < CAST(landed_at AS TIMESTAMP) - INTERVAL 24 HOURS
"""

POSTING_LIFESPAN_SQL = f"""
SELECT job_ID, min(t) AS first_seen, max(t) AS last_seen, count(*) AS sightings,
       count(DISTINCT batch_id) AS batches,
       (epoch_us(max(t)) - epoch_us(min(t))) / 86400000000.0 AS days_listed
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM raw_postings) r
WHERE job_ID IS NOT NULL AND t IS NOT NULL
GROUP BY job_ID
"""

CATEGORY_OVERLAP_SQL = """
SELECT job_ID, list_sort(list(DISTINCT category)) AS categories, count(*) AS sightings
FROM raw_postings
WHERE job_ID IS NOT NULL AND category IS NOT NULL
GROUP BY job_ID
HAVING count(DISTINCT category) >= 2
"""

STAGED_COMPANY_COUNTS_SQL = """
SELECT trim(lower(company), ' ') AS company_key, count(*) AS rows, count(DISTINCT job_ID) AS distinct_ids
FROM raw_postings
WHERE company IS NOT NULL
GROUP BY 1
"""


# -- queries ----------------------------------------------------------------

def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged rows cleaned as one batch."""
    return cleaning.clean_postings(_raw(spark, data_dir).select(*schema.POSTING_COLUMNS), NOW)


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per posting id, survivor chosen deterministically."""
    return cleaning.dedup_postings(_raw(spark, data_dir).select(*schema.POSTING_COLUMNS))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a title, a link and a company."""
    raw = _raw(spark, data_dir)
    return cleaning.require_fields(raw).select(*schema.POSTING_COLUMNS, "batch_id")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with defaults for missing location, salary and description."""
    return cleaning.fill_defaults(_raw(spark, data_dir)).select(
        "job_ID", "location", "salary", "job_description", "batch_id")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged text columns lower-cased and stripped to the allowed characters."""
    raw = _raw(spark, data_dir)
    return raw.select("job_ID", *[normalize_expr(c).alias(c) for c in schema.NORMALISED_COLUMNS])


def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged salaries without dollar signs."""
    return _raw(spark, data_dir).select("job_ID", strip_currency_expr("salary").alias("salary"))


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged scrape times parsed, missing ones set to the run clock."""
    return cleaning.default_timestamp(_raw(spark, data_dir), NOW, keep_raw_as="raw_time") \
        .select("job_ID", "raw_time", "timeScraped")


def valid_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose scrape time is missing or parses."""
    return cleaning.valid_timestamp(_raw(spark, data_dir)).select("job_ID", "batch_id", "timeScraped")


def relative_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose link is a site-relative path."""
    return cleaning.relative_links(_raw(spark, data_dir)).select("job_ID", "job_link", "batch_id")


def enforce_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings within the store's column length limits."""
    return cleaning.enforce_max_lengths(clean_postings(spark, data_dir))


def new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, length-checked postings whose id is not yet stored."""
    store = read_table(spark, data_dir, "posting_store")
    return ingest.new_postings(enforce_max_lengths(spark, data_dir), store)


def late_sightings(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Staged rows scraped more than ``lag_hours`` before their batch landed."""
    raw = _raw(spark, data_dir).withColumn("_t", parse_scrape_time("timeScraped"))
    lag = (F.unix_micros("landed_at") - F.unix_micros("_t")) / F.lit(3_600_000_000.0)
    return (raw.filter(F.col("job_ID").isNotNull() & F.col("_t").isNotNull())
            .withColumn("lag_hours", lag)
            .filter(F.col("lag_hours") > F.lit(lag_hours))
            .select("job_ID", "batch_id", F.col("_t").alias("timeScraped"), "landed_at", "lag_hours"))


def posting_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid sighting of every posting across staged batches."""
    raw = _raw(spark, data_dir).withColumn("_t", parse_scrape_time("timeScraped"))
    spans = (raw.filter(F.col("job_ID").isNotNull() & F.col("_t").isNotNull())
             .groupBy("job_ID").agg(F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen"),
                                    F.count(F.lit(1)).alias("sightings"),
                                    F.countDistinct("batch_id").alias("batches")))
    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(86_400_000_000.0)
    return spans.withColumn("days_listed", days)


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings sighted under two or more search terms."""
    raw = _raw(spark, data_dir).filter(F.col("job_ID").isNotNull() & F.col("category").isNotNull())
    per_pair = raw.groupBy("job_ID", "category").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("job_ID")
            .agg(F.array_sort(F.collect_list("category")).alias("categories"), F.sum("n").alias("sightings"))
            .filter(F.size("categories") >= 2)
            .select("job_ID", "categories", F.col("sightings").cast("long")))


def staged_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per employer (lower-cased, blanks trimmed) before cleaning."""
    raw = _raw(spark, data_dir).filter(F.col("company").isNotNull())
    return (raw.groupBy(F.trim(F.lower("company")).alias("company_key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("job_ID").alias("distinct_ids")))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every staged posting said, from when to when."""
    return history.posting_history(_raw(spark, data_dir))


_VERSIONED = ", ".join(history.VERSIONED)
_LEAST = ", ".join(f"min(trim({NORMALIZE_SQL.format(c=c)}, E' \\t\\n\\x0B\\f\\r')) AS {c}" if c in history.CLEANED else f"min({c}) AS {c}"
                   for c in history.VERSIONED)
_FILLED = ", ".join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY job_ID ORDER BY seen ROWS UNBOUNDED PRECEDING) AS {c}"
                    for c in history.VERSIONED)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER by_time" for c in history.VERSIONED)

POSTING_HISTORY_SQL = f"""
WITH sightings AS (SELECT job_ID, {PARSED_TIME_SQL} AS seen, {_LEAST} FROM raw_postings
                   WHERE job_ID IS NOT NULL AND {PARSED_TIME_SQL} IS NOT NULL GROUP BY job_ID, {PARSED_TIME_SQL}),
filled AS (SELECT job_ID, seen, {_FILLED} FROM sightings),
marked AS (SELECT *, row_number() OVER by_time = 1 OR {_CHANGED} AS starts FROM filled WINDOW by_time AS (PARTITION BY job_ID ORDER BY seen))
SELECT job_ID, CAST(row_number() OVER by_time AS INTEGER) AS version, {_VERSIONED}, seen AS valid_from, lead(seen) OVER by_time AS valid_to
FROM marked WHERE starts WINDOW by_time AS (PARTITION BY job_ID ORDER BY seen)
"""
