"""Queries that add staged batches to the posting store, and their reports.

Jobs that write (store appends, staging files, quarantine tables) write
under the session's checkpoint root (``spark.checkpoint.dir``), into folders
they create themselves; the given tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.operators import cleaning, ingest, refresh
from jobsift.plans.postings import (CLEAN_POSTINGS_SQL, MAX_LENGTHS_SQL, NEW_POSTINGS_SQL, NORMALIZE_SQL,
                                    PARSED_TIME_SQL)
from jobsift.session import work_path
from jobsift.sources import staging
from jobsift.sources.store import PostingStore, materialize
from jobsift.sources.tables import read_table

NOW = schema.DEFAULT_NOW


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")


def _store_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_store")


def earliest_batch(raw: DataFrame) -> int:
    """The batch that landed first (smallest landed_at, then batch_id)."""
    row = ingest.batch_order(raw).orderBy("first_landed", "batch_id").select("batch_id").first()
    return row["batch_id"]


# -- SQL --------------------------------------------------------------------

PER_BATCH_CLEAN_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, job_ID
      ORDER BY {PARSED_TIME_SQL} NULLS LAST, job_title NULLS LAST, company NULLS LAST,
               location NULLS LAST, job_link NULLS LAST, salary NULLS LAST,
               job_description NULLS LAST, category NULLS LAST, timeScraped NULLS LAST) AS rn
    FROM raw_postings) x
  WHERE rn = 1),
c AS (
  SELECT batch_id, job_ID,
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

PER_BATCH_NEW_SQL = f"""
SELECT * FROM ({PER_BATCH_CLEAN_SQL}) c
WHERE {MAX_LENGTHS_SQL} AND job_ID NOT IN (SELECT job_ID FROM posting_store)
"""

INGEST_REPORT_SQL = f"""
SELECT b.batch_id, coalesce(n.inserted, 0) AS inserted,
       coalesce(n.inserted, 0) + (SELECT count(*) FROM posting_store) AS total
FROM (SELECT DISTINCT batch_id FROM raw_postings) b
LEFT JOIN (SELECT batch_id, count(*) AS inserted FROM ({PER_BATCH_NEW_SQL}) x GROUP BY batch_id) n USING (batch_id)
"""

BATCH_BACKFILL_SQL = f"""
WITH v AS ({PER_BATCH_NEW_SQL}),
o AS (SELECT batch_id, min(landed_at) AS first_landed FROM raw_postings GROUP BY batch_id),
r AS (SELECT v.*, row_number() OVER (PARTITION BY job_ID ORDER BY o.first_landed, o.batch_id) AS rn
      FROM v JOIN o USING (batch_id))
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped, batch_id
FROM r WHERE rn = 1
"""

INGEST_POSTINGS_SQL = f"""
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM ({PER_BATCH_NEW_SQL}) x
WHERE batch_id = (SELECT batch_id FROM raw_postings GROUP BY batch_id ORDER BY min(landed_at), batch_id LIMIT 1)
"""

UNION_POSTINGS_SQL = f"""
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category,
       timeScraped, 'store' AS source FROM posting_store
UNION ALL
SELECT *, 'new' AS source FROM ({NEW_POSTINGS_SQL}) n
"""

QUALITY_AUDIT_SQL = f"""
WITH c AS ({CLEAN_POSTINGS_SQL}),
s AS (SELECT 'raw' AS stage, job_ID, job_title, job_link, company FROM raw_postings
      UNION ALL SELECT 'clean', job_ID, job_title, job_link, company FROM c)
SELECT stage, count(*) AS rows,
       (SELECT count(*) FROM (SELECT job_ID FROM s s2 WHERE s2.stage = s.stage AND job_ID IS NOT NULL
                              GROUP BY job_ID HAVING count(*) > 1) d) AS repeated_ids,
       count_if(job_ID IS NULL) AS null_ids, count_if(job_title IS NULL) AS null_titles,
       count_if(job_link IS NULL) AS null_links, count_if(company IS NULL) AS null_companies
FROM s GROUP BY stage
"""

QUARANTINE_REJECTS_SQL = f"""
WITH counted AS (
  SELECT batch_id, job_ID, job_title, company, location, job_link, salary, job_description, category,
         timeScraped, count(*) AS n
  FROM raw_postings GROUP BY ALL),
surv AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id, job_ID
    ORDER BY CASE WHEN regexp_full_match(timeScraped, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?')
                  THEN TRY_CAST(replace(timeScraped, 'T', ' ') AS TIMESTAMP) END NULLS LAST,
             job_title NULLS LAST, company NULLS LAST, location NULLS LAST, job_link NULLS LAST,
             salary NULLS LAST, job_description NULLS LAST, category NULLS LAST, timeScraped NULLS LAST) = 1
    AS survivor
  FROM counted),
v AS (
  SELECT *,
    CASE WHEN timeScraped IS NULL THEN TIMESTAMP '{NOW}'
         WHEN regexp_full_match(timeScraped, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?')
         THEN TRY_CAST(replace(timeScraped, 'T', ' ') AS TIMESTAMP) END AS t
  FROM surv),
reasons AS (
  SELECT batch_id, job_ID, timeScraped, n, survivor,
    CASE WHEN job_title IS NULL OR job_link IS NULL OR company IS NULL THEN 'missing_field'
         WHEN t IS NULL THEN 'bad_time'
         WHEN NOT coalesce(starts_with(job_link, '/'), false) THEN 'bad_link'
         WHEN NOT (coalesce(length(job_ID) <= 100, false)
                   AND length(regexp_replace(lower(job_title), '[^a-z0-9 \\t\\n\\x0B\\f\\r.,_-]', '', 'g')) <= 255
                   AND length(regexp_replace(lower(company), '[^a-z0-9 \\t\\n\\x0B\\f\\r.,_-]', '', 'g')) <= 255
                   AND length(regexp_replace(lower(coalesce(location, 'Unknown')),
                                             '[^a-z0-9 \\t\\n\\x0B\\f\\r.,_-]', '', 'g')) <= 200
                   AND length(replace(coalesce(salary, 'Not provided'), '$', '')) <= 45
                   AND coalesce(length(category) <= 45, false)) THEN 'too_long'
         WHEN job_ID IN (SELECT job_ID FROM posting_store) THEN 'already_stored'
    END AS reason
  FROM v)
SELECT batch_id, job_ID, 'duplicate' AS reason, timeScraped
FROM reasons, range(CAST(CASE WHEN survivor THEN n - 1 ELSE n END AS BIGINT)) r(i)
UNION ALL
SELECT batch_id, job_ID, reason, timeScraped FROM reasons WHERE survivor AND reason IS NOT NULL
"""

WRITE_STORE_PARQUET_SQL = f"""
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM posting_store
UNION ALL
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM ({BATCH_BACKFILL_SQL}) b
"""

WRITE_POSTINGS_CSV_SQL = """
SELECT job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM raw_postings
WHERE batch_id = (SELECT batch_id FROM raw_postings GROUP BY batch_id ORDER BY min(landed_at), batch_id LIMIT 1)
"""

REJECTION_COUNTS_SQL = f"""
SELECT batch_id, reason, count(*) AS rejected FROM ({QUARANTINE_REJECTS_SQL}) q GROUP BY ALL
"""


# -- queries ----------------------------------------------------------------

def ingest_postings(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Ingest one batch (default: the first to land) into a store made of the
    given posting_store plus a new append folder.  The batch is staged as
    pipe-separated files and read back by header name, as a crawl's output is;
    returns the rows added."""
    raw = _raw(spark, data_dir)
    batch = earliest_batch(raw) if batch_id is None else batch_id
    store = PostingStore(spark, work_path(spark, "store"), base=_store_df(spark, data_dir))
    folder = work_path(spark, "staging")
    staging.write_postings_csv(raw.filter(F.col("batch_id") == F.lit(batch)), folder, single_file=False)
    rows, _report = ingest.ingest_into_store(store, staging.read_postings_csv(spark, folder).rows, NOW, batch)
    return rows.select(*schema.POSTING_COLUMNS)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted and total counts of every batch ingested alone."""
    return ingest.ingest_report(_raw(spark, data_dir), _store_df(spark, data_dir), NOW)


def batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged batches ingested in landing order; rows added, with their batch."""
    store = PostingStore(spark, work_path(spark, "store"), base=_store_df(spark, data_dir))
    added, _report = ingest.backfill_store(store, _raw(spark, data_dir), NOW)
    return added.select(*schema.POSTING_COLUMNS, "batch_id")


def write_store_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store written as Parquet partitioned by category, then the backfill
    appended to it; returns the folder read back."""
    path = work_path(spark, "parquet-store")
    store = PostingStore.create(spark, path, _store_df(spark, data_dir))
    ingest.backfill_store(store, _raw(spark, data_dir), NOW)
    return store.read()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row ingest would not store, with the first failed rule;
    written to a quarantine table and returned from it."""
    rejects = ingest.quarantine_rejects(_raw(spark, data_dir), _store_df(spark, data_dir), NOW)
    return materialize(spark, rejects, "quarantine")


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected staged rows per batch and reason."""
    rejects = ingest.counted_rejects(_raw(spark, data_dir), _store_df(spark, data_dir), NOW)
    return ingest.rejection_counts(rejects)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and missing required fields, raw and after cleaning."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_postings(raw.select(*schema.POSTING_COLUMNS), NOW)
    return ingest.quality_audit(raw, cleaned)


def union_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store and the new postings stacked, with their source."""
    from jobsift.plans.postings import new_postings
    return ingest.union_postings(_store_df(spark, data_dir), new_postings(spark, data_dir))


def write_postings_csv(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One staged batch written as pipe-separated files with a header into a
    staging folder (replacing what it held); returns the rows read back."""
    raw = _raw(spark, data_dir)
    batch = earliest_batch(raw) if batch_id is None else batch_id
    folder = work_path(spark, "staging")
    staging.write_postings_csv(raw.filter(F.col("batch_id") == F.lit(batch)), folder)
    return staging.read_postings_csv(spark, folder).rows


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored postings brought up to date with their newest staged sighting, written
    as a new store; returns its rows and which of them changed."""
    rows = materialize(spark, refresh.refresh_store(_store_df(spark, data_dir), _raw(spark, data_dir)), "refreshed")
    PostingStore.create(spark, work_path(spark, "refreshed-store"), rows)
    return rows


REFRESH_STORE_SQL = f"""
WITH r AS (SELECT *, {PARSED_TIME_SQL} AS t FROM raw_postings),
v AS (
  SELECT * FROM (
    SELECT job_ID, {NORMALIZE_SQL.format(c="job_title")} AS job_title, {NORMALIZE_SQL.format(c="company")} AS company,
           {NORMALIZE_SQL.format(c="coalesce(location, 'Unknown')")} AS location, job_link,
           replace(coalesce(salary, 'Not provided'), '$', '') AS salary,
           {NORMALIZE_SQL.format(c="coalesce(job_description, 'Not provided')")} AS job_description, category, t AS timeScraped,
           location IS NOT NULL AS has_location, salary IS NOT NULL AS has_salary, job_description IS NOT NULL AS has_description,
           row(job_title IS NULL, job_title, company IS NULL, company, location IS NULL, location, job_link IS NULL, job_link, salary IS NULL, salary,
               job_description IS NULL, job_description, category IS NULL, category, timeScraped) AS raw_order
    FROM r WHERE t IS NOT NULL AND job_title IS NOT NULL AND company IS NOT NULL AND starts_with(job_link, '/')) c
  WHERE {MAX_LENGTHS_SQL}
  QUALIFY row_number() OVER (PARTITION BY job_ID ORDER BY timeScraped DESC, raw_order) = 1),
j AS (SELECT s.*, v AS seen, coalesce(v.timeScraped > CAST(s.timeScraped AS TIMESTAMP), false) AS refreshed FROM posting_store s LEFT JOIN v ON s.job_ID = v.job_ID)
SELECT job_ID, CASE WHEN refreshed THEN seen.job_title ELSE job_title END AS job_title, CASE WHEN refreshed THEN seen.company ELSE company END AS company,
       CASE WHEN refreshed AND seen.has_location THEN seen.location ELSE location END AS location,
       CASE WHEN refreshed THEN seen.job_link ELSE job_link END AS job_link,
       CASE WHEN refreshed AND seen.has_salary THEN seen.salary ELSE salary END AS salary,
       CASE WHEN refreshed AND seen.has_description THEN seen.job_description ELSE job_description END AS job_description, category,
       CASE WHEN refreshed THEN seen.timeScraped ELSE CAST(timeScraped AS TIMESTAMP) END AS timeScraped, refreshed
FROM j
"""
