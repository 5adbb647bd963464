"""Queries of resume matching: decoding, candidate selection, scoring, the
result shapes the interface receives, and whole-category rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions.text import absolute_link as absolute_link_expr
from jobsift.functions.text import format_percentage as format_percentage_expr
from jobsift.operators import matching as M
from jobsift.plans.keywords import EXTRACT_KEYWORDS_SQL
from jobsift.sources import resumes as R
from jobsift.sources.tables import read_table

K_NEWEST = 10
DEFAULT_CATEGORY = "data engineer"


def _tables(spark: SparkSession, data_dir: str):
    t = {n: read_table(spark, data_dir, n) for n in
         ("match_requests", "resumes", "posting_store", "lexicon", "stopwords")}
    return t


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resume_text(read_table(spark, data_dir, "resumes"))


# -- SQL --------------------------------------------------------------------

# The resumes of these tables hold one text-showing operator per page; this
# SQL reads that string, resolves the \( \) \\ escapes and lower-cases it.
RESUME_TEXT_SQL = r"""
SELECT resume_id,
       CASE WHEN error IS NULL THEN lower(replace(replace(replace(
            regexp_extract(txt, '\((.*)\)\s*Tj', 1, 's'), '\(', '('), '\)', ')'), '\\', '\')) END AS resume_text,
       error
FROM (SELECT resume_id, txt,
             CASE WHEN content IS NULL THEN 'missing'
                  WHEN octet_length(content) = 0 THEN 'empty'
                  WHEN txt IS NULL OR NOT starts_with(ltrim(txt), '%PDF-') THEN 'unreadable: not a PDF file'
                  WHEN strpos(right(txt, 1024), '%%EOF') = 0 THEN 'unreadable: truncated PDF file'
             END AS error
      FROM (SELECT resume_id, content, TRY(decode(content)) AS txt FROM resumes) r) d
"""

REJECT_EMPTY_RESUMES_SQL = """
SELECT resume_id, CASE WHEN content IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM resumes WHERE content IS NULL OR octet_length(content) = 0
"""

LATEST_ALL_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY timeScraped DESC, job_ID) AS INTEGER) AS rank
  FROM posting_store) s
WHERE rank <= {k}
"""

PAIR_RESUMES_SQL = f"""
SELECT r.request_id, r.resume_id, c.job_ID, c.rank
FROM match_requests r JOIN ({LATEST_ALL_SQL.format(k=K_NEWEST)}) c ON r.category = c.category
"""

SCORED_SQL = f"""
WITH dec AS ({RESUME_TEXT_SQL}),
kw AS ({EXTRACT_KEYWORDS_SQL}),
subs AS (SELECT DISTINCT r.resume_id, r.category, d.resume_text
         FROM match_requests r JOIN dec d USING (resume_id) WHERE d.error IS NULL),
cand AS ({LATEST_ALL_SQL.format(k=K_NEWEST)})
SELECT s.resume_id, s.category, c.job_ID, c.timeScraped, k.keywords, k.n_keywords,
       list_filter(list_transform(k.keywords, lambda x: lower(x)), lambda x: contains(s.resume_text, x)) AS matched,
       list_filter(list_transform(k.keywords, lambda x: lower(x)), lambda x: NOT contains(s.resume_text, x))
         AS unmatched
FROM subs s JOIN cand c ON s.category = c.category JOIN kw k ON k.job_ID = c.job_ID
"""

PCT_SQL = "CASE WHEN n_keywords > 0 THEN len(matched) / n_keywords * 100.0 END"

MATCH_DETAILS_SQL = f"""
SELECT resume_id, category, job_ID, keywords AS total_keywords, unmatched AS unmatched_keywords,
       {PCT_SQL} AS match_pct
FROM ({SCORED_SQL}) x
"""

MATCHED_KEYWORDS_SQL = f"""
SELECT resume_id, job_ID, matched, CAST(len(matched) AS INTEGER) AS n_matched FROM ({SCORED_SQL}) x
"""

UNMATCHED_KEYWORDS_SQL = f"""
SELECT resume_id, job_ID, unmatched, CAST(len(unmatched) AS INTEGER) AS n_unmatched FROM ({SCORED_SQL}) x
"""

MATCH_PERCENTAGE_SQL = f"""
SELECT resume_id, job_ID, n_keywords, CAST(len(matched) AS INTEGER) AS n_matched, {PCT_SQL} AS match_pct
FROM ({SCORED_SQL}) x
"""

FORMAT_PERCENTAGE_SQL = f"""
SELECT resume_id, job_ID, coalesce(CAST({PCT_SQL} AS VARCHAR), 'NaN') AS match_text FROM ({SCORED_SQL}) x
"""

CHECK_RESUME_SQL = f"""
WITH dec AS ({RESUME_TEXT_SQL}),
kw AS ({EXTRACT_KEYWORDS_SQL}),
cand AS ({LATEST_ALL_SQL.format(k=K_NEWEST)}),
req AS (SELECT r.request_id, r.resume_id, r.category, d.resume_text,
               CASE WHEN d.resume_id IS NULL THEN 'missing_resume' ELSE d.error END AS error
        FROM match_requests r LEFT JOIN dec d USING (resume_id))
SELECT q.request_id, q.resume_id, c.rank, c.job_ID, c.job_title, c.company, c.location,
       '{schema.DEFAULT_LINK_PREFIX}' || c.job_link AS job_link, c.salary, c.category, c.timeScraped,
       CASE WHEN q.error IS NULL AND k.n_keywords > 0 THEN
         len(list_filter(list_transform(k.keywords, lambda x: lower(x)), lambda x: contains(q.resume_text, x)))
         / k.n_keywords * 100.0 END AS match_pct,
       q.error
FROM req q JOIN cand c ON q.category = c.category JOIN kw k ON k.job_ID = c.job_ID
"""

RESULT_PROJECTION_SQL = f"""
SELECT request_id, rank, job_ID, job_title, company, location, job_link, salary, category, timeScraped,
       coalesce(CAST(match_pct AS VARCHAR), 'NaN') AS match_text
FROM ({CHECK_RESUME_SQL}) c
"""

DISPLAY_PROJECTION_SQL = f"""
SELECT request_id, rank, job_title, company, location, job_link, salary, category, match_text
FROM ({RESULT_PROJECTION_SQL}) r
"""

RESULTS_JSON_SQL = f"""
WITH r AS ({RESULT_PROJECTION_SQL}),
b AS (SELECT request_id,
             to_json(list([job_ID, job_title, company, location, job_link, salary, category,
                           CASE WHEN microsecond(timeScraped) % 1000000 = 0
                                THEN strftime(timeScraped, '%Y-%m-%d %H:%M:%S')
                                ELSE strftime(timeScraped, '%Y-%m-%d %H:%M:%S.%f') END,
                           match_text] ORDER BY rank)) AS body
      FROM r GROUP BY request_id)
SELECT m.request_id, coalesce(CAST(b.body AS VARCHAR), '[]') AS body
FROM match_requests m LEFT JOIN b USING (request_id)
"""

REQUEST_ERRORS_SQL = f"""
WITH dec AS ({RESUME_TEXT_SQL})
SELECT * FROM (
  SELECT r.request_id, r.resume_id, r.category,
         CASE WHEN d.resume_id IS NULL THEN 'missing_resume'
              WHEN d.error IS NOT NULL THEN 'unreadable_resume'
              WHEN r.category IS NULL OR r.category NOT IN (SELECT category FROM posting_store)
                THEN 'unknown_category' END AS reason
  FROM match_requests r LEFT JOIN dec d USING (resume_id)) x
WHERE reason IS NOT NULL
"""

BEST_MATCHES_SQL = f"""
WITH dec AS ({RESUME_TEXT_SQL}),
kw AS ({EXTRACT_KEYWORDS_SQL}),
subs AS (SELECT DISTINCT r.resume_id, r.category, d.resume_text
         FROM match_requests r JOIN dec d USING (resume_id) WHERE d.error IS NULL),
scored AS (
  SELECT s.resume_id, s.category, p.job_ID, p.timeScraped,
         CASE WHEN k.n_keywords > 0 THEN
           len(list_filter(list_transform(k.keywords, lambda x: lower(x)), lambda x: contains(s.resume_text, x)))
           / k.n_keywords * 100.0 END AS match_pct
  FROM subs s JOIN posting_store p ON p.category = s.category JOIN kw k ON k.job_ID = p.job_ID),
ranked AS (SELECT *, row_number() OVER (PARTITION BY resume_id, category
                                         ORDER BY match_pct DESC NULLS LAST, timeScraped DESC, job_ID) AS rank
           FROM scored)
SELECT resume_id, category, CAST(rank AS INTEGER) AS rank, job_ID, match_pct FROM ranked WHERE rank <= 10
"""

SKILL_GAPS_SQL = f"""
WITH s AS ({SCORED_SQL}),
u AS (SELECT resume_id, category, job_ID, unnest(unmatched) AS keyword FROM s),
a AS (SELECT resume_id, category, keyword, count(*) AS occurrences, count(DISTINCT job_ID) AS postings
      FROM u WHERE keyword <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY resume_id, category
                                    ORDER BY postings DESC, occurrences DESC, keyword) AS rank FROM a)
SELECT resume_id, category, CAST(rank AS INTEGER) AS rank, keyword, occurrences, postings FROM r WHERE rank <= 20
"""

FILTER_CATEGORY_SQL = f"SELECT * FROM posting_store WHERE category = '{DEFAULT_CATEGORY}'"

FILTER_CATEGORY_IGNORE_CASE_SQL = """
SELECT q.requested, p.job_ID, p.category
FROM (SELECT DISTINCT category AS requested FROM match_requests WHERE category IS NOT NULL) q
JOIN posting_store p ON lower(p.category) = lower(q.requested)
"""

LATEST_POSTINGS_SQL = f"""
SELECT rank, job_ID, job_title, company, location, job_link, salary, job_description, category, timeScraped
FROM ({LATEST_ALL_SQL.format(k=K_NEWEST)}) s WHERE category = '{DEFAULT_CATEGORY}'
"""

LATEST_POSTINGS_ALL_CATEGORIES_SQL = f"""
SELECT category, rank, job_ID, timeScraped FROM ({LATEST_ALL_SQL.format(k=K_NEWEST)}) s
"""

PREVIEW_ROWS_SQL = "SELECT * FROM posting_store ORDER BY job_ID LIMIT 20"

ABSOLUTE_LINK_SQL = f"SELECT job_ID, '{schema.DEFAULT_LINK_PREFIX}' || job_link AS full_link FROM posting_store"


# -- queries ----------------------------------------------------------------

def resume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded resume decoded to lower-case text, or an error."""
    return _decoded(spark, data_dir)


def reject_empty_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resumes whose file is missing or empty."""
    return R.reject_empty_resumes(read_table(spark, data_dir, "resumes"))


def pair_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request paired with its category's ten newest postings."""
    t = _tables(spark, data_dir)
    return M.pair_resumes(t["match_requests"], t["posting_store"], K_NEWEST)


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return M.match_details(t["match_requests"], t["posting_store"], _decoded(spark, data_dir),
                           t["lexicon"], t["stopwords"], K_NEWEST)


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and unmatched keywords and the score per resume and candidate posting."""
    return _details(spark, data_dir).select("resume_id", "category", "job_ID", "total_keywords",
                                            "unmatched_keywords", "match_pct")


def matched_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword occurrences of a candidate posting found in the resume."""
    return _details(spark, data_dir).select(
        "resume_id", "job_ID", F.col("matched_keywords").alias("matched"),
        F.size("matched_keywords").cast("int").alias("n_matched"))


def unmatched_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword occurrences of a candidate posting missing from the resume."""
    return _details(spark, data_dir).select(
        "resume_id", "job_ID", F.col("unmatched_keywords").alias("unmatched"),
        F.size("unmatched_keywords").cast("int").alias("n_unmatched"))


def match_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts and score per resume and candidate posting."""
    return _details(spark, data_dir).select(
        "resume_id", "job_ID", F.size("total_keywords").cast("int").alias("n_keywords"),
        F.size("matched_keywords").cast("int").alias("n_matched"), "match_pct")


def format_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score rendered as the text the result shows."""
    return _details(spark, data_dir).select(
        "resume_id", "job_ID", format_percentage_expr("match_pct").alias("match_text"))


def check_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every request scored against its category's ten newest postings."""
    t = _tables(spark, data_dir)
    return M.check_resume(t["match_requests"], t["posting_store"], _decoded(spark, data_dir),
                          t["lexicon"], t["stopwords"], K_NEWEST)


def result_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result rows a user receives for every request."""
    return M.result_projection(check_resume(spark, data_dir))


def display_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the browser table."""
    return M.display_projection(result_projection(spark, data_dir))


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's results as the JSON array the interface receives."""
    requests = read_table(spark, data_dir, "match_requests")
    return M.results_json(requests, result_projection(spark, data_dir))


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    t = _tables(spark, data_dir)
    return M.request_errors(t["match_requests"], t["resumes"], _decoded(spark, data_dir), t["posting_store"])


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-matching postings of the whole category per resume."""
    t = _tables(spark, data_dir)
    return M.best_matches(t["match_requests"], t["posting_store"], _decoded(spark, data_dir),
                          t["lexicon"], t["stopwords"], K_NEWEST)


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords each resume misses most among its category's newest postings."""
    t = _tables(spark, data_dir)
    return M.skill_gaps(t["match_requests"], t["posting_store"], _decoded(spark, data_dir),
                        t["lexicon"], t["stopwords"], K_NEWEST)


def filter_category(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Stored postings of one category, matched exactly."""
    return M.filter_category(read_table(spark, data_dir, "posting_store"), category)


def filter_category_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored postings of every requested category, ignoring letter case."""
    return M.filter_category_ignore_case(read_table(spark, data_dir, "posting_store"),
                                         read_table(spark, data_dir, "match_requests"))


def latest_postings(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                    k: int | None = K_NEWEST) -> DataFrame:
    """The k newest stored postings of one category."""
    return M.latest_postings(read_table(spark, data_dir, "posting_store"), category, k) \
        .withColumn("rank", F.col("rank").cast("int"))


def latest_postings_all_categories(spark: SparkSession, data_dir: str, k: int = K_NEWEST) -> DataFrame:
    """The k newest stored postings of every category."""
    ranked = M.latest_postings_all(read_table(spark, data_dir, "posting_store"), k)
    return ranked.select("category", F.col("rank").cast("int"), "job_ID", "timeScraped")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n stored postings by job_ID (a top-n, planned without a global sort)."""
    return read_table(spark, data_dir, "posting_store").orderBy("job_ID").limit(n)


def absolute_link(spark: SparkSession, data_dir: str, prefix: str = schema.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Stored links with the site prefix in front."""
    store = read_table(spark, data_dir, "posting_store")
    return store.select("job_ID", absolute_link_expr("job_link", prefix).alias("full_link"))
