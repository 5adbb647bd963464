"""Reports over the posting store: daily volume, leading employers, keyword
trends, and openings posted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators import openings, trends
from jobsift.operators.keywords import extract_keywords
from jobsift.plans.keywords import EXTRACT_KEYWORDS_SQL
from jobsift.sources.tables import read_table

DAILY_POSTING_COUNTS_SQL = """
SELECT category, CAST(timeScraped AS DATE) AS day, count(*) AS postings, count(DISTINCT company) AS companies
FROM posting_store GROUP BY ALL
"""

COMPANY_POSTING_COUNTS_SQL = """
WITH g AS (SELECT category, company, count(*) AS postings FROM posting_store GROUP BY category, company),
c AS (SELECT *, sum(postings) OVER (PARTITION BY category) AS cat_rows FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY postings DESC, company) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, company, postings, postings / cat_rows AS share
FROM r WHERE rank <= 10
"""


def daily_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored postings and distinct companies per category and UTC day."""
    store = read_table(spark, data_dir, "posting_store")
    day = F.to_date(F.col("timeScraped"))
    per_company = store.groupBy("category", day.alias("day"), "company").agg(F.count(F.lit(1)).alias("n"))
    return per_company.groupBy("category", "day").agg(
        F.sum("n").cast("long").alias("postings"), F.count(F.lit(1)).alias("companies"))


def company_posting_counts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The employers posting most in each category, with their share."""
    store = read_table(spark, data_dir, "posting_store")
    per_company = store.groupBy("category", "company").agg(F.count(F.lit(1)).alias("postings"))
    totals = per_company.groupBy("category").agg(F.sum("postings").alias("_cat_rows"))
    w = Window.partitionBy("category").orderBy(F.col("postings").desc(), F.col("company").asc())
    top_rows = per_company.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return (top_rows.join(totals, "category")
            .select("category", F.col("rank").cast("int"), "company", "postings",
                    (F.col("postings") / F.col("_cat_rows")).alias("share")))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings of each category ask for a keyword, month by month."""
    store, lexicon, stopwords = (read_table(spark, data_dir, name) for name in ("posting_store", "lexicon", "stopwords"))
    return trends.keyword_trends(extract_keywords(store, lexicon, stopwords))


KEYWORD_TRENDS_SQL = f"""
WITH held AS (SELECT job_ID, unnest(list_distinct(keywords)) AS keyword FROM ({EXTRACT_KEYWORDS_SQL})),
dated AS (SELECT job_ID, category, CAST(date_trunc('month', timeScraped) AS DATE) AS month FROM posting_store),
months AS (SELECT category, month, count(*) AS total FROM dated GROUP BY ALL),
used AS (SELECT category, month, keyword, count(*) AS n FROM dated JOIN held USING (job_ID) WHERE keyword <> '' GROUP BY ALL),
grid AS (SELECT m.category, m.month, k.keyword, coalesce(u.n, 0) AS postings, coalesce(u.n, 0) / m.total AS share
         FROM months m JOIN (SELECT DISTINCT category, keyword FROM used) k ON k.category = m.category
         LEFT JOIN used u ON u.category = m.category AND u.month = m.month AND u.keyword = k.keyword)
SELECT g.*, g.share - b.share AS change
FROM grid g LEFT JOIN grid b ON b.category = g.category AND b.keyword = g.keyword AND b.month = g.month - INTERVAL 1 MONTH
"""


def distinct_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening behind each stored or archived posting; of an id that is in
    both tables the stored row counts."""
    stored, archived = (read_table(spark, data_dir, name).select("job_ID", "job_description") for name in ("posting_store", "archived_postings"))
    return openings.distinct_openings(stored.unionByName(archived.join(stored, "job_ID", "left_anti")))
