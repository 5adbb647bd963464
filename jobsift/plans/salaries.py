"""Salary ranges stated in stored postings, and pay per category.

Stored salary text keeps its wording with ``$`` removed: ``45,000 - 71,000 a
year``, ``32.48 - 41.00 an hour``, ``Up to 186,000 a year``, ``From 9,500 a
month`` or ``Not provided``.  A range gives both ends, ``Up to`` only the
upper end, ``From`` only the lower end, a single amount both.  Amounts are
annualised with full-time factors: 2,080 hours, 260 days, 52 weeks or 12
months a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources.tables import read_table

# Full-time units per year, by pay period.
ANNUAL_FACTORS = {"hour": 2080, "day": 260, "week": 52, "month": 12, "year": 1}

AMOUNT_PATTERN = r"[0-9][0-9,]*(?:\.[0-9]+)?"
PERIOD_PATTERN = r"\ban? (hour|day|week|month|year)\b"


def salary_ranges_of(store: DataFrame) -> DataFrame:
    """One row per posting whose salary states an amount and a period."""
    text = F.lower(F.col("salary"))
    amounts = F.transform(F.regexp_extract_all(F.col("salary"), F.lit(AMOUNT_PATTERN), 0),
                          lambda a: F.regexp_replace(a, ",", "").cast("double"))
    period = F.regexp_extract(text, PERIOD_PATTERN, 1)
    first, second = F.element_at(amounts, 1), F.try_element_at(amounts, F.lit(2))
    low = F.when(text.startswith("up to"), F.lit(None).cast("double")).otherwise(first)
    high = F.when(text.startswith("from"), F.lit(None).cast("double")).otherwise(F.coalesce(second, first))
    factor = F.element_at(F.create_map(*[x for k, v in ANNUAL_FACTORS.items() for x in (F.lit(k), F.lit(v))]),
                          period)
    parsed = store.select("job_ID", "category", "salary", period.alias("period"),
                          low.alias("salary_min"), high.alias("salary_max"), factor.alias("_f"),
                          F.size(amounts).alias("_n"))
    return (parsed.filter((F.col("_n") > 0) & (F.col("period") != ""))
            .select("job_ID", "category", "salary", "period", "salary_min", "salary_max",
                    (F.col("salary_min") * F.col("_f")).alias("annual_min"),
                    (F.col("salary_max") * F.col("_f")).alias("annual_max")))


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed salary range of every stored posting that states one."""
    return salary_ranges_of(read_table(spark, data_dir, "posting_store"))


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: postings stating a salary, their share of the category,
    and the lowest, average and highest annualised range ends."""
    store = read_table(spark, data_dir, "posting_store")
    totals = store.groupBy("category").agg(F.count(F.lit(1)).alias("_all"))
    ranges = salary_ranges_of(store).groupBy("category").agg(
        F.count(F.lit(1)).alias("with_salary"),
        F.min("annual_min").alias("lowest_annual_min"),
        F.avg("annual_min").alias("avg_annual_min"),
        F.avg("annual_max").alias("avg_annual_max"),
        F.max("annual_max").alias("highest_annual_max"))
    return (ranges.join(totals, "category")
            .withColumn("share_with_salary", F.col("with_salary") / F.col("_all")).drop("_all"))


SALARY_RANGES_SQL = """
WITH p AS (
  SELECT job_ID, category, salary, lower(salary) AS t,
         list_transform(regexp_extract_all(salary, '[0-9][0-9,]*(?:\\.[0-9]+)?'),
                        lambda a: CAST(replace(a, ',', '') AS DOUBLE)) AS amounts,
         regexp_extract(lower(salary), '\\ban? (hour|day|week|month|year)\\b', 1) AS period
  FROM posting_store),
r AS (
  SELECT job_ID, category, salary, period,
         CASE WHEN starts_with(t, 'up to') THEN NULL ELSE amounts[1] END AS salary_min,
         CASE WHEN starts_with(t, 'from') THEN NULL ELSE coalesce(amounts[2], amounts[1]) END AS salary_max,
         CASE period WHEN 'hour' THEN 2080 WHEN 'day' THEN 260 WHEN 'week' THEN 52
                     WHEN 'month' THEN 12 WHEN 'year' THEN 1 END AS f
  FROM p WHERE len(amounts) > 0 AND period <> '')
SELECT job_ID, category, salary, period, salary_min, salary_max,
       salary_min * f AS annual_min, salary_max * f AS annual_max
FROM r
"""

SALARY_BY_CATEGORY_SQL = f"""
WITH r AS ({SALARY_RANGES_SQL}),
a AS (SELECT category, count(*) AS with_salary, min(annual_min) AS lowest_annual_min,
             avg(annual_min) AS avg_annual_min, avg(annual_max) AS avg_annual_max,
             max(annual_max) AS highest_annual_max
      FROM r GROUP BY category),
t AS (SELECT category, count(*) AS n FROM posting_store GROUP BY category)
SELECT a.*, a.with_salary / t.n AS share_with_salary FROM a JOIN t USING (category)
"""
