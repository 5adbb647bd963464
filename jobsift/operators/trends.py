"""How demand for keywords changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.sources.tables import checked_broadcast


def keyword_trends(postings: DataFrame) -> DataFrame:
    """Share of a category's postings that hold a keyword, by month, and its
    change since the month before.

    ``postings`` has ``category``, ``timeScraped`` and ``keywords``.  A keyword
    has a row for each month in which its category has postings.  Keywords are
    counted per month first; the months of a keyword then fit in one row.
    """
    dated = postings.select("category", F.trunc("timeScraped", "month").alias("month"), "keywords").filter("month is not null")
    by_month = Window.partitionBy("category").orderBy("month")
    months = dated.groupBy("category", "month").agg(F.count("*").alias("total"))
    last = F.lag(F.struct("month", "total")).over(by_month)
    months = months.withColumn("last", last).withColumn("last", F.when(F.col("last.month") == F.add_months("month", -1), F.col("last")))
    used = (dated.select("category", "month", F.explode(F.array_distinct("keywords")).alias("keyword")).filter("keyword <> ''")
            .groupBy("category", "keyword", "month").agg(F.count("*").alias("n"))
            .groupBy("category", "keyword").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("used")))

    def in_month(month: str):
        return F.coalesce(F.try_element_at("used", F.col(month)), F.lit(0))

    share = in_month("month") / F.col("total")
    return used.join(checked_broadcast(months), "category").select(
        "category", "month", "keyword", in_month("month").alias("postings"), share.alias("share"),
        F.when(F.col("last").isNotNull(), share - in_month("last.month") / F.col("last.total")).alias("change"))
