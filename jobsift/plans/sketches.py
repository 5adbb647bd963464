"""Sketch queries over stored postings: distinct keywords, heavy-hitter
keywords and near-duplicate descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import sketches as S
from jobsift.plans.keywords import extract_keywords
from jobsift.sources.tables import read_table


def _occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty keyword occurrences of stored postings with their category."""
    return (extract_keywords(spark, data_dir)
            .select("category", F.explode("keywords").alias("keyword"))
            .filter(F.col("keyword") != ""))


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keywords per category."""
    return S.approx_distinct_keywords(_occurrences(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter keywords per category from a bounded summary."""
    return S.approx_top_keywords(_occurrences(spark, data_dir))


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored postings of one category with nearly the same description."""
    store = read_table(spark, data_dir, "posting_store").select("job_ID", "category", "job_description")
    return S.near_duplicate_pairs(store)
