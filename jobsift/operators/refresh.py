"""Bringing stored postings up to date with what the crawl saw later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.operators import cleaning

#: Where a sighting says nothing, what is stored stays.
OPTIONAL = ["location", "salary", "job_description"]


def newest_sightings(raw: DataFrame) -> DataFrame:
    """The newest storable row of each posting, cleaned; optional columns that the
    row leaves open are NULL.  Rows without a scrape time don't count, and of equal
    times the row that deduplication would keep does."""
    rows = raw.select(*schema.POSTING_COLUMNS).filter("job_ID is not null and timeScraped is not null")
    valid = cleaning.clean_rows(rows.withColumn("key", cleaning.survivor_key())).transform(cleaning.enforce_max_lengths)
    newest = valid.groupBy("job_ID").agg(F.min(F.struct(-F.unix_micros("timeScraped"), "key")).alias("best"))
    chosen = newest.select("job_ID", *(F.col(f"best.key.{c}").alias(c) for c in schema.POSTING_COLUMNS[1:]))
    stated = chosen.withColumns({f"{c}_stated": F.col(c).isNotNull() for c in OPTIONAL})
    return cleaning.clean_rows(stated).select(
        *(F.when(F.col(f"{c}_stated"), F.col(c)).alias(c) if c in OPTIONAL else c for c in schema.POSTING_COLUMNS))


def refresh_store(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Every stored posting, with the columns of its newest sighting if that is
    later, and whether it was ``refreshed``.  The category never changes."""
    seen = newest_sightings(raw).select("job_ID", F.struct(*schema.POSTING_COLUMNS[1:]).alias("seen"))
    rows = store.join(seen, "job_ID", "left").withColumn(
        "refreshed", F.coalesce(F.col("seen.timeScraped") > F.col("timeScraped"), F.lit(False)))
    return rows.select("job_ID", *(
        c if c == "category" else F.when(F.col("refreshed"), F.coalesce(f"seen.{c}", c)).otherwise(F.col(c)).alias(c)
        for c in schema.POSTING_COLUMNS[1:]), "refreshed")
