"""What each posting said over time, from all its sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import normalize_text, parse_scrape_time

CLEANED = ["job_title", "company", "location", "job_description"]
VERSIONED = ["job_title", "company", "location", "salary", "job_description", "category"]


def posting_history(raw: DataFrame) -> DataFrame:
    """One row per version of a posting, with the time from and to which it held.

    Rows of one id and time are one sighting with the least value of each
    column; a column without a value keeps the last one.  Rows without an id or
    a readable time take no part.  Repeated sightings are merged before the
    shuffle, and each posting's sightings are sorted once.
    """
    text = {c: F.btrim(normalize_text(c), F.lit(" \t\n\x0b\f\r")) for c in CLEANED}
    rows = raw.withColumns(text | {"seen": parse_scrape_time("timeScraped")}).filter("job_ID is not null and seen is not null")
    sightings = rows.groupBy("job_ID", "seen").agg(*[F.min(c).alias(c) for c in VERSIONED])
    by_time = Window.partitionBy("job_ID").orderBy("seen")
    filled = sightings.select("job_ID", "seen", *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in VERSIONED])
    before = F.lag(F.struct(*VERSIONED)).over(by_time)
    starts = filled.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*VERSIONED)))
    return starts.select("job_ID", F.row_number().over(by_time).alias("version"), *VERSIONED,
                         F.col("seen").alias("valid_from"), F.lead("seen").over(by_time).alias("valid_to"))
